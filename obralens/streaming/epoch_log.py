"""Rows that a stream appends epoch by epoch, kept so that later epochs read only the part they need.

Every epoch writes one run of files, sorted by one whole-number column.  When
``fan`` runs of a size are complete they are merged into one, so the number of
runs grows with the logarithm of the number of epochs.  Which runs are current
follows from the epoch's number alone, and no run is changed once its epoch is
over: an epoch that is repeated after a crash reads what it read before and
writes the same runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_ranges(rows: DataFrame, column: str, at_most: int = 32) -> list[tuple[int, int]]:
    """About ``at_most`` ranges that hold all values of a whole-number column, and little else where values cluster."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    width = (high - low) // at_most + 1
    bins = rows.groupBy(F.floor(F.col(column) / width)).agg(F.min(column), F.max(column)).collect()
    return sorted((b[1], b[2]) for b in bins if b[1] is not None)


def within(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Whether a value lies in one of the ranges; the scan skips files and row groups that hold none."""
    return reduce(lambda a, b: a | b, [F.col(column).between(*r) for r in ranges], F.lit(False))


class EpochLog:
    """Append-only rows under ``root``, sorted by ``order``; rows that agree in ``key`` are copies of each other."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, order: str, key: list[str], fan: int = 8):
        self.spark, self.root, self.schema, self.order, self.key, self.fan = spark, root, schema, order, key, fan

    def _run(self, first: int, size: int) -> str:
        return f"{self.root}/epochs-{first}-{first + size - 1}"

    def runs(self, first: int, end: int, largest: int | None = None) -> list[str]:
        """The fewest runs that hold the epochs from ``first`` to before ``end``."""
        found = []
        while first < end:
            size = 1
            while not first % (size * self.fan) and first + size * self.fan <= end and size * self.fan <= (largest or end):
                size *= self.fan
            found.append(self._run(first, size))
            first += size
        return found

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Write the rows of an epoch, merge runs that are complete with it, and return what was written."""
        path = self._run(epoch, 1)
        (rows.select(*self.schema.names).dropDuplicates(self.key).sortWithinPartitions(self.order)
         .write.mode("overwrite").parquet(path))
        size = self.fan
        while not (epoch + 1) % size:
            first = epoch + 1 - size
            merged = self._read(self.runs(first, epoch + 1, largest=size // self.fan)).dropDuplicates(self.key)
            (merged.repartitionByRange(self.order).sortWithinPartitions(self.order)
             .write.mode("overwrite").parquet(self._run(first, size)))
            size *= self.fan
        return self._read([path])

    def before(self, epoch: int, ranges: list[tuple[int, int]]) -> DataFrame:
        """Distinct rows of all earlier epochs whose ``order`` lies in the ranges."""
        if not ranges:
            return self._read([])
        return self._read(self.runs(0, epoch)).filter(within(self.order, ranges)).dropDuplicates(self.key)
