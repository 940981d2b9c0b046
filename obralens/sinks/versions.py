"""A stored table that changes as a whole: readers see the old or the new version, never a mix.

Each version lies in a folder of its own.  A commit adds one row to the table's
history, as one file that appears at once when it is complete, and readers take
the version that the last row names.  One job at a time may commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "version bigint, folder string, schema string, made_by string, n_rows bigint, committed_at timestamp"


class VersionedTable:
    """The table stored under ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._history = f"{self.root}/history"
        # An append without rows makes the folder, so that a table without versions can be read.
        spark.createDataFrame([], HISTORY).coalesce(1).write.mode("append").parquet(self._history)

    def history(self) -> DataFrame:
        """One row per version: its number, folder, schema, what made it, its rows and when it was committed."""
        return self.spark.read.schema(HISTORY).parquet(self._history)

    def _last(self):
        return self.history().orderBy(F.desc("version")).first()

    def read(self) -> DataFrame | None:
        """The current version, or None before the first commit; later commits don't change what it reads."""
        last = self._last()
        return last and self.spark.read.schema(last["schema"]).parquet(f"{self.root}/{last['folder']}")

    def commit(self, rows: DataFrame, made_by: str) -> DataFrame:
        """Store ``rows``, which may come from the current version, as the next one and return it."""
        last = self._last()
        number = last["version"] + 1 if last else 1
        folder = f"version-{number}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/{folder}")
        n_rows = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}").count()
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        (self.spark.createDataFrame([(number, folder, schema, made_by, n_rows)], HISTORY.rsplit(",", 1)[0])
         .select("*", F.current_timestamp().alias("committed_at")).coalesce(1).write.mode("append").parquet(self._history))
        return self.read()
