"""Readers for the collector's input tables.

Every table is read with an explicit schema, so a scan never infers types and
Parquet column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_STRS = T.ArrayType(_S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "publishers": _schema(
        ("source_id", _S), ("source_ord", _I), ("base_url", _S), ("series", _S), ("unit", _S),
        ("availability_rule", _S), ("marker_template", _S), ("link_rule", _S),
        ("value_rules", _STRS), ("labels", _STRS), ("container_classes", _STRS),
        ("gate_pattern", _S), ("after_pattern", _S), ("amount_pattern", _S),
        ("line_mode", _S), ("band_height", _D), ("latest_rule", _S),
    ),
    "run_requests": _schema(
        ("run_id", _L), ("mode", _S), ("as_of", _DATE), ("auto", _B), ("ref_month", _I),
        ("ref_year", _I), ("source_ids", _STRS), ("started_at", _TS), ("ended_at", _TS),
    ),
    "captures": _schema(
        ("capture_id", _L), ("run_id", _L), ("source_id", _S), ("period", _DATE), ("url", _S),
        ("fetched_at", _TS), ("http_status", _I), ("content_type", _S), ("fetch_error", _S),
        ("html", _S),
    ),
    "pdf_words": _schema(
        ("capture_id", _L), ("page_no", _I), ("word_ord", _I), ("text", _S), ("x0", _D),
        ("x1", _D), ("top", _D), ("bottom", _D), ("page_width", _D), ("page_height", _D),
    ),
    "pdf_text": _schema(("capture_id", _L), ("page_no", _I), ("text", _S)),
    "scraped_values": _schema(
        ("batch_seq", _L), ("row_seq", _L), ("record_id", _L), ("entry_ord", _I),
        ("source_id", _S), ("ref_month", _I), ("ref_year", _I), ("series", _S),
        ("amount_text", _S), ("unit", _S), ("extracted_at", _TS), ("strategy", _S),
    ),
    "compiled_files": _schema(
        ("file_id", _L), ("path", _S), ("modified_at", _TS), ("content", _S),
    ),
}


Strategy = Callable[["Tables", DataFrame], DataFrame]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A pattern that only this table matches: file streams take single files by pattern alone, and folders too."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, by attribute; tables given by name take their place.

    ``strategies`` adds ways to find a value, for publishers whose ``value_rules``
    name them: each is a function of these tables and of the captures to look
    at, joined to their publisher's rules, that returns ``capture_id`` and ``value``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, strategies: dict[str, Strategy] | None = None, **given: DataFrame):
        self.spark = spark
        self.tables_dir = tables_dir
        self.strategies = strategies or {}
        self.given = given

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.given[name] if name in self.given else read_table(self.spark, self.tables_dir, name)


class RunTables(Tables):
    """The tables of a folder as far as they concern one collector run.

    The run's id filters the scans of requests and captures.  Bulletins are
    found by capture, and as a run's captures have ids close to each other,
    their range lets the scans of words and page text skip most files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, run_id: int, **more):
        super().__init__(spark, tables_dir, **more)
        self.run_id = run_id
        self.first, self.last = self.captures.agg(F.min("capture_id"), F.max("capture_id")).first()

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name in ("run_requests", "captures"):
            return table.filter(F.col("run_id") == self.run_id)
        if name in ("pdf_words", "pdf_text"):
            near = table.filter(F.col("capture_id").between(F.lit(self.first), F.lit(self.last)))
            return near.join(self.captures.select("capture_id"), "capture_id", "left_semi")
        return table
