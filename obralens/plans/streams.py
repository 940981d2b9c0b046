"""Streaming jobs over the landed tables, each run to completion into a fresh folder.

The scraped-values and captures tables are read as file streams; on a
cluster the same functions in ``obralens.streaming`` watch a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obralens.session import new_output_dir
from obralens.sources.tables import stream_path
from obralens.streaming.health import run_fetch_health
from obralens.streaming.upsert import read_batch_summary, read_compiled, run_incremental_upsert


def incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all scraped values through the stream and return the compiled table it wrote."""
    root = new_output_dir(spark, "upsert")
    run_incremental_upsert(spark, stream_path(tables_dir, "scraped_values"), root)
    return read_compiled(spark, root).select(
        "source_id", "ref_month", "ref_year", "series", "value", "unit", "extracted_at", "batch_seq", "row_seq")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch, the summary rows the stream recorded."""
    root = new_output_dir(spark, "upsert")
    run_incremental_upsert(spark, stream_path(tables_dir, "scraped_values"), root)
    return read_batch_summary(spark, root)


def fetch_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch health per publisher and fetch month, computed by the streaming aggregation."""
    return run_fetch_health(spark, stream_path(tables_dir, "captures"), new_output_dir(spark, "fetch-health"))
