"""Publisher fetch health as a streaming aggregation over landed captures.

Counts per publisher and month of fetching are kept in the stream's state
store (checkpointed), so a restart resumes from the last committed epoch and
ends with the same counts.  There is no watermark: a capture landing late
still counts in its own fetch month.  Each epoch replaces the result table
with the complete aggregate, which makes a replayed epoch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.operators.captures import fetch_health
from obralens.sources.tables import SCHEMAS


def start_fetch_health(spark: SparkSession, source: str, target_root: str, available_now: bool = True,
                       file_pattern: str | None = None):
    """Start the fetch-health aggregation over capture files under the folder ``source``."""
    root = target_root.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    captures = reader.parquet(source).select(
        "source_id", "fetched_at", "http_status", "fetch_error", "content_type")
    counts = fetch_health(captures)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/health/epoch={epoch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fetch_health(spark: SparkSession, target_root: str) -> DataFrame:
    """The result of the latest committed epoch."""
    root = target_root.rstrip("/")
    all_epochs = spark.read.parquet(f"{root}/health")
    last = all_epochs.agg(F.max("epoch").alias("epoch"))
    return all_epochs.join(last, "epoch", "left_semi").drop("epoch")


def run_fetch_health(spark: SparkSession, source: str, target_root: str,
                     file_pattern: str | None = None) -> DataFrame:
    q = start_fetch_health(spark, source, target_root, available_now=True, file_pattern=file_pattern)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_fetch_health(spark, target_root)
