"""Incremental upsert of scraped values with Structured Streaming.

Scraped values arrive as files.  Each micro-batch is handled by
``foreachBatch``, which reads its new rows and, from the state that earlier
epochs left, only the records and months that these touch:

1. its rows join the log of arrivals, sorted by record;
2. every record it touches is judged again over all its rows, so a bad entry
   rejects its record whichever epoch brings it; rejected records are
   quarantined with their reasons;
3. what changes in the summary of each arrival batch is recorded;
4. new entries of valid records join the log of entries, sorted by month, and
   so do withdrawals of records that a late bad entry has spoilt;
5. every month with such a change is rebuilt from its entries (keep the
   greatest (batch_seq, row_seq) per key) and replaced in the compiled table
   with dynamic partition overwrite; other months are not rewritten.

Every write goes to a path owned by the epoch or replaces a whole month, and
an epoch reads only state of earlier ones, so repeating it after a crash
writes the same files again: restart resumes without loss or duplicates, and
replayed identical rows change nothing.  No watermark is set: any past month
may be revised by a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obralens.functions.months import safe_period
from obralens.operators import merge, records
from obralens.sources.tables import SCHEMAS
from obralens.streaming.epoch_log import EpochLog, value_ranges



class UpsertPaths:
    """Folder layout of one incremental upsert target."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.root = root
        self.checkpoint = f"{root}/_checkpoint"
        self.arrivals = f"{root}/arrivals"
        self.changes = f"{root}/changes"
        self.entries = f"{root}/entries"
        self.rejects = f"{root}/rejects"
        self.summary = f"{root}/batch_summary"
        self.compiled = f"{root}/compiled"


_COUNTS = ["n_records", "n_valid", "n_rejected", "n_rows"]
_SUMMARY_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("batch_seq", *_COUNTS, "epoch")])

_COMPILED_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()), T.StructField("ref_month", T.IntegerType()),
    T.StructField("ref_year", T.IntegerType()), T.StructField("series", T.StringType()),
    T.StructField("value", T.DecimalType(18, 4)), T.StructField("unit", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()), T.StructField("batch_seq", T.LongType()),
    T.StructField("row_seq", T.LongType()), T.StructField("period", T.DateType()),
])

# Entries of valid records; ``month`` counts months from year 0, and a withdrawn record keeps no entry.
_ENTRY_SCHEMA = T.StructType([*_COMPILED_SCHEMA.fields[:-1], T.StructField("record_id", T.LongType()),
                              T.StructField("month", T.IntegerType()), T.StructField("withdrawn", T.BooleanType())])


def _changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """All rows of the records in ``new``: which are ``fresh``, and whether the record was and is valid."""
    old = old.join(new.select("record_id").distinct(), "record_id", "left_semi")
    fresh = new.join(old, ["record_id", "row_seq"], "left_anti")
    rows = records.with_entry_fields(old.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True))))
    record = Window.partitionBy("record_id")
    was = F.bool_and(F.when(~F.col("fresh"), F.col("row_ok"))).over(record)
    return rows.select(*old.columns, "code", "value", F.col("unit").alias("full_unit"), "fresh",
                       F.coalesce(was, F.lit(False)).alias("was_valid"), F.bool_and("row_ok").over(record).alias("is_valid"))


def _summary_changes(changes: DataFrame) -> DataFrame:
    """What the touched records add to, or take from, the counts of each arrival batch."""
    pairs = changes.groupBy("batch_seq", "record_id", "was_valid", "is_valid").agg(
        F.count("*").alias("now"), F.count_if(~F.col("fresh")).alias("before"))
    known, was, now = F.col("before") > 0, F.col("was_valid").cast("int"), F.col("is_valid").cast("int")
    seen = F.when(known, 0).otherwise(1)
    valid = now - F.when(known, was).otherwise(0)
    return pairs.groupBy("batch_seq").agg(
        F.sum(seen).alias("n_records"), F.sum(valid).alias("n_valid"), F.sum(seen - valid).alias("n_rejected"),
        F.sum(now * F.col("now") - was * F.col("before")).alias("n_rows"))


def _entry_changes(changes: DataFrame) -> DataFrame:
    """New entries of valid records, and the old ones of records that are valid no more."""
    changed = changes.filter((F.col("fresh") & F.col("is_valid")) | (~F.col("fresh") & F.col("was_valid") & ~F.col("is_valid")))
    return changed.select(
        F.col("code").alias("source_id"), "ref_month", "ref_year", "series", "value", F.col("full_unit").alias("unit"),
        "extracted_at", "batch_seq", "row_seq", "record_id",
        (F.col("ref_year") * 12 + F.col("ref_month")).alias("month"), (~F.col("is_valid")).alias("withdrawn"))


def _fold_batch(paths: UpsertPaths, fan: int):
    def fold(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = EpochLog(spark, paths.arrivals, SCHEMAS["scraped_values"], "record_id", ["record_id", "row_seq"], fan)
        entries = EpochLog(spark, paths.entries, _ENTRY_SCHEMA, "month", ["record_id", "row_seq", "withdrawn"], fan)

        def stored(df: DataFrame, folder: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")
            return spark.read.schema(df.schema).parquet(f"{folder}/epoch={epoch_id}")

        new = arrivals.append(batch, epoch_id)
        changes = stored(_changes(new, arrivals.before(epoch_id, value_ranges(new, "record_id"))), paths.changes)
        stored(records.rejected_records(changes.filter(~F.col("is_valid")).select(*new.columns)), paths.rejects)
        stored(_summary_changes(changes), paths.summary)

        changed = entries.append(_entry_changes(changes), epoch_id)
        months = changed.select("month").distinct()
        held = entries.before(epoch_id + 1, value_ranges(months, "month")).join(months, "month", "left_semi")
        withdrawn = held.filter("withdrawn").select("record_id").distinct()
        rebuilt = merge.keep_last(held.join(withdrawn, "record_id", "left_anti"), ["batch_seq", "row_seq"],
                                  ["value", "unit", "extracted_at", "batch_seq", "row_seq"])
        # An empty row marks a rebuilt month, which replaces one that has no value left.
        marked = rebuilt.unionByName(changed.select("ref_year", "ref_month").distinct(), allowMissingColumns=True).withColumn(
            "period", safe_period("ref_year", "ref_month"))
        (marked.repartition("period").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(paths.compiled))

    return fold


def start_incremental_upsert(spark: SparkSession, source: str, target_root: str,
                             files_per_trigger: int | None = None, available_now: bool = True,
                             file_pattern: str | None = None, fan: int = 8):
    """Start folding scraped-value files under the folder ``source`` into ``target_root``.

    ``file_pattern`` restricts the files read (a glob on file names).  Returns
    the running ``StreamingQuery``.  With ``available_now`` the query processes
    what has landed and stops; otherwise it keeps polling.  ``fan`` runs of
    kept state are merged into one; a target keeps its ``fan`` for good.
    """
    paths = UpsertPaths(target_root)
    reader = spark.readStream.schema(SCHEMAS["scraped_values"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_fold_batch(paths, fan)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_incremental_upsert(spark: SparkSession, source: str, target_root: str,
                           files_per_trigger: int | None = None, file_pattern: str | None = None, fan: int = 8) -> None:
    """Process everything that has landed under ``source`` and wait for it."""
    q = start_incremental_upsert(spark, source, target_root, files_per_trigger, available_now=True,
                                 file_pattern=file_pattern, fan=fan)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_compiled(spark: SparkSession, target_root: str) -> DataFrame:
    """The compiled table as the stream left it; no rows when no record was valid."""
    return spark.read.schema(_COMPILED_SCHEMA).parquet(UpsertPaths(target_root).compiled).filter("row_seq is not null")


def read_batch_summary(spark: SparkSession, target_root: str) -> DataFrame:
    """Per arrival batch, records seen, accepted and rejected, and rows added, over all epochs."""
    s = spark.read.schema(_SUMMARY_SCHEMA).parquet(UpsertPaths(target_root).summary)
    return s.groupBy("batch_seq").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def read_rejects(spark: SparkSession, target_root: str) -> DataFrame:
    """Every rejected record with its rows and reasons as of the last epoch that touched it."""
    rejects = spark.read.parquet(UpsertPaths(target_root).rejects)
    last = F.max_by(F.struct("origin", "batch_seq", "raw", "reasons"), "epoch").alias("last")
    return rejects.groupBy("record_id").agg(last).select("last.origin", "record_id", "last.batch_seq", "last.raw", "last.reasons")
