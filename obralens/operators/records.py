"""Scraped values to validated extraction records.

A scraper emits one row per entry; rows sharing ``record_id`` form one
extraction record (publisher, month, year, time and an ordered list of
entries).  Whole batches may arrive twice, so rows are first reduced to one
per ``row_seq`` (copies share it).  One bad entry rejects its whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.amounts import read_brl
from obralens.functions.months import safe_period
from obralens.functions.text import clean_code

DEFAULT_UNIT = "R$/m²"

# Constraint names a rejected record can carry.
REASONS = ("code", "month", "year", "entries", "amount")


def distinct_arrivals(scraped: DataFrame) -> DataFrame:
    """One row per ``row_seq``.

    Copies of a row share ``row_seq`` and ``record_id``.  De-duplication is an
    aggregate, so copies collapse map-side before any shuffle: a batch
    delivered many times never piles up in one task.  Per-record steps then
    shuffle the distinct rows by ``record_id``.
    """
    return scraped.dropDuplicates(["record_id", "row_seq"])


def with_entry_fields(rows: DataFrame) -> DataFrame:
    """Per-entry cleaned code, read value, default unit and entry check."""
    value = read_brl("amount_text")
    return (
        rows.withColumn("code", clean_code("source_id"))
        .withColumn("value", value)
        .withColumn("unit", F.coalesce(F.col("unit"), F.lit(DEFAULT_UNIT)))
        .withColumn("code_ok", F.coalesce(F.col("code").rlike("^[A-Z]{2}$"), F.lit(False)))
        .withColumn("month_ok", F.coalesce(F.col("ref_month").between(1, 12), F.lit(False)))
        .withColumn("year_ok", F.coalesce(F.col("ref_year") >= 2000, F.lit(False)))
        .withColumn("series_ok", F.col("series").isNotNull() & (F.length("series") > 0))
        .withColumn("amount_ok", F.coalesce(F.col("value") > 0, F.lit(False)))
        .withColumn("row_ok", F.col("code_ok") & F.col("month_ok") & F.col("year_ok")
                    & F.col("series_ok") & F.col("amount_ok"))
    )


def _first_entry(c):
    # Record-level fields are read from the record's first entry.
    return F.min_by(c, "entry_ord")


def _reasons(code_ok, month_ok, year_ok, entries_ok, amounts_ok):
    """Names of the failed constraints; each is checked on every entry of the record."""
    return F.array_compact(F.array(
        F.when(~code_ok, F.lit("code")),
        F.when(~month_ok, F.lit("month")),
        F.when(~year_ok, F.lit("year")),
        F.when(~entries_ok, F.lit("entries")),
        F.when(~amounts_ok, F.lit("amount")),
    ))


def build_extractions(scraped: DataFrame) -> DataFrame:
    """One nested record per ``record_id`` with entries in ``entry_ord`` order."""
    rows = with_entry_fields(distinct_arrivals(scraped))
    entry = F.struct("entry_ord", "series", "value", "unit")
    return rows.groupBy("record_id").agg(
        _first_entry("code").alias("source_id"),
        _first_entry("ref_month").alias("ref_month"),
        _first_entry("ref_year").alias("ref_year"),
        F.max("extracted_at").alias("extracted_at"),
        F.min("batch_seq").alias("batch_seq"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    ).select(
        "record_id", "source_id", "ref_month", "ref_year", "extracted_at", "batch_seq",
        F.transform("_entries", lambda e: F.struct(
            e["series"].alias("series"), e["value"].alias("value"), e["unit"].alias("unit"),
        )).alias("entries"),
    )


def record_checks(scraped: DataFrame) -> DataFrame:
    """Per record: validity, the failed constraints, and the raw rows as JSON text."""
    rows = with_entry_fields(distinct_arrivals(scraped))
    raw = F.struct("row_seq", "entry_ord", "source_id", "ref_month", "ref_year", "series",
                   "amount_text", "unit", "extracted_at", "strategy")
    agg = rows.groupBy("record_id").agg(
        _first_entry("code").alias("code"),
        _first_entry("ref_month").alias("ref_month"),
        _first_entry("ref_year").alias("ref_year"),
        F.min("batch_seq").alias("batch_seq"),
        F.count("*").alias("n_entries"),
        F.bool_and("code_ok").alias("code_ok"),
        F.bool_and("month_ok").alias("month_ok"),
        F.bool_and("year_ok").alias("year_ok"),
        F.bool_and("series_ok").alias("entries_ok"),
        F.bool_and("amount_ok").alias("amounts_ok"),
        F.to_json(F.array_sort(F.collect_list(raw))).alias("raw"),
    )
    reasons = _reasons(F.col("code_ok"), F.col("month_ok"), F.col("year_ok"),
                       (F.col("n_entries") > 0) & F.col("entries_ok"), F.col("amounts_ok"))
    return agg.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_extractions(scraped: DataFrame) -> DataFrame:
    """Per record: ``valid`` and the number of failed constraints."""
    return record_checks(scraped).select(
        "record_id", "valid", F.size("reasons").cast("int").alias("n_reasons")
    )


def rejected_records(scraped: DataFrame, origin: str = "scraped_values") -> DataFrame:
    """Quarantine rows for rejected records: origin, raw text and reasons."""
    return record_checks(scraped).filter(~F.col("valid")).select(
        F.lit(origin).alias("origin"), "record_id", "batch_seq", "raw", "reasons"
    )


def flatten_values(scraped: DataFrame) -> DataFrame:
    """One row per entry of every valid record, carrying the record's fields."""
    rows = with_entry_fields(distinct_arrivals(scraped))
    rec = Window.partitionBy("record_id")
    return (
        rows.withColumn("_record_ok", F.bool_and("row_ok").over(rec))
        .filter(F.col("_record_ok"))
        .select(
            "row_seq", "record_id", "entry_ord", F.col("code").alias("source_id"), "ref_month", "ref_year",
            safe_period("ref_year", "ref_month").alias("period"), "series", "value", "unit",
            "extracted_at", "batch_seq",
        )
    )


def first_value_record(scraped: DataFrame) -> DataFrame:
    """Latest-mode shape: only the first entry of each record, default unit if none."""
    rows = with_entry_fields(distinct_arrivals(scraped))
    first = F.min_by(F.struct("series", "value", "unit"), "entry_ord")
    return rows.groupBy("record_id").agg(
        _first_entry("code").alias("source_id"),
        _first_entry("ref_month").alias("ref_month"),
        _first_entry("ref_year").alias("ref_year"),
        first.alias("_first"),
        F.count_distinct("entry_ord").cast("int").alias("n_entries"),
    ).select(
        "record_id", "source_id", "ref_month", "ref_year",
        F.col("_first.series").alias("series"), F.col("_first.value").alias("value"),
        F.coalesce(F.col("_first.unit"), F.lit(DEFAULT_UNIT)).alias("unit"), "n_entries",
    )


def batch_summary(scraped: DataFrame) -> DataFrame:
    """Per arrival batch: records seen, accepted, rejected, and rows added.

    A record is judged over all its rows and counts in every batch that brings some of them.
    """
    rows = with_entry_fields(distinct_arrivals(scraped)).select(
        "batch_seq", "record_id", F.bool_and("row_ok").over(Window.partitionBy("record_id")).alias("valid"))
    seen = rows.groupBy("batch_seq", "record_id", "valid").count()
    return seen.groupBy("batch_seq").agg(
        F.count("*").alias("n_records"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_rejected"),
        F.sum(F.when(F.col("valid"), F.col("count")).otherwise(0)).alias("n_rows"),
    )
