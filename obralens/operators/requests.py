"""Run requests: which month and which publishers each collector run works on.

A run either compiles one month (``mode = 'month'``) or asks every
publisher for its newest month (``mode = 'latest'``).  The publisher rule
table holds one row per publisher, so the planner's size check (the broadcast
threshold) turns joins to it into broadcast hash joins on an equality key,
with a shuffle join as the way beyond that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.functions.months import previous_month

# The national index is not part of latest mode.
LATEST_EXCLUDED = "BR"


def reference_period(requests: DataFrame) -> DataFrame:
    """Default reference month of each run: the calendar month before ``as_of``."""
    prev = previous_month("as_of")
    return requests.select(
        "run_id", F.month(prev).alias("ref_month"), F.year(prev).alias("ref_year"), prev.alias("period")
    )


def _resolved(requests: DataFrame) -> DataFrame:
    prev = previous_month("as_of")
    latest = F.col("mode") == "latest"
    auto = F.coalesce(F.col("auto"), F.lit(False))
    month = F.when(latest, F.lit(None)).when(auto, F.month(prev)).otherwise(
        F.coalesce(F.col("ref_month"), F.month(prev)))
    year = F.when(latest, F.lit(None)).when(auto, F.year(prev)).otherwise(
        F.coalesce(F.col("ref_year"), F.year(prev)))
    valid = latest | (month.between(1, 12) & year.between(2000, 2100))
    return requests.withColumn("target_month", month.cast("int")).withColumn(
        "target_year", year.cast("int")).withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn(
        "requested", F.transform("source_ids", lambda c: F.upper(c)))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolved target month and year, validity, and upper-cased requested codes."""
    return _resolved(requests).select("run_id", "mode", "target_month", "target_year", "valid", "requested")


def select_sources(requests: DataFrame, publishers: DataFrame) -> DataFrame:
    """(run, publisher) pairs each run works on, with the publisher's registry order."""
    runs = _resolved(requests).filter(F.col("valid"))
    # A run without a list meets every publisher under 'all', any other run meets them by code.
    every = F.coalesce(F.size("requested"), F.lit(0)) <= 0
    codes = F.when(every, F.array(F.lit(""))).otherwise(F.col("requested"))
    wanted = runs.select("run_id", "mode", every.alias("all"), F.explode(F.array_distinct(codes)).alias("code"))
    pubs = publishers.select("source_id", "source_ord")
    keyed = pubs.select("*", F.lit(False).alias("all"), F.col("source_id").alias("code")).unionByName(
        pubs.select("*", F.lit(True).alias("all"), F.lit("").alias("code")))
    picked = wanted.join(keyed, ["all", "code"]).filter(
        ~((F.col("mode") == "latest") & (F.col("source_id") == LATEST_EXCLUDED)))
    return picked.select("run_id", "source_id", "source_ord")


def unknown_sources(requests: DataFrame, publishers: DataFrame) -> DataFrame:
    """Requested codes that match no publisher (BR counts as unknown in latest mode)."""
    codes = requests.select(
        "run_id", "mode", F.explode(F.array_distinct(F.transform("source_ids", lambda c: F.upper(c)))).alias("code")
    ).filter(F.col("code").isNotNull())
    pubs = publishers.select(F.col("source_id").alias("_sid"))
    known = (F.col("code") == F.col("_sid")) & ~((F.col("mode") == "latest") & (F.col("_sid") == LATEST_EXCLUDED))
    return codes.join(pubs, known, "left_anti").select("run_id", "code")
