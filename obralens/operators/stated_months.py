"""The months that a bulletin states, against the month it was fetched for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.functions.months import month_alternation, month_number, safe_period
from obralens.operators import layout, lines

# 'Março/2025' or 'março de 2025', as whole words.
STATED_MONTH = rf"(?iU)\b({month_alternation()})(?:\s*/\s*|\s+de\s+)([0-9]{{4}})\b"
FIRST_YEAR = 2000
# A month in a file name, '2025_03' or '202503', and in a query.
_FILE_MONTH = r"(?<![0-9])([0-9]{4})_?(0[1-9]|1[0-2])(?![0-9])"
_QUERY_MONTH = r"[?&]mes=([0-9]{1,2})(?![0-9])"
_QUERY_YEAR = r"[?&]ano=([0-9]{4})(?![0-9])"


def url_month(url: str) -> F.Column:
    """First day of the month that a document's file name or query names."""
    def number(text, pattern: str, group: int) -> F.Column:
        return F.regexp_extract(text, pattern, group).try_cast("int")

    name = F.regexp_extract(F.regexp_extract(url, r"^([^?#]*)", 1), r"([^/]*)$", 1)
    return F.coalesce(safe_period(number(name, _FILE_MONTH, 1), number(name, _FILE_MONTH, 2)),
                      safe_period(number(url, _QUERY_YEAR, 1), number(url, _QUERY_MONTH, 1)))


def stated_months(text_lines: DataFrame) -> DataFrame:
    """One row per month that a line of a bulletin names."""
    pattern = F.lit(STATED_MONTH)
    named = text_lines.select("capture_id", F.explode(F.arrays_zip(
        F.regexp_extract_all("text", pattern, 1).alias("month"),
        F.regexp_extract_all("text", pattern, 2).alias("year"))).alias("m"))
    year = F.col("m.year").cast("int")
    return named.filter(year >= FIRST_YEAR).select(
        "capture_id", safe_period(year, month_number("m.month")).alias("month"))


def verify_bulletin_months(captures: DataFrame, words: DataFrame, pages: DataFrame) -> DataFrame:
    """Per bulletin: the month it was fetched for, the months it states, and whether they agree."""
    text_lines = layout.words_to_lines(words).select("capture_id", "text").unionByName(
        lines.text_to_lines(pages).select("capture_id", "text"))
    stated = stated_months(text_lines).groupBy("capture_id").agg(F.sort_array(F.collect_set("month")).alias("stated_months"))
    bulletins = words.select("capture_id").unionByName(pages.select("capture_id")).distinct()
    expected = F.coalesce("period", url_month("url"))
    verdict = (F.when(F.col("expected").isNull(), "unknown").when(F.size("stated_months") == 0, "unstated")
               .when(F.array_contains("stated_months", F.col("expected")), "agrees").otherwise("differs"))
    return (captures.select("capture_id", "source_id", expected.alias("expected"))
            .join(bulletins, "capture_id", "left_semi").join(stated, "capture_id", "left")
            .withColumn("stated_months", F.coalesce("stated_months", F.array().cast("array<date>")))
            .withColumn("verdict", verdict))
