"""Publisher pages read as text: period mentions, discovery of the newest month, links.

These jobs need no element tree: page text is the markup with script and
style elements removed and every tag replaced by a blank, and links are the
double-quoted ``href`` attributes of ``a`` elements, in page order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.months import month_number, safe_period
from obralens.functions.urls import resolve_url

# Script and style elements with their content, then any tag.
_SCRIPT_STYLE = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_TAG = r"<[^>]*>"
# A 'word/year' mention: letters (ASCII or U+00C0..U+00FA), optional blanks,
# a slash, optional blanks and four digits, between word boundaries.
MENTION = r"(?U)\b([A-Za-zÀ-ú]+)\s*/\s*(\d{4})\b"
# Double-quoted href of an anchor element.
ANCHOR_HREF = r'(?i)<a\s(?:[^>]*?\s)?href="([^"]*)"'


def page_text(html) -> F.Column:
    """Visible-ish text of a page: no script or style, every tag a blank."""
    return F.regexp_replace(F.regexp_replace(html, _SCRIPT_STYLE, ""), _TAG, " ")


def period_mentions(captures: DataFrame) -> DataFrame:
    """Distinct word/year mentions per page, first spelling kept, numbered by first position."""
    pages = captures.filter(F.col("html").isNotNull()).select("capture_id", page_text(F.col("html")).alias("text"))
    return text_mentions(pages)


def text_mentions(texts: DataFrame) -> DataFrame:
    """Distinct word/year mentions in each ``text``, which is plain and may hold any signs."""
    pat = F.lit(MENTION)
    found = texts.select(
        "capture_id",
        F.posexplode(F.arrays_zip(
            F.regexp_extract_all("text", pat, 0).alias("m"),
            F.regexp_extract_all("text", pat, 1).alias("w"),
            F.regexp_extract_all("text", pat, 2).alias("y"),
        )).alias("pos", "z"),
    )
    key = F.lower(F.regexp_replace(F.col("z.m"), r"(?U)\s", ""))
    distinct = found.groupBy("capture_id", key.alias("_key")).agg(
        F.min("pos").alias("_first"), F.min_by(F.col("z.w"), "pos").alias("word"),
        F.min_by(F.col("z.y"), "pos").alias("_y"),
    )
    order = Window.partitionBy("capture_id").orderBy("_first")
    return distinct.select(
        "capture_id", F.row_number().over(order).cast("int").alias("ordinal"), "word",
        F.col("_y").cast("int").alias("year"), month_number("word").alias("month"),
    )


def latest_mentioned_period(captures: DataFrame) -> DataFrame:
    """Greatest (year, month) mentioned with a full month name, per page."""
    m = period_mentions(captures).filter(F.col("month").isNotNull())
    return m.groupBy("capture_id").agg(F.max(safe_period("year", "month")).alias("period"))


def page_links(captures: DataFrame) -> DataFrame:
    """Every anchor href of every page, numbered in page order from 1."""
    pages = captures.filter(F.col("html").isNotNull())
    return pages.select(
        "capture_id", "source_id",
        F.posexplode(F.regexp_extract_all("html", F.lit(ANCHOR_HREF), 1)).alias("pos", "href"),
    ).select("capture_id", "source_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "href")


def resolve_urls(captures: DataFrame, publishers: DataFrame) -> DataFrame:
    """Absolute URLs of every page link against its publisher's site."""
    sites = publishers.select("source_id", "base_url")
    return page_links(captures).join(sites, "source_id", "left").select(
        "capture_id", "ordinal", "href", resolve_url(F.col("href"), F.col("base_url")).alias("url")
    )
