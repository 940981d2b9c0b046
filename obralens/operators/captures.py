"""Landed captures: fetch outcome, document detection and fetch coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.functions.months import safe_period


def is_error() -> F.Column:
    return (F.col("http_status") != 200) | F.col("fetch_error").isNotNull()


def is_document() -> F.Column:
    """The response is a PDF bulletin (content type compared lower-cased)."""
    return F.coalesce(F.lower("content_type").contains("application/pdf"), F.lit(False))


def fetch_failed() -> F.Column:
    """No response at all, or an error reported by the fetcher."""
    return (F.col("http_status") == 0) | F.col("fetch_error").isNotNull()


def scan_captures(captures: DataFrame) -> DataFrame:
    """One row per capture with its error flag, reason, document and page flags."""
    reason = (
        F.when(fetch_failed(), F.lit("fetch_error"))
        .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
    )
    return captures.select(
        "capture_id", "source_id", "period", is_error().alias("is_error"), reason.alias("reason"),
        is_document().alias("is_document"),
        (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_html"),
    )


# Downloaded bulletin names: 'cub_<uf>_<year>_<month>.pdf' or 'incc_<year>_<month>.pdf'.
_STATE_FILE = r"^cub_([a-z]{2})_(\d{4})_(0[1-9]|1[0-2])\.pdf$"
_INDEX_FILE = r"^incc_(\d{4})_(0[1-9]|1[0-2])\.pdf$"


def catalogue_raw_documents(captures: DataFrame) -> DataFrame:
    """Captures whose file name names a bulletin, with the publisher and month it names."""
    name = F.regexp_extract(F.regexp_extract("url", r"^([^?]*)", 1), r"([^/]*)$", 1)
    state = name.rlike(_STATE_FILE)
    index = name.rlike(_INDEX_FILE)
    sid = F.when(state, F.upper(F.regexp_extract(name, _STATE_FILE, 1))).when(index, F.lit("BR"))
    year = F.when(state, F.regexp_extract(name, _STATE_FILE, 2)).otherwise(F.regexp_extract(name, _INDEX_FILE, 1))
    month = F.when(state, F.regexp_extract(name, _STATE_FILE, 3)).otherwise(F.regexp_extract(name, _INDEX_FILE, 2))
    period = safe_period(year.cast("int"), month.cast("int"))
    out = captures.select("capture_id", name.alias("file_name"), sid.alias("source_id"),
                          period.alias("period"), F.col("source_id").alias("_cap_sid"),
                          F.col("period").alias("_cap_period"), (state | index).alias("_named"))
    matches = F.coalesce((F.col("_cap_sid") == F.col("source_id")) & (F.col("_cap_period") == F.col("period")),
                         F.lit(False))
    return out.filter("_named").select("capture_id", "file_name", "source_id", "period",
                                       matches.alias("name_matches_capture"))


def match_document_response(captures: DataFrame, publishers: DataFrame) -> DataFrame:
    """For publishers that answer with the document itself: is the month published?"""
    doc_pubs = publishers.filter(F.col("availability_rule") == "document_response").select("source_id")
    return captures.join(doc_pubs, "source_id", "left_semi").select(
        "capture_id", "source_id", "period", is_document().alias("published"),
        F.when(fetch_failed(), F.lit("fetch_error")).alias("reason"),
    )


def capture_coverage(captures: DataFrame) -> DataFrame:
    """Per publisher and requested month: runs, captures, errors, documents, fetch span."""
    return captures.filter(F.col("period").isNotNull()).groupBy("source_id", "period").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count("*").alias("n_captures"),
        F.count_if(is_error()).alias("n_errors"),
        F.count_if(is_document()).alias("n_documents"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def fetch_health(captures: DataFrame) -> DataFrame:
    """Per publisher and month of fetching: fetches, failures, timeouts and documents."""
    return captures.groupBy("source_id", F.trunc(F.to_date("fetched_at"), "MM").alias("fetch_month")).agg(
        F.count("*").alias("n_captures"),
        F.count_if(is_error()).alias("n_errors"),
        F.count_if(F.col("http_status") == 0).alias("n_timeouts"),
        F.count_if(is_document()).alias("n_documents"),
    )


# Month named by a document URL: a consultation query 'mes=<m>&ano=<y>', a
# 'cub_<uf>_<y>_<m>.pdf' or 'incc_<y>_<m>.pdf' file, or a 'CUB_<y><m>.pdf' file.
_QUERY_MONTH = r"[?&]mes=(\d{1,2})&ano=(\d{4})"
_FILE_MONTH = r"(?i)(?:cub_[a-z]{2}|incc)_(\d{4})_(\d{2})\.pdf"
_STEM_MONTH = r"(?i)CUB_(\d{4})(\d{2})\.pdf"


def document_period() -> F.Column:
    """The month a capture is about: its requested period, else the month its URL names."""
    url = F.col("url")

    def from_pattern(pattern: str, y: int, m: int) -> F.Column:
        return safe_period(F.regexp_extract(url, pattern, y).try_cast("int"),
                           F.regexp_extract(url, pattern, m).try_cast("int"))

    return F.coalesce(F.col("period"), from_pattern(_QUERY_MONTH, 2, 1), from_pattern(_FILE_MONTH, 1, 2),
                      from_pattern(_STEM_MONTH, 1, 2))
