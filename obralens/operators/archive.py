"""The archive of downloaded bulletins: one file per publisher and month, and what it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.functions.text import order_key
from obralens.operators import layout, lines
from obralens.operators.captures import is_document, is_error
from obralens.operators.stated_months import url_month

MONTH_KEY = ["source_id", "period"]


def downloads(captures: DataFrame) -> DataFrame:
    """Per publisher and month: the file's name, its newest good download, and how many there are and have failed.

    A download is a document or any capture of a PDF address; its month is the
    requested one, else the one that the address names, and without either it
    is left out.
    """
    pdf_address = F.lower(F.regexp_extract("url", r"^([^?]*)", 1)).endswith(".pdf")
    found = captures.filter(is_document() | F.coalesce(pdf_address, F.lit(False))).select(
        "capture_id", "source_id", "fetched_at", F.coalesce("period", url_month("url")).alias("period"),
        F.coalesce(is_error(), F.lit(False)).alias("failed")).filter("period is not null")
    newest = F.max(F.when(~F.col("failed"), F.struct("fetched_at", "capture_id")))
    stem = F.when(F.col("source_id") == "BR", "incc").otherwise(F.concat(F.lit("cub_"), F.lower("source_id")))
    return found.groupBy(*MONTH_KEY).agg(
        newest.alias("newest"), F.count("*").alias("n_downloads"), F.count_if("failed").alias("n_failed")).select(
        *MONTH_KEY, F.concat(stem, F.date_format("period", "_yyyy_MM"), F.lit(".pdf")).alias("file_name"),
        F.col("newest.capture_id").alias("capture_id"), "n_downloads", "n_failed")


def document_lines(kept: DataFrame, words: DataFrame, pages: DataFrame) -> DataFrame:
    """``file_name``, ``place`` and ``text`` of every line of the kept downloads; one null line where there is no text."""
    files = kept.filter("capture_id is not null").select("capture_id", "file_name")
    ids = files.select("capture_id")
    text = layout.words_to_lines(words.join(ids, "capture_id", "left_semi")).select("capture_id", "page_no", "line_no", "text").unionByName(
        lines.text_to_lines(pages.join(ids, "capture_id", "left_semi")))
    return files.join(text, "capture_id", "left").select("file_name", order_key("page_no", "line_no").alias("place"), "text")


def archive_report(kept: DataFrame, listed: DataFrame, filled: DataFrame) -> DataFrame:
    """Each month's state in the folder: no file is ``missing``, one without text ``empty``, any other ``stored``.

    ``listed`` has the names of all files, ``filled`` of those that hold more than white space.
    """
    known = listed.select("file_name", F.lit(True).alias("listed")).join(
        filled.select("file_name", F.lit(True).alias("filled")).distinct(), "file_name", "left")
    state = F.when(F.col("listed").isNull(), "missing").when(F.col("filled").isNull(), "empty").otherwise("stored")
    return kept.join(known, "file_name", "left").select(
        *MONTH_KEY, "file_name", F.when(F.col("listed"), F.col("capture_id")).alias("capture_id"), "n_downloads", "n_failed",
        state.alias("state"))
