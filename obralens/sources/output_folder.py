"""A folder of earlier output files, whatever their layout, read into one price history.

Compiled and single-source CSV files may be mixed within one file by an
unresolved merge, so every header names the fields of the lines after it.
Files that can't be read and lines that give no row are reported, never
dropped in silence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.functions.text import split_lines
from obralens.operators.merge import KEY
from obralens.sources.compiled import (
    COMPILED_HEADER, DEFAULT_UNIT, LATEST_RESULTS_SCHEMA, LEGACY_HEADER, POINT_DECIMAL, to_int, to_timestamp,
)

HEADERS = [COMPILED_HEADER, LEGACY_HEADER]
# Names of the same field in both headers and in JSON results.
FIELDS = {
    "source_id": ["Estado"], "ref_month": ["Mes_Referencia", "Mes"], "ref_year": ["Ano_Referencia", "Ano"],
    "series": ["Projeto"], "value": ["Valor"], "unit": ["Unidade"], "extracted_at": ["Data_Extracao"],
}


def read_output_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``modified_at`` and ``content`` of every CSV and JSON file; the content is null unless it is UTF-8."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{csv,json}").load(folder)
    text = F.col("content").cast("string")
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.when(F.is_valid_utf8(text), text).alias("content"))


def _csv_rows(files: DataFrame) -> DataFrame:
    """Fields of every line below a header, by that header's names; ``known`` is false where no header stands above."""
    lines = F.transform(split_lines("content"), lambda line: F.regexp_replace(line, "^﻿", ""))
    heads = F.filter(F.transform("lines", lambda line, i: F.struct(i.alias("at"), F.array_position(
        F.array(*map(F.lit, HEADERS)), line).alias("kind"))), lambda head: head["kind"] > 0)
    numbered = files.select("path", "modified_at", lines.alias("lines")).select("*", heads.alias("heads")).select(
        "path", "modified_at", "heads", F.posexplode("lines").alias("place", "raw"))
    kind = F.get(F.filter("heads", lambda head: head["at"] <= F.col("place")), F.size(F.filter(
        "heads", lambda head: head["at"] <= F.col("place"))) - 1)["kind"]
    parts = F.split("raw", ",", -1)

    def field(names: list[str]) -> Column:
        places = [next(i for i, name in enumerate(header.split(",")) if name in names) for header in HEADERS]
        return F.get(parts, F.when(F.col("kind") == 1, places[0]).otherwise(places[1]))

    rows = numbered.filter((F.col("raw") != "") & ~F.col("raw").isin(HEADERS)).select("*", kind.alias("kind"))
    return rows.select("path", "modified_at", "place", "raw", F.col("kind").isNotNull().alias("known"),
                       (F.size(parts) == 7).alias("complete"), *[field(names).alias(name) for name, names in FIELDS.items()])


def _json_rows(files: DataFrame) -> DataFrame:
    """Fields of every successful result, as text."""
    found = files.select("path", "modified_at", F.posexplode(F.from_json("content", LATEST_RESULTS_SCHEMA)).alias("place", "e"))
    text = lambda name: F.col(f"e.{name}").cast("string")
    return found.filter("e.status = 'success'").select(
        "path", "modified_at", "place", F.to_json("e").alias("raw"), F.lit(True).alias("known"), F.lit(True).alias("complete"),
        text("estado").alias("source_id"), text("mes_referencia").alias("ref_month"), text("ano_referencia").alias("ref_year"),
        text("projeto").alias("series"), F.format_string("%.10f", "e.valor").alias("value"), F.lit(DEFAULT_UNIT).alias("unit"),
        text("data_extracao").alias("extracted_at"))


def output_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows of all files, with their file and place in it, and rejects: files and lines, each with a reason.

    ``files`` is what :func:`read_output_files` gives.
    """
    csv, json = (files.filter(F.col("path").endswith(end)) for end in (".csv", ".json"))
    texts = _csv_rows(csv).unionByName(_json_rows(json))
    rows = texts.select(
        "path", "modified_at", "place", "raw", "known", "complete", "source_id", to_int(F.col("ref_month")).alias("ref_month"),
        to_int(F.col("ref_year")).alias("ref_year"), "series",
        F.when(F.col("value").rlike(POINT_DECIMAL), F.col("value").try_cast("double")).alias("value"), "unit",
        to_timestamp(F.col("extracted_at")).alias("extracted_at"))
    fails = lambda ok: ~F.coalesce(ok, F.lit(False))
    reason = (F.when(fails(F.col("known")), "no_header").when(~F.col("complete"), "field_count")
              .when(fails(F.col("source_id").rlike("^[A-Z]{2}$")), "code").when(fails(F.col("ref_month").between(1, 12)), "month")
              .when(fails(F.col("ref_year") >= 2000), "year").when(fails(F.col("series") != ""), "series")
              .when(fails(F.col("value") > 0), "value").when(F.col("extracted_at").isNull(), "timestamp"))
    judged = rows.withColumn("reason", reason)
    unread = files.filter(F.col("content").isNull()).select("path", F.lit("not_text").alias("reason")).union(
        json.filter(F.col("content").isNotNull() & F.from_json("content", LATEST_RESULTS_SCHEMA).isNull()).select("path", F.lit("not_json")))
    rejects = judged.filter("reason is not null").select("path", "place", "raw", "reason").unionByName(unread, allowMissingColumns=True)
    return judged.filter("reason is null").drop("known", "complete", "raw", "reason"), rejects


def price_history(rows: DataFrame, file_order: Column | None = None) -> DataFrame:
    """One row per key: what was extracted last, the number of files that hold the key and of its distinct values.

    Of equal times the later file counts, by ``file_order`` (modification time
    and path unless given), and then the later place in it.
    """
    last = F.max(F.struct("extracted_at", (F.struct("modified_at", "path") if file_order is None else file_order).alias("file"),
                          "place", "value", "unit")).alias("last")
    # One row per key, file and value first, so that a key that all files hold is no burden.
    partial = rows.groupBy(*KEY, "path", "value").agg(last)
    by_file = partial.groupBy(*KEY).agg(F.max("last").alias("last"), F.count_distinct("path").alias("n_files"),
                                        F.count_distinct("value").alias("n_values"))
    return by_file.select(*KEY, "last.value", "last.unit", "last.extracted_at", "n_files", "n_values")
