"""Keyed upsert of the compiled table and its bookkeeping.

The compiled table holds one value per (publisher, month, year, series).  The
last row to *arrive* wins, whatever its extraction time.  Keep-last is an
aggregate (``max_by`` on an arrival-order struct), so map-side partial
aggregation collapses a key that many runs re-fetch before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.operators.records import flatten_values
from obralens.sources.compiled import compiled_rows, csv_files_with_header, COMPILED_HEADER

KEY = ["source_id", "ref_month", "ref_year", "series"]


def keep_last(rows: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple."""
    last = F.max_by(F.struct(*payload), F.struct(*order)).alias("_last")
    return rows.groupBy(*KEY).agg(last).select(*KEY, "_last.*")


def compiled_from_scraped(scraped: DataFrame) -> DataFrame:
    """The compiled table built from scraped values: valid entries, last arrival per key."""
    return keep_last(
        flatten_values(scraped), ["batch_seq", "row_seq"],
        ["value", "unit", "extracted_at", "batch_seq", "row_seq"],
    )


def dedupe_keep_last(files: DataFrame) -> DataFrame:
    """One row per key across compiled CSV files, by (modified_at, file_id, line_no)."""
    return keep_last(
        compiled_rows(files), ["modified_at", "file_id", "line_no"],
        ["value", "unit", "extracted_at", "file_id", "line_no"],
    )


def upsert_observations(files: DataFrame, scraped: DataFrame) -> DataFrame:
    """Existing compiled rows followed by newly scraped rows; the last per key wins."""
    existing = compiled_rows(files).select(
        *KEY, "value", "unit", "extracted_at",
        F.struct(F.lit(0).alias("src"), F.col("modified_at").alias("t"),
                 F.col("file_id").alias("a"), F.col("line_no").cast("long").alias("b")).alias("_arrival"),
    )
    new = flatten_values(scraped).select(
        *KEY, F.col("value").cast("double").alias("value"), "unit", "extracted_at",
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("timestamp_ntz").alias("t"),
                 F.col("batch_seq").alias("a"), F.col("row_seq").alias("b")).alias("_arrival"),
    )
    merged = keep_last(existing.unionByName(new), ["_arrival"], ["value", "unit", "extracted_at", "_arrival"])
    return merged.select(*KEY, "value", "unit", "extracted_at", (F.col("_arrival.src") == 1).alias("is_new"))


def cost_variation(observations: DataFrame) -> DataFrame:
    """Percentage change of every published value against the month before, the last December and a year before.

    A change is null when its base month has no value.  One December lies among
    the twelve months before any month, so all bases come from one window.
    """
    months = Window.partitionBy("source_id", "series").orderBy(F.col("ref_year") * 12 + F.col("ref_month"))

    def change(base: F.Column, first: int, last: int) -> F.Column:
        return 100 * (F.col("value") / F.max(base).over(months.rangeBetween(first, last)) - 1)

    december = F.when(F.col("ref_month") == 12, F.col("value"))
    return observations.select(
        "source_id", "series", "ref_month", "ref_year", "value", change(F.col("value"), -1, -1).alias("month_pct"),
        change(december, -12, -1).alias("year_pct"), change(F.col("value"), -12, -12).alias("twelve_month_pct"))


def merge_stats(files: DataFrame) -> DataFrame:
    """Per compiled CSV file: rows before and after keep-last, replaced rows, publishers."""
    stats = compiled_rows(files).groupBy("file_id").agg(
        F.count("*").alias("rows_before"),
        F.count_distinct(*KEY).alias("rows_after"),
        F.count_distinct("source_id").alias("sources"),
        F.sort_array(F.collect_set("source_id")).alias("source_list"),
    )
    listed = csv_files_with_header(files, COMPILED_HEADER).select("file_id")
    out = listed.join(stats, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        F.coalesce("rows_before", zero).alias("rows_before"),
        F.coalesce("rows_after", zero).alias("rows_after"),
        (F.coalesce("rows_before", zero) - F.coalesce("rows_after", zero)).alias("replaced"),
        F.coalesce("sources", zero).alias("sources"),
        F.coalesce("source_list", F.array().cast("array<string>")).alias("source_list"),
    )


def revision_history(scraped: DataFrame) -> DataFrame:
    """Per key: arrivals, distinct values, first and last accepted value, revised flag."""
    order = F.struct("batch_seq", "row_seq")
    return flatten_values(scraped).groupBy(*KEY).agg(
        F.count("*").alias("n_arrivals"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
    ).withColumn("revised", F.col("n_values") > 1)


def reconcile_outputs(files: DataFrame, scraped: DataFrame) -> DataFrame:
    """Keys only in the compiled CSVs, only in the scraped table, equal or differing."""
    left = dedupe_keep_last(files).select(*KEY, F.col("value").alias("compiled_value"))
    right = compiled_from_scraped(scraped).select(*KEY, F.col("value").alias("_scraped"))
    both = left.join(right, KEY, "full_outer")
    comp_dec = F.col("compiled_value").cast("decimal(18,4)")
    side = (
        F.when(F.col("_scraped").isNull(), F.lit("compiled_only"))
        .when(F.col("compiled_value").isNull(), F.lit("scraped_only"))
        .when(comp_dec == F.col("_scraped"), F.lit("equal"))
        .otherwise(F.lit("differs"))
    )
    return both.select(*KEY, side.alias("side"), "compiled_value",
                       F.col("_scraped").cast("double").alias("scraped_value"))


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1..n in a global order without pulling them into one partition.

    The frame is range-sorted across partitions and checkpointed, so the
    per-partition counts and the numbering see the same layout; each row's
    position is its partition's offset plus its index inside the partition.
    The offsets table has one row per partition, a bound set by the
    configuration, never by the data.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_base")), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_base") + 1)
        .drop("_pid", "_mid", "_offset", "_base")
    )


def ordered_output(compiled: DataFrame) -> DataFrame:
    """The compiled table numbered as written: publisher, series, then arrival."""
    ordered = with_position(compiled, ["source_id", "series", "batch_seq", "row_seq"])
    return ordered.select("position", *KEY[:3], "series", "value").select(
        "position", "source_id", "ref_month", "ref_year", "series", "value"
    )


def iso_timestamp(ts) -> F.Column:
    """'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' only when the microseconds are not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def format_export(compiled: DataFrame) -> DataFrame:
    """The seven export columns plus the zero-padded period name of each row."""
    return compiled.select(
        F.col("source_id").alias("Estado"),
        F.col("ref_month").cast("int").alias("Mes_Referencia"),
        F.col("ref_year").cast("int").alias("Ano_Referencia"),
        F.col("series").alias("Projeto"),
        F.col("value").cast("double").alias("Valor"),
        F.col("unit").alias("Unidade"),
        iso_timestamp(F.col("extracted_at")).alias("Data_Extracao"),
        F.format_string("%04d_%02d", "ref_year", "ref_month").alias("period_name"),
    )
