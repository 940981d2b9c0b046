"""Reports over latest-mode result snapshots (JSON arrays of per-publisher results)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.sources.compiled import latest_result_counts, latest_result_elements


def modal_period(files: DataFrame) -> DataFrame:
    """Most frequent (year, month) among a snapshot's successes; ties go to the first seen.

    ``n_success`` is the number of successful results in the snapshot.
    """
    ok = latest_result_elements(files).filter(F.col("status") == "success")
    per_period = ok.groupBy("file_id", "ano_referencia", "mes_referencia").agg(
        F.count("*").alias("n"), F.min("pos").alias("first_pos")
    )
    best = per_period.groupBy("file_id").agg(
        F.max_by(F.struct("ano_referencia", "mes_referencia"),
                 F.struct(F.col("n"), -F.col("first_pos"))).alias("_p"),
        F.sum("n").alias("n_success"),
    )
    return best.select(
        "file_id", F.col("_p.ano_referencia").alias("ref_year"),
        F.col("_p.mes_referencia").alias("ref_month"), F.col("n_success").cast("long"),
    )


def success_rate(files: DataFrame) -> DataFrame:
    """Per snapshot: successes, total results and the whole percentage (halves to even)."""
    succ = latest_result_elements(files).groupBy("file_id").agg(
        F.count_if(F.col("status") == "success").alias("successes")
    )
    out = latest_result_counts(files).join(succ, "file_id", "left")
    s = F.coalesce("successes", F.lit(0)).cast("long")
    total = F.col("n").cast("long")
    pct = F.when(total == 0, F.lit(0)).otherwise(
        F.bround(F.lit(100).cast("decimal(20,0)") * s / total, 0)
    ).cast("int")
    return out.select("file_id", s.alias("successes"), total.alias("total"), pct.alias("pct"))


def status_report(files: DataFrame) -> DataFrame:
    """Every result sorted by publisher within its snapshot, with value, period or note."""
    e = latest_result_elements(files)
    ok = F.col("status") == "success"
    order = Window.partitionBy("file_id").orderBy(F.col("estado").asc_nulls_first(), "pos")
    return e.select(
        "file_id", F.row_number().over(order).cast("int").alias("ordinal"), "estado", "status",
        F.when(ok, F.col("valor")).alias("value"),
        F.when(ok, F.format_string("%02d/%04d", "mes_referencia", "ano_referencia")).alias("period"),
        F.substring("message", 1, 30).alias("note"),
    )
