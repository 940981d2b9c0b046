"""Held-out accuracy of the whole month run.

Earlier compiled CSV outputs were written by the collector itself, so where a
run target succeeds and a compiled file holds the same key, the extracted
value should be one of the compiled values.  Later revisions of a month are
the only allowed disagreement, so a small share may differ.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from obralens.operators.merge import KEY
from obralens.plans import collector
from obralens.sources.compiled import compiled_rows
from obralens.sources.tables import Tables


def test_successes_agree_with_compiled_outputs(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    audit = collector.audit_availability(spark, tables).filter(F.col("status") == "success").select(
        "source_id", F.month("period").alias("ref_month"), F.year("period").alias("ref_year"), "series",
        F.round(F.col("value").cast("double"), 3).alias("value"))
    truth = compiled_rows(Tables(spark, tables).compiled_files).groupBy(*KEY).agg(
        F.collect_set(F.round("value", 3)).alias("values"))
    joined = audit.join(truth, KEY).select(F.array_contains("values", F.col("value")).alias("agrees")).collect()
    assert len(joined) >= 10
    share = sum(r.agrees for r in joined) / len(joined)
    assert share >= 0.95, f"{share:.3f} of {len(joined)} successes agree with compiled outputs"
