"""A publisher with extraction code of its own, and what it leaves alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from obralens.plans.collector import capture_values, extract_values
from obralens.sources.tables import Tables


def test_a_new_publisher_brings_its_strategy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    renamed = lambda table: table.filter("source_id = 'SC'").withColumn("source_id", F.lit("ZZ"))
    rules = renamed(t.publishers).withColumn("value_rules", F.array(F.lit("page_size")))
    page_size = lambda tables, caps: tables.captures.join(caps, ["capture_id", "source_id"], "left_semi").select(
        "capture_id", F.length("html").cast("decimal(18,4)").alias("value"))
    found = capture_values(Tables(spark, folder, strategies={"page_size": page_size}, publishers=t.publishers.unionByName(rules),
                                  captures=t.captures.unionByName(renamed(t.captures)))).collect()
    sizes = {r["capture_id"]: r["n"] for r in t.captures.filter("source_id = 'SC'").select("capture_id", F.length("html").alias("n")).collect()}
    assert {r["capture_id"]: r["value"] for r in found if r["source_id"] == "ZZ"} == sizes and sizes
    assert {r["strategy"] for r in found if r["value"] is not None and r["source_id"] == "ZZ"} == {"page_size"}
    assert sorted(map(str, (r for r in found if r["source_id"] != "ZZ"))) == sorted(map(str, extract_values(spark, folder).collect()))
