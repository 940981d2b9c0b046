"""Global numbering spreads over partitions and still gives 1..n in sort order."""

from __future__ import annotations

from pyspark.sql import functions as F

from obralens.operators.merge import with_position


def test_positions_follow_the_order_across_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k")).repartition(5)
    got = with_position(df, ["k"]).select("position", "k").collect()
    assert sorted(r.position for r in got) == list(range(1, 2001))
    assert all(r.position == r.k + 1 for r in got)
