"""Groups of things that are linked directly or through others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.tables import written


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of every pair ``(a[i], b[i])``; a label is the smallest place in its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for all nodes of the links ``a``, ``b`` (long).

    Large-star and small-star steps take turns: each node sends its larger,
    then its smaller neighbours to the smallest one it knows, until every group
    is a star around its smallest node.  Only minima are gathered for a node,
    so a node with very many links is no burden.
    """
    stars = written(links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "links")
    state = None
    while True:
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state or not found[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                stars.select("low", "low").distinct())
        state = found
        both = stars.select("high", "low").union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.filter("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high").filter("low != least").select("low", "least")
                   .union(least).toDF("high", "low").distinct())
        stars = written(smaller, "links")
