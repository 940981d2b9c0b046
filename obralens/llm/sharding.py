"""Uniformly random shards of exact size, by drawing how many rows each block sends to each shard.

A uniform shuffle fixes only how many rows go from every block of the input to
every shard; given those counts, any rows of the block will do.  The counts
are drawn exactly (hypergeometric draws, row by row of the matrix), each block
is permuted and dealt by its counts, and each shard is permuted again on
arrival.  All randomness comes from hashes of the row keys and the seed, so a
task that runs again after a lost executor makes the same choices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.llm.columns import others, quoted


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without return from ``good + bad`` are good, for numbers of any size."""
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mean = n * good / total
    spread = math.sqrt(mean * (bad / total) * (total - n) / max(1, total - 1)) + 1
    low, high = max(low, int(mean - 14 * spread)), min(high, int(mean + 14 * spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(n - k) - np.log(k + 1) - np.log(bad - n + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], side="right"))


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows sent from each block to each shard, distributed as in a uniform shuffle of all rows."""
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = np.zeros((len(block_rows), len(shard_rows)), dtype=np.int64)
    for b, rows in enumerate(block_rows):
        rest = sum(room)
        for s in range(len(room)):
            rest -= room[s]
            matrix[b, s] = draw_hypergeometric(rng, room[s], rest, rows)
            rows -= matrix[b, s]
            room[s] -= matrix[b, s]
    return matrix


def shuffle_into_shards(rows: DataFrame, keys: list[str], n_shards: int, seed: int = 7) -> DataFrame:
    """Every row with its ``shard`` (int from 0) and ``slot`` (long, gapless from 0 in each shard).

    Shard sizes differ by at most one row and every arrangement is equally
    likely.  ``keys`` name the columns that tell rows apart; rows that agree in
    all of them take any of their places.  Null keys are ordinary keys, an
    empty input gives no rows, and input columns called ``shard`` or ``slot``
    are replaced.
    """
    spark = rows.sparkSession
    draws = [F.xxhash64(F.lit(seed + i), *[quoted(k) for k in keys]) for i in range(3)]
    total = rows.count()
    n_blocks = max(1, math.isqrt(total))
    base = rows.select(F.struct(*others(rows, "shard", "slot")).alias("row"),
                       F.pmod(draws[0], F.lit(n_blocks)).alias("block"),
                       draws[1].alias("dealt"), draws[2].alias("placed"))

    counts = {r["block"]: r["count"] for r in base.groupBy("block").count().collect()}
    blocks = sorted(counts)
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    ends = np.cumsum(communication_matrix([counts[b] for b in blocks], sizes, seed), axis=1)
    dealt_to = spark.createDataFrame([(b, e.tolist()) for b, e in zip(blocks, ends)],
                                     "block long, ends array<long>")

    local = Window.partitionBy("block").orderBy("dealt", "placed")
    sent = (base.withColumn("n", F.row_number().over(local)).join(dealt_to, "block")
            .select("row", "placed", F.pmod("placed", F.lit(n_blocks)).alias("part"),
                    F.size(F.filter("ends", lambda e: e < F.col("n"))).alias("shard")))

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    arrived = Window.partitionBy("shard", "part").orderBy("placed")
    return (sent.withColumn("n", F.row_number().over(arrived)).join(offsets, ["shard", "part"])
            .select("row.*", "shard", (F.col("offset") + F.col("n") - 1).alias("slot")))
