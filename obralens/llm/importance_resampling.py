"""A sample of documents that reads like a target text collection, drawn by importance weights.

The words of both collections are counted in hashed buckets.  A document's
weight is the mean log ratio of its buckets, looked up in one array, and with
Gumbel noise added the greatest scores are a draw without return.

The lowest drawn score is found by a distributed quickselect: counts of rows
below, at and above random pivot keys narrow the range of keys that holds it,
and only the drawn rows are sorted to be ranked.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from obralens.llm.columns import let, others, quoted
from obralens.llm.tables import written
from obralens.operators.merge import with_position

BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # all of ASCII but digits and small letters
HASHES = 1 << 32  # number of values that eight hex digits take
PIVOTS = 15


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; A to Z become small, other letters stay."""
    small = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(small, BETWEEN_WORDS), lambda w: w != "")


def _buckets(words: Column, longest: int, n_buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest`` words."""
    def of(features: Column) -> Column:
        return F.transform(features, lambda f: (F.crc32(f.cast("binary")) % n_buckets).cast("int"))

    def runs(n: int) -> Column:
        return F.when(F.size(words) >= n, F.transform(
            F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.array_join(F.slice(words, i, n), " "))
        ).otherwise(F.array().cast("array<string>"))

    return of(words) if longest == 1 else F.concat(of(words), *[of(runs(n)) for n in range(2, longest + 1)])


def _counts(rows: DataFrame, n_buckets: int) -> list[int]:
    """How many features of all rows lie in each bucket."""
    found = rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = [0] * n_buckets
    for row in found:
        counts[row["bucket"]] = row["count"]
    return counts


def _gains(source: list[int], target: list[int]) -> list[int]:
    """Thousand times the log of how much more often the target holds each bucket, rounded down."""
    n, all_s, all_t = len(source), float(sum(source)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (all_s + n) / ((s + 1.0) * (all_t + n)))) for s, t in zip(source, target)]


def kth_key(rows: DataFrame, key: list[str], k: int, pivots: int = PIVOTS, seed: int = 0) -> Row:
    """The ``k``-th smallest key (from 1) among rows that hold ``k`` or more; keys may repeat but not be null.

    Each pass draws random pivots from the keys that are still possible and
    counts, for all at once, the rows between and at them.
    """
    types = [rows.schema[c].dataType for c in key]
    whole = F.struct(*key)
    fixed = lambda at: F.struct(*[F.lit(v).cast(t).alias(c) for c, v, t in zip(key, at, types)])
    low = high = None
    while True:
        inside = rows.select(*key)
        if low is not None:  # the bound on the first column alone reaches the scan
            inside = inside.filter((F.col(key[0]) >= F.lit(low[0])) & (whole > fixed(low)))
        if high is not None:
            inside = inside.filter((F.col(key[0]) <= F.lit(high[0])) & (whole < fixed(high)))
        seed += 1
        drawn = inside.distinct().orderBy(F.xxhash64(F.lit(seed), *key)).limit(pivots).orderBy(*key).collect()
        # Even slots hold the rows between pivots, odd ones those at a pivot.
        slot = sum(((whole >= fixed(p)).cast("int") + (whole > fixed(p)).cast("int") for p in drawn), F.lit(0))
        counts = {r["slot"]: r["count"] for r in inside.groupBy(slot.alias("slot")).count().collect()}
        for at in range(2 * len(drawn) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return drawn[at // 2]
        low, high = drawn[at // 2 - 1] if at else low, drawn[at // 2] if at < 2 * len(drawn) else high


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 10,
             min_words: int = 20, longest: int = 1, n_buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``docs`` without the text, with ``n_features``, ``weight``, ``score`` and ``rank`` (all long).

    Features are all runs of 1 to ``longest`` words.  Of the documents with
    ``min_words`` or more, ``percent`` in a hundred with the highest scores are
    drawn and ranked from 1, equal scores by id; the others' rank is null.
    Noise comes from a hash of seed and id.  Null and blank texts have no
    features and weight 0; rows without an id share their noise and come last
    among equals.  Rows that agree in id, text and score take any of their
    ranks.  An empty input gives no rows; input columns with the name of a
    result are replaced.
    """
    results = ("n_features", "weight", "score", "rank")
    text = quoted(text_col)
    rest = F.struct(*others(docs.drop(text_col), *results), F.lit(0).alias("_"))
    found = written(docs.select(rest.alias("row"), quoted(id_col).alias("id"), F.xxhash64(text).alias("same"), let(
        _words(text), lambda w: F.struct(F.size(w).alias("n_words"), _buckets(w, longest, n_buckets).alias("buckets")))
        .alias("found")).select("row", "id", "same", "found.*"), "features")
    aim = target.select(let(_words(text), lambda w: _buckets(w, longest, n_buckets)).alias("buckets"))

    gains = F.split(F.lit(",".join(map(str, _gains(_counts(found, n_buckets), _counts(aim, n_buckets))))), ",").cast("array<long>")
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda sum_, bucket: sum_ + gains[bucket])
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / HASHES)))
    scored = written(
        found.select("row", "id", "same", (F.col("n_words") >= min_words).alias("long_enough"),
                     F.size("buckets").cast("long").alias("n_features"), total.alias("total"), noise.alias("noise"))
        .withColumn("weight", F.when(F.col("n_features") > 0, F.floor(F.col("total") / F.col("n_features"))).otherwise(0))
        .select("*", (F.col("weight") + F.col("noise")).alias("score"))
        .select("row", "long_enough", "n_features", "weight", "score", (-F.col("score")).alias("below"),
                F.col("id").isNull().alias("unnamed"), "id", "same"), "scores")

    names = [F.col("row")[c].alias(c) for c in docs.columns if c != text_col and c.lower() not in results]
    key = ["below", "unnamed", "id", "same"]
    n = scored.filter("long_enough").count() * percent // 100
    if not n:
        return scored.select(*names, *results[:3], F.lit(None).cast("long").alias("rank"))
    last = kth_key(scored.filter("long_enough"), key, n)
    bound = F.struct(*[F.lit(v).cast(scored.schema[c].dataType).alias(c) for c, v in zip(key, last)])
    drawn = F.col("long_enough") & (F.struct(*key) <= bound)
    ranked = with_position(scored.filter(drawn), key, "place")
    rank = F.when(F.col("place") <= n, F.col("place")).cast("long").alias("rank")
    return scored.filter(~drawn).withColumn("place", F.lit(None).cast("long")).unionByName(ranked).select(*names, *results[:3], rank)
