"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are dealt out by a vantage-point tree: each inner node holds a
fingerprint and a radius and sends the others in or out by their distance to
it.  By the triangle inequality two fingerprints at ``max_bits`` or fewer
differ by no more than that in their distance to any vantage point, so copying
a band of that width across the boundary brings every such pair together in
some leaf, where all pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import quoted
from obralens.llm.groups import linked_groups, merge_labels
from obralens.llm.tables import written
from obralens.session import make_importable

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64 majority bits of a text's shingle hashes; a text without words has none set."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """``docs`` with a column ``fp``: the fingerprint's bits as a signed long."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.fromiter((fingerprint(t, shingle) for t in part), np.uint64, len(part)).view(np.int64))

    return docs.withColumn("fp", of(quoted(text_col)))


class VantageTree:
    """Deals fingerprints to leaves so that each pair within ``reach`` bits meets in one of them."""

    def __init__(self, sample: np.ndarray, reach: int, leaf: int, seed: int = 1):
        self.reach = reach
        self.nodes: list[tuple[np.uint64, int, int, int]] = []
        self.leaf_sizes: list[int] = []
        self.root = self._grow(sample, leaf, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        """The number of a node, or -1 - the number of a leaf."""
        best = None
        if len(points) > leaf:
            for vantage in rng.choice(points, 8):
                upto = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
                inside = upto[:64]
                outside = len(points) - np.concatenate([np.zeros(self.reach, np.int64), upto])[:64]
                work = inside.astype(float) ** 2 + outside.astype(float) ** 2
                radius = int(work.argmin())
                if best is None or work[radius] < best[0]:
                    best = work[radius], vantage, radius
        if best is None or best[0] > 0.9 * len(points) ** 2:
            self.leaf_sizes.append(len(points))
            return -len(self.leaf_sizes)
        _, vantage, radius = best
        at = len(self.nodes)
        self.nodes.append((vantage, radius, 0, 0))
        inside, outside = self._split(points, vantage, radius)
        self.nodes[at] = (vantage, radius, self._grow(points[inside], leaf, rng), self._grow(points[outside], leaf, rng))
        return at

    def _split(self, points: np.ndarray, vantage: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(points ^ vantage).astype(np.int16)
        return distance <= radius, distance > radius - self.reach

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaf numbers with the places of the points that go there."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                yield -1 - node, at
            elif len(at):
                vantage, radius, low, high = self.nodes[node]
                inside, outside = self._split(points[at], vantage, radius)
                todo += [(low, at[inside]), (high, at[outside])]


def _close_pairs(table: pa.Table, reach: int) -> pa.Table:
    """Links from fingerprints of one leaf, or of two parts of it, to the first of their group."""
    points = table.column("fp").to_numpy().astype(np.int64).view(np.uint64)
    part = table.column("part").to_numpy()
    order = np.argsort(part, kind="stable")
    points, part = points[order], part[order]
    half = int((part == part[0]).sum())
    crossed = half < len(points)  # two parts: each is compared within itself elsewhere
    labels = np.arange(len(points))
    for start in range(0, half, 256):
        stop = min(start + 256, half)
        others = half if crossed else start
        a, b = np.nonzero(np.bitwise_count(points[start:stop, None] ^ points[None, others:]) <= reach)
        labels = merge_labels(labels, a + start, b + others)
    moved = np.nonzero(labels != np.arange(len(points)))[0]
    points = points.view(np.int64)
    return pa.table({"a": points[moved], "b": points[labels[moved]]})


def close_fingerprints(distinct: DataFrame, max_bits: int, leaf: int = 4096, sample: int = 1 << 18) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``fp`` (each once) within ``max_bits`` of each other.

    The tree is grown on a sample of one fingerprint in 32, ``sample`` at the
    most.  Leaves that stay larger than ``leaf``, as those of a dense group
    that no radius divides, are compared in pairs of parts.
    """
    total = distinct.count()
    one_in = max(32, -(-total // sample))
    picked = distinct.filter(F.pmod(F.xxhash64("fp"), F.lit(one_in)) == 0).toPandas()["fp"]
    tree = VantageTree(np.sort(picked.to_numpy(np.int64)).view(np.uint64), max_bits, max(1, leaf // one_in))
    parts = [max(1, math.ceil(n * one_in / (2 * leaf))) for n in tree.leaf_sizes]

    def deal(batches):
        for batch in batches:
            points = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for number, at in tree.deal(points):
                mine, n = points[at], parts[number]
                part = (mine * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n)
                for other in range(n):
                    yield pa.RecordBatch.from_pydict({
                        "leaf": np.full(len(at), number), "low": np.minimum(part, other).astype(np.int64),
                        "high": np.maximum(part, other).astype(np.int64), "part": part.astype(np.int64),
                        "fp": mine.view(np.int64)})

    dealt = distinct.select("fp").mapInArrow(deal, "leaf long, low long, high long, part long, fp long")
    return dealt.groupBy("leaf", "low", "high").applyInArrow(lambda t: _close_pairs(t, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """For each document its ``fingerprint`` (16 hex digits) and ``component_id``.

    Two documents are linked when their fingerprints differ in ``max_bits`` or
    fewer; ``component_id`` is the smallest id that links reach from a
    document, itself included.  Words are lower-cased (A to Z) and split at
    white space; a text of fewer than ``shingle`` words is one shingle.  Null
    and blank texts have the fingerprint zero, which links as any other.  Rows
    that repeat an id each get a row, and rows without an id link but never
    name a group.
    """
    make_importable(docs.sparkSession)
    marked = written(fingerprints(docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text")), "text", shingle)
                     .select("id", "fp"), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = linked_groups(close_fingerprints(distinct, max_bits)).toDF("fp", "root")
    member = distinct.join(groups, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first_id")
    names = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
