"""Stretches of a text that repeat the same few words over and over, found from shared prefixes of suffixes.

Two suffixes that share a long prefix and start close to each other overlap in
it, so the words between their starts repeat.  Suffixes are united into
classes by decreasing length of the shared prefix, as edges in Kruskal's
algorithm, and every class keeps its positions in order.  Positions that become
neighbours in a class at a distance within their shared prefix span a run: its
period is the distance, and no smaller one exists, since that would have
put another position between them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import others, quoted
from obralens.session import make_importable

def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _classes(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct values, in their order."""
    return np.unique(values, return_inverse=True)[1]


def _may_repeat(words: np.ndarray, length: int) -> bool:
    """False only if no ``length`` words in a row occur twice; told from their hashes, which costs one sort."""
    hashes, reach = words.astype(np.uint64) + np.uint64(1), 1
    while reach < length:
        by = min(reach, length - reach)
        hashes, reach = hashes[:-by] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + hashes[by:], reach + by
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _ranks(words: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes that share ``least`` words or more with another one, sorted, and the ranks of all prefixes by length.

    A rank tells the prefixes of one length apart and keeps the order of
    shorter ones.  Lengths double until no two suffixes are alike.
    """
    n = len(words)

    def longer(rank: np.ndarray, by: int) -> np.ndarray:
        after = np.zeros(n, np.int64)
        after[:n - by] = rank[by:] + 1
        return _classes(rank * (n + 2) + after)

    levels, length = [], 1
    rank = _classes(words)
    while 2 * length <= least:
        rank, length = longer(rank, length), 2 * length
    if length < least:
        rank, length = longer(rank, least - length), least
    while True:
        levels.append((length, rank))
        shared = np.bincount(rank)[rank] > 1
        shared[max(0, n - length + 1):] = False  # prefixes that the end cuts short
        if not shared.any() or length >= n:
            break
        rank, length = longer(rank, length), 2 * length
    first = levels[0][1]
    alike = np.bincount(first)[first] > 1
    alike[max(0, n - least + 1):] = False
    suffixes = np.nonzero(alike)[0]
    return suffixes[np.argsort(rank[suffixes], kind="stable")], levels


def _shared_prefixes(words: np.ndarray, order: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the next one."""
    a, b = order[:-1].copy(), order[1:].copy()
    n, found = len(words), np.zeros(len(a), np.int64)

    def step(length: int, rank: np.ndarray) -> np.ndarray:
        fits = np.maximum(a, b) + length <= n
        same = fits & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        for x in (a, b, found):
            x[same] += length
        return same

    for length, rank in reversed(levels):
        step(length, rank)
    while step(1, words).any():  # fewer words than the shortest level
        pass
    return found


def find_runs(words: np.ndarray, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a row of word numbers, by start and period.

    A run keeps its smallest period as far as it can on both sides, and is at
    least ``min_length`` words and ``min_exponent`` periods long (2 or more).
    """
    n = len(words)
    least = max(1, -(-min_length * (min_exponent - 1) // min_exponent))  # shared by suffixes one period apart
    if n < min_length or not _may_repeat(words, least):
        return []
    order, levels = _ranks(words, least)
    if len(order) < 2:
        return []
    shared = _shared_prefixes(words, order, levels)
    del levels
    edges = np.nonzero(shared >= least)[0]
    edges = edges[np.argsort(-shared[edges], kind="stable")]

    # Union-find over places in ``order``; a class's root holds its positions in order.
    above = list(range(len(order)))
    held: list[list[int] | None] = [[p] for p in order.tolist()]
    text, runs = words.tolist(), []

    def root(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    for edge, prefix in zip(edges.tolist(), shared[edges].tolist()):
        a, b = root(edge), root(edge + 1)
        if len(held[a]) < len(held[b]):
            a, b = b, a
        large, small, reach = held[a], held[b], prefix // (min_exponent - 1)
        above[b], held[b] = a, None
        for k, at in enumerate(small):
            place = bisect_left(large, at)
            near = []
            if place and (not k or large[place - 1] != small[k - 1]):
                near.append((large[place - 1], at))
            if place < len(large) and (k + 1 == len(small) or large[place] < small[k + 1]):
                near.append((at, large[place]))
            for i, j in near:
                if j - i <= reach and prefix + j - i >= min_length and (not i or text[i - 1] != text[j - 1]):
                    runs.append((i, prefix + j - i, j - i))
            insort(large, at, lo=place)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _kept(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words no run holds after its first period."""
    steps = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return np.cumsum(steps[:n]) == 0


RESULTS = {"n_runs": pa.int64(), "start": pa.int64(), "length": pa.int64(), "period": pa.int64(),
           "exponent_milli": pa.int64(), "runs": pa.list_(pa.list_(pa.int64())), "runs_sha256": pa.string(),
           "collapsed": pa.string(), "collapsed_sha256": pa.string()}


def _described(text: str | None, min_length: int, min_exponent: int) -> tuple:
    words = (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space alone
    runs = find_runs(_numbered(words), min_length, min_exponent)
    top: tuple = (None,) * 4
    if runs:
        best = runs[0]
        for run in runs[1:]:  # exact comparison of length / period
            if run[1] * best[2] > best[1] * run[2]:
                best = run
        top = (*best, 1000 * best[1] // best[2])
        words = [w for w, keep in zip(words, _kept(len(words), runs)) if keep]
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = b" ".join(words)
    return (len(runs), *top, runs, hashlib.sha256(listed.encode()).hexdigest(), collapsed.decode(),
            hashlib.sha256(collapsed).hexdigest())


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """``docs`` with the periodic runs of every whole text and the text without their repetitions.

    Words are separated by ASCII white space.  ``runs`` lists start, length and
    period of each run in words, by start and period; ``start``, ``length``,
    ``period`` and ``exponent_milli`` (1000 * length / period, rounded down)
    are of the run with the greatest exponent, the first of equals, null
    without runs.  ``collapsed`` holds the words that no run repeats after its
    first period, joined by one space, and the two sha256 columns are digests
    of the runs, one ``start,length,period`` a line, and of ``collapsed``.
    Null and blank texts have no runs and no words.  Repeated rows each get
    their results; input columns with the name of a result are replaced.
    """
    make_importable(docs.sparkSession)
    schema = ("n_runs long, start long, length long, period long, exponent_milli long, runs array<array<long>>, "
              "runs_sha256 string, collapsed string, collapsed_sha256 string")

    @F.arrow_udf(schema)
    def described(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            rows = [_described(t.as_py(), min_length, min_exponent) for t in part]
            columns = zip(*rows) if rows else [[]] * len(RESULTS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULTS.values())], names=list(RESULTS))

    found = docs.select(F.struct(*others(docs, *RESULTS), F.lit(0).alias("_")).alias("row"), described(quoted(text_col)).alias("found"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in RESULTS]
    return found.select(*kept, "found.*")
