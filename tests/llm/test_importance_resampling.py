"""Importance resampling against plain Python, and the quickselect against sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from obralens.llm import importance_resampling


def _expected(rows: list[tuple], target: list[str | None], percent: int, min_words: int, longest: int, n: int) -> Counter:
    def features(text: str | None) -> tuple[int, list[int]]:
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % n for r in runs]

    held = [features(r[1]) for r in rows]
    s, t = Counter(b for _, f in held for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total(), t.total()
    scored = []
    for (name, *_), (n_words, f) in zip(rows, held):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + n) / ((s[b] + 1) * (all_t + n)))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        scored.append((name, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-x[4], x[0] is None, x[0] or 0) for x in scored if x[1] >= min_words)
    ranks = {(name, score): place for place, (score, _, name) in enumerate(able[:len(able) * percent // 100], 1)}
    return Counter((x[0], x[2], x[3], x[4], ranks.get((x[0] or 0, -x[4])) if x[1] >= min_words else None) for x in scored)


@pytest.mark.parametrize("percent,longest,buckets", [(10, 1, 10_000), (35, 2, 50), (100, 3, 7)])
def test_scores_and_ranks_equal_plain_python(spark, percent, longest, buckets):
    rng = random.Random(percent)
    words = ["Cement", "brick", "PREÇO", "preço", "42", "m²", "steel", "x", "_", "雨水"]
    rows = [(i, rng.choice((" ", ", ", "\n")).join(rng.choices(words, k=rng.randrange(0, 60))), "r", i % 3) for i in range(400)]
    rows += [(400, None, None, None), (401, "", "", 1), (402, "-- ?! \0", None, 1), (403, "brick " * 60_000, None, 2)]
    target = ["cement brick steel " * 9, None, "", "m² 42"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string, rank int")
    found = importance_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent,
                                           min_words=5, longest=longest, n_buckets=buckets)
    assert found.columns == ["doc_id", "row", "n_features", "weight", "score", "rank"]
    assert Counter(found.drop("row").collect()) == _expected(rows, target, percent, 5, longest, buckets)


def test_repeated_rows_and_rows_without_an_id_take_gapless_ranks(spark):
    rows = [(7, "one two three")] * 30 + [(None, "four five six")] * 3 + [(7, "another text here")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance_resampling.resample(docs, docs.limit(0), percent=40, min_words=2).collect()
    assert len(found) == 35 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 15))
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0


def test_quickselect_finds_every_place(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(6), rng.randrange(40)) for _ in range(500)]
    table = spark.createDataFrame(rows, "a long, b long")
    for k in (1, 2, 250, 499, 500):
        assert tuple(importance_resampling.kth_key(table, ["a", "b"], k, pivots=3)) == sorted(rows)[k - 1]
