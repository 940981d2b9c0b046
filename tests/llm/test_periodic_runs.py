"""Periodic runs against a plain search through all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from obralens.llm import periodic_runs


def _plain(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, if the period is its smallest."""
    runs, n = {}, len(words)
    for period in range(1, n // min_exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_exponent * period):
                runs.setdefault((start, length), period)  # periods rise, so the smallest stays
            start = max(end, start) + 1
    return sorted((s, l, p) for (s, l), p in runs.items())


@pytest.mark.parametrize("min_length,min_exponent", [(24, 3), (6, 3), (4, 2), (9, 4), (1, 2)])
def test_runs_equal_a_plain_search(min_length, min_exponent):
    rng = random.Random(min_length)
    for trial in range(250):
        words: list[int] = []
        while len(words) < rng.randrange(1, 160):
            block = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(1, 12))]
            words += (block * rng.randrange(1, 9))[:rng.randrange(1, 80)]
        numbers = np.array(words, np.int64)
        assert periodic_runs.find_runs(numbers, min_length, min_exponent) == _plain(words, min_length, min_exponent), words


def test_rows_of_every_kind(spark):
    chant = "we want it now " * 10
    rows = [(1, f"he said {chant}and left", 5), (1, f"he said {chant}and left", 5), (2, None, None), (3, "", 1), (4, " \n", 1),
            (5, "one two  three", 1), (6, "雨 " * 50_000, 2), (None, chant.replace(" ", " "), 1)]
    found = periodic_runs.collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, `start` int"))
    assert found.columns == ["doc_id", "text", *periodic_runs.RESULTS]
    by_id = {r["doc_id"]: r for r in found.collect()}
    first = by_id[1]
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (1, 2, 40, 4, 10_000)
    assert first["collapsed"] == "he said we want it now and left" and first["runs"] == [[2, 40, 4]]
    assert first["runs_sha256"] == hashlib.sha256(b"2,40,4\n").hexdigest()
    for i, text in ((2, ""), (3, ""), (4, ""), (5, "one two three"), (None, rows[-1][1])):
        assert (by_id[i]["n_runs"], by_id[i]["start"], by_id[i]["collapsed"]) == (0, None, text)
    assert (by_id[6]["length"], by_id[6]["collapsed"]) == (50_000, "雨") and found.count() == len(rows)
    assert found.limit(0).count() == 0
