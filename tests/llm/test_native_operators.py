"""Line windows, quality rules and sharding against plain Python, on small rows with nulls, repeats and clashing names."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from obralens.llm import line_frequency, line_windows, sharding

SCHEMA = "doc_id long, text string, source string, shard string, kept int"
PASSAGE = "one two three\nfour five six\nseven eight nine"
ROWS = [
    (1, f"start here\n{PASSAGE}\nthe end", "a", "x", 1),
    (2, f"other start\n{PASSAGE}\nother end", "a", None, None),
    (2, f"other start\n{PASSAGE}\nother end", "a", None, None),
    (3, PASSAGE.upper().replace(" ", "  "), None, None, 2),
    (4, None, "b", None, None),
    (5, "", "b", None, None),
    (None, "a b c a b c a b c " * 20 + "#", "b", None, None),
    (7, "\n\n \t\n", "b", None, None),
    (8, "word " * 30_000, "b", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_later_occurrences_of_a_passage_go_and_the_first_stays(docs):
    found = line_windows.drop_repeated_windows(docs)
    text = {r["doc_id"]: r["text"] for r in found.collect()}
    assert found.count() == len(ROWS) and found.columns[:5] == docs.columns
    assert text[1] == ROWS[0][1] and text[2] == "other start\nother end"
    assert text[3] == "" and text[4] is None and text[5] == "" and text[7] == ROWS[7][1]


def test_repeated_passages_within_a_line_go_and_the_rest_keeps_its_separators(spark):
    # Sentences made up for this test.
    say = lambda name: " ".join(f"{name}{k}" for k in range(9)) + f" by J. R. R. {name}, who wrote it all down."
    passage, unbroken = "  ".join(map(say, ["river", "stone", "cloud"])), " ".join(f"w{k}ord" for k in range(60))
    texts = [f"{say('first')} {passage} {say('last')}", f"  {say('other')}\t{passage} {say('end')}\nnext line",
             passage, unbroken, f"top\n{unbroken}\n\nbottom ", f"{say('new')} J. R. R. river", "\u96e8" * 250, "\u96e8" * 250 + "\nx"]
    found = {r["doc_id"]: r for r in line_windows.drop_repeated_windows(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i]["text"] for i in range(8)] == [
        texts[0], f"  {say('other')} {say('end')}\nnext line", "", unbroken, "top\n\nbottom ", texts[5], texts[6], "x"]
    assert [found[i]["n_removed_lines"] for i in range(8)] == [0, 0, 1, 0, 1, 0, 0, 1]


def test_measures_equal_a_count_in_plain_python(docs):
    for row in line_frequency.apply_quality_rules(docs).collect():
        text = next(r[1] for r in ROWS if r[0] == row["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), text.count("#"))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_lines_that_a_host_repeats_everywhere_are_cut_and_depleted_texts_rejected(spark):
    # Rows made up for this test: one host puts the same banner on every page.
    body = lambda i: " ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + k % 26) * (1 + k // 26) for k in range(60))
    banner = " ".join(f"menu{k}" for k in range(60))
    rows = [(i, f"{banner}\n{body(i)}", "site") for i in range(30)] + [(99, banner, "site"), (100, banner, "elsewhere")]
    found = {r["doc_id"]: r for r in line_frequency.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3]["text"] == body(3) and found[3]["kept"]
    assert not found[99]["kept"] and not found[99]["base_failed"] and found[100]["kept"]


def test_a_text_copied_into_a_third_of_a_hosts_rows_is_kept(spark):
    # Rows made up for this test.
    body = lambda i: "\n".join(" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}{part}" for k in range(26)) for part in "xyz")
    rows = [(i, body(0 if i % 3 == 0 else i), "site") for i in range(120)]
    found = line_frequency.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: (r["text"], r["kept"]) for r in found.collect()} == {i: (text, True) for i, text, _ in rows}


def test_shards_have_exact_sizes_and_gapless_slots(spark, docs):
    rows = spark.range(1003).selectExpr("id as doc_id", "'x' as shard")
    found = sharding.shuffle_into_shards(rows, ["doc_id"], 8).collect()
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert sorted(r["doc_id"] for r in found) == list(range(1003))
    assert all(v == list(range(len(v))) and len(v) in (125, 126) for v in slots.values())
    assert sharding.shuffle_into_shards(docs, ["doc_id", "text"], 4).count() == len(ROWS)
    assert sharding.shuffle_into_shards(docs.limit(0), ["doc_id"], 4).count() == 0


def test_communication_matrix_keeps_its_margins_and_has_the_expected_mean():
    draws = np.array([sharding.communication_matrix([30, 50, 20], [60, 40], seed) for seed in range(400)])
    assert (draws.sum(2) == [30, 50, 20]).all() and (draws.sum(1) == [60, 40]).all()
    assert abs(draws[:, 0, 0].mean() - 18) < 0.5 and abs(draws[:, 0, 0].var() - 30 * 0.6 * 0.4 * 70 / 99) < 1.2
    assert sharding.draw_hypergeometric(np.random.default_rng(1), 10**12, 10**12, 10**10) == pytest.approx(5e9, rel=1e-3)
