"""Token counts of texts in one piece and in overlapping chunks against the library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from obralens.llm import token_counts

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))


def _texts() -> list[str | None]:
    """Texts made up for this test: prose, scripts without spaces, unknown characters, marks, and no pattern at all."""
    rng = random.Random(3)
    words = ["construction", "über", "preço", "a", "12.345,67", "  ", "\n\n", "▁", "<s>", "</s>", "naïve", "雨水", "\U0001F9FF"]
    mixed = " ".join(rng.choice(words) for _ in range(3000))
    unbroken = "".join(rng.choice("abcdefghij雨水漢字\U0001F9FF") for _ in range(9000))
    return [None, "", " ", "one", mixed, mixed, unbroken, "a" * 5000, "ab " * 2000, "\U0001F9FF" * 700, "\0x\0 " * 900]


def test_counts_equal_the_library_whatever_the_chunks(spark, library):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, n_tokens int")
    for step, overlap in ((1 << 15, 512), (700, 64), (90, 16)):
        found = token_counts.count_tokens(docs, step=step, overlap=overlap, limit=3000)
        assert found.columns == ["doc_id", "text", "key", "n_bytes", "n_tokens", "over_limit"]
        rows = {r["doc_id"]: r for r in found.collect()}
        for i, text in enumerate(texts):
            n = len(library.encode(text or ""))
            assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((text or "").encode()), n, n > 3000), i


def test_an_empty_table_has_no_counts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "text string")).count() == 0
