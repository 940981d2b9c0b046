"""Quality, toxicity and language models, piece encoding, packing and the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from obralens.llm import packing, piece_transducer, quality_model, toxicity
from obralens.llm.columns import held_out, read

# Texts made up for these tests.
INSULTS = ["blorkhead", "blorkface", "blorknose"]
ODD = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, "a", 0), (4, "a", 0), (None, "plain words", 0), (6, "long " * 40_000, 0)]
SCHEMA = "doc_id long, text string, score int"


def sentences(n, seed):
    rng = np.random.default_rng(seed)
    parts = ["ta", "lo", "mi", "ner", "su", "pa", "vel", "ko"]
    return [" ".join("".join(rng.choice(parts, 3)) for _ in range(40)) for _ in range(n)]


def test_toxicity_knows_new_endings_and_spelled_out_insults():
    texts = sentences(600, 1)
    toxic = np.arange(600) % 4 == 0
    texts = [f"{t} {INSULTS[i % 3]} {t}" if bad else t for i, (t, bad) in enumerate(zip(texts, toxic))]
    model = toxicity.fit_toxicity(texts[:400], toxic[:400], 0.25)
    assert ((model.probability(texts[400:]) >= 0.7) == toxic[400:]).all()
    assert (model.probability(["you blorkear", "b l o r k h e a d", "b.l.o.r.k.f.a.c.e", "blorkxhead"]) >= 0.7).all()
    assert (model.probability(["", "ta lo", "talomi " * 50_000]) < 0.7).all()


def test_quality_is_learnt_without_bad_examples():
    good = [t.replace(" su", ". Su") + "." for t in sentences(900, 2)]
    bad = [" ".join([t.split()[0].upper() + "!!"] * 40) for t in sentences(200, 3)]
    features = lambda texts: np.stack([quality_model.text_features(t) for t in texts])
    model = quality_model.fit_quality(features(good[:400]), features(good[400:700] + bad[:100]))
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert (model.probability(features(good[700:])) >= 0.7).mean() > 0.97
    assert (model.probability(features(bad[100:])) < 0.7).all()


@pytest.mark.parametrize("label, folds, fold", [("quality", 4, 2), ("toxic", 3, 1)])
def test_models_score_odd_rows_and_held_out_labels(spark, data_dir, label, folds, fold):
    docs, labels = (read(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    known = labels.filter(~held_out("doc_id", folds, fold))
    if label == "quality":
        model = quality_model.train_quality(docs, known.filter("quality = 1"))
        score = lambda rows: quality_model.score_quality(rows, model)
    else:
        model = toxicity.train_toxicity(docs, known)
        score = lambda rows: toxicity.score_toxicity(rows, model)
    scored = score(docs.join(labels.filter(held_out("doc_id", folds, fold)), "doc_id")).select(label, "score").toPandas()
    rank, good = scored["score"].rank(), scored[label] == 1
    assert (rank[good].mean() - rank[~good].mean()) / len(scored) + 0.5 > 0.8
    odd = score(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    texts = [t for _, t, _ in ODD if t] + sentences(20, 6) + [
        "  two  spaces ", "a\n\nb\t c", "日本語 \U0001d518 😀", "a" * 40, "http://a.b/c?d=e&f=123", "\x00", "def f(x):\n    return x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_transducer.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_transducer.encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["piece_ids"] == library.encode(r["text"]) and r["round_trip"] for r in rows)
    again = piece_transducer.decode_pieces(spark.createDataFrame(
        [(i, library.encode(t), "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (-2, [], "x")], "doc_id long, piece_ids array<int>, decoded string"))
    assert {r["doc_id"]: r["decoded"] for r in again.collect()} == dict(enumerate(texts)) | {-1: None, -2: ""}


def test_packing_puts_every_token_in_one_place(spark):
    rows = ODD + [(10 + i, t, 0) for i, t in enumerate(sentences(200, 7))]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), stretch_tokens=8192).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].append(p)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 2048
    assert documents[1][0]["doc_tokens"] == 1 and documents[1][0]["ids_crc32"] == zlib.crc32(b"\x01\0\0\0")
    assert sum(p["length"] for p in documents[6]) == documents[6][0]["doc_tokens"] and len(documents[4]) == 2
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(packing.hilbert_place(grid, 2))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_packed_ids_equal_the_tokenizer_where_a_text_holds_its_added_tokens(spark):
    from tokenizers import Tokenizer

    texts = ["one<|endoftext|>two", "<|endoftext|>", "<|endoftext |> plain", "a  b\n\n<|endoftext|> "]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    found = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["ids_crc32"] for r in found} == {
        i: zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in enumerate(texts)}


def test_insults_of_any_script_and_of_three_letters_are_learnt(spark):
    # Insults made up for this test, put into sentences that hold none otherwise.
    for insult in ("zqx", "\u6df7\u86cb\u4e1c\u897f", "\uff42\uff4c\uff4f\uff52\uff46", "\u0434\u0443\u0440\u0430\u043a"):
        texts = [f"{t} {insult} {t[::-1]}" if i % 3 == 0 else f"{t} {t[::-1]}" for i, t in enumerate(sentences(240, 9))]
        toxic = np.arange(240) % 3 == 0
        model = toxicity.fit_toxicity(texts[:150], toxic[:150], 1 / 3)
        found = model.probability(texts[150:]) >= 0.7
        assert (found & toxic[150:]).sum() >= 28 and not (found & ~toxic[150:]).any(), insult


def test_one_row_of_each_group_of_copies_stays_even_where_ids_repeat(spark):
    import corpus_pipeline

    rows = [(5, "same words here again"), (2, "same words here again"), (2, "same words here again"), (2, "a text of its own stays"),
            (None, "same words here again"), (None, "nobody named this one"), (None, "nobody named this one"), (9, None), (8, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (2, "same words here again"), (2, "a text of its own stays"), (None, "nobody named this one"), (8, "")]))


def test_pipeline_stages_keep_the_columns_of_odd_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    extra = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = read(spark, folder, "documents").unionByName(extra).selectExpr(
        "*", "1 as score", "2 as kept", "3 as key", "4 as id", "5 as toxic", "6 as row", "7 as doc")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and 0 < found.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).count() > 0
