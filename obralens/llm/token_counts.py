"""Exact token counts of whole texts, however long, with a byte-pair piece model.

Huge texts are cut into chunks that overlap, and the chunks are encoded on
their own by many tasks.  Two encodings of overlapping chunks may differ near
the cut, since each misses what the other sees.  They are spliced at a piece
that both have at the same place.

Such a place is proven to be stable.  Merging leaves a boundary between two
pieces or not whatever stands further away, so a row of pieces is what the
whole text gives if each two neighbours in it are what they give together.  The
common piece and its left neighbour come from one encoding, the piece and its
right neighbour from the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from obralens.llm.columns import others, quoted
from obralens.llm.tables import written
from obralens.session import make_importable

MODEL = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in pieces
BYTE_PAIRS = 2  # kind of model
UNKNOWN, USER_DEFINED, UNUSED, BYTE = 2, 4, 5, 6  # kinds of piece
TOGETHER = 64  # texts given to the library at a time, which bounds the ids in memory


class PieceCounter:
    """Counts the pieces of texts, and lists the pieces of chunks near their ends."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != BYTE_PAIRS or BYTE not in kinds or kinds & {USER_DEFINED, UNUSED}
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces):
            raise ValueError("only byte-pair models that write unknown characters as bytes and keep the text as it is")
        self.library = SentencePieceProcessor(model_proto=model)
        self.before = len(MARK.encode()) if rules.add_dummy_prefix else 0
        self.sizes = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces])

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for at in range(0, len(texts), TOGETHER)
                for ids in self.library.encode(texts[at:at + TOGETHER], num_threads=1)]

    def seams(self, chunk: str, step: int, overlap: int, first: bool, last: bool) -> Iterator[tuple[int, int, int, list[int]]]:
        """What a chunk says about the seam at its start (0) and at its end (1).

        A seam lies where the next chunk starts, ``step`` characters on.  For
        each: which it is, side of the chunk (0: before the seam), how many
        pieces come before the overlap, and place and id of each piece in it.
        """
        ids = np.array(self.library.encode(chunk), np.int64)
        begins = np.cumsum(self.sizes[ids]) - self.sizes[ids] - self.before
        width = lambda text: len(text.replace(" ", MARK).encode())
        if not first:
            a, b = np.searchsorted(begins, [0, width(chunk[:overlap])])
            yield 0, 1, int(a), (begins[a:b] << 32 | ids[a:b]).tolist()
        if last:
            yield 1, 0, len(ids), []
        else:
            seam = width(chunk[:step])
            a = int(np.searchsorted(begins, seam))
            yield 1, 0, a, (begins[a:] - seam << 32 | ids[a:]).tolist()


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def _spliced_counts(texts: DataFrame, model, step: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of every text, null where two encodings of an overlap have no piece in common."""
    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                text = text.as_py()
                n = max(1, -(-(len(text) - overlap) // step))
                for at in range(0, n, 256):
                    parts = range(at, min(at + 256, n))
                    yield pa.RecordBatch.from_pydict({
                        "key": [key.as_py()] * len(parts), "part": pa.array(parts, pa.int64()), "last": [p == n - 1 for p in parts],
                        "chunk": [text[p * step:] if p == n - 1 else text[p * step:(p + 1) * step + overlap] for p in parts]})

    def encoded(batches):
        for batch in batches:
            for key, part, last, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                found = _counter(model.value).seams(chunk, step, overlap, part == 0, last)
                rows = [(key, part - 1 + end, last and end == 1, side, n, pieces) for end, side, n, pieces in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.int64(),
                                                                 pa.list_(pa.int64())))],
                    names=["key", "seam", "last", "side", "n", "pieces"])

    chunks = texts.mapInArrow(cut, "key string, part long, last boolean, chunk string").repartition("key", "part")
    sides = chunks.mapInArrow(encoded, "key string, seam long, last boolean, side int, n long, pieces array<long>")
    seen = [F.max(F.when(F.col("side") == side, F.struct("n", "pieces"))).alias(name) for side, name in ((0, "a"), (1, "b"))]
    common = F.get(F.array_intersect("a.pieces", "b.pieces"), F.lit(0))
    place = lambda side: F.col(f"{side}.n") + F.array_position(f"{side}.pieces", common)
    seams = sides.groupBy("key", "seam").agg(F.bool_or("last").alias("last"), *seen).select(
        "key", F.when(F.col("last"), F.col("a.n")).otherwise(place("a") - place("b")).alias("n"))
    return seams.groupBy("key").agg(F.when(F.count("*") == F.count("n"), F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, text_col: str = "text", limit: int = 4096, step: int = 1 << 15,
                 overlap: int = 1 << 9, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and whether that is ``over_limit``, for every whole text.

    Texts of more than ``step`` bytes are encoded in chunks of that many
    characters, each distinct text once.  Texts with an overlap that can't be
    spliced are encoded again with eight times the step and overlap, in the end
    as one chunk.  A null text counts as empty and has no tokens; repeated rows
    each get their counts; input columns with the name of a result are
    replaced.  The model file lies in ``tokenizer_dir``, by default the folder
    that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    make_importable(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        data = file.read()
    PieceCounter(data)
    model = spark.sparkContext.broadcast(data)

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(_counter(model.value).counts(part.tolist()), dtype="int64")

    text, results = F.coalesce(quoted(text_col), F.lit("")), ("n_bytes", "n_tokens", "over_limit")
    base = docs.select(F.struct(*others(docs, *results), F.lit(0).alias("_")).alias("row"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    short = base.filter(F.col("n_bytes") <= step).select("row", "n_bytes", counted("text").alias("n_tokens"))

    huge = base.filter(F.col("n_bytes") > step).withColumn("key", F.sha2("text", 256))
    waiting = huge.groupBy("key").agg(F.any_value("text").alias("text"))
    spliced = written(_spliced_counts(waiting, model, step, overlap), "token-counts")
    found = spliced
    while not (failed := spliced.filter("n_tokens is null").select("key")).isEmpty():
        step, overlap = 8 * step, 8 * overlap
        spliced = written(_spliced_counts(waiting.join(failed, "key", "left_semi"), model, step, overlap), "token-counts")
        found = found.union(spliced)
    long = huge.select("row", "n_bytes", "key").join(found.filter("n_tokens is not null"), "key")

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in results]
    return short.union(long.select("row", "n_bytes", "n_tokens")).select(
        *kept, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
