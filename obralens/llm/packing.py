"""Training sequences packed from documents that lie near each other on a space-filling curve.

A document's token ids are hashed into a few coordinates, so that texts with
the same words get near coordinates, and the place of those on a Hilbert curve
orders the documents.  Stretches of the curve are packed side by side, each as
one run of tokens that is cut at every full sequence.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import quoted
from obralens.session import make_importable

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AXES, AXIS_BITS = 4, 9
SPREAD_BITS = 20  # below the curve's bits: tells documents at one place apart
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
RANGES = 1024  # stretches whose cuts the sample tells; beyond that each is divided further


def _vocabulary(folder: str) -> tuple[bytes, tuple[tuple[str, int], ...]]:
    """The rank file, and the added tokens, which are one id wherever their string stands in a text."""
    with open(os.path.join(folder, RANKS), "rb") as ranks, open(os.path.join(folder, TOKENIZER), encoding="utf-8") as tokenizer:
        return ranks.read(), tuple((t["content"], t["id"]) for t in json.load(tokenizer)["added_tokens"])


@lru_cache(maxsize=1)
def _encoding(vocabulary: tuple[bytes, tuple[tuple[str, int], ...]]) -> tiktoken.Encoding:
    pairs = (line.split() for line in vocabulary[0].splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=dict(vocabulary[1]),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=1)
def _projection(vocabulary: int) -> np.ndarray:
    """Random coordinates of every token id."""
    return np.random.default_rng(29).standard_normal((vocabulary, AXES)).astype(np.float32)


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers, ``bits`` wide on every axis.

    From the coarsest bit to the finest, each axis whose bit is set mirrors the
    finer bits of the first axis and otherwise trades them with it; the bits
    then read as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> level & 1).astype(bool)
            traded = np.where(is_set, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(is_set, finer, traded)
            x[axis] ^= traded
    code = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            code = code << 1 | (x[axis] >> level & 1)
    shift = 1
    while shift < bits * len(x):  # Gray code to number
        code ^= code >> shift
        shift *= 2
    return code


def _encode(texts: pa.Array, vocabulary: tuple, end_id: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Token ids of each text with the end id, and the mean coordinates of its ids."""
    encoding = _encoding(vocabulary)
    project = _projection(max(encoding.n_vocab, end_id + 1))
    ids = [np.append(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all"), np.uint32(end_id)) for t in texts]
    flat, sizes = np.concatenate(ids).astype(np.int64), np.array([len(i) for i in ids])
    starts = np.cumsum(sizes) - sizes
    sums = np.stack([np.add.reduceat(project[flat, axis], starts, dtype=np.float64) for axis in range(AXES)], axis=1)
    return ids, sums / sizes[:, None]


def _pack(rows: Iterator[tuple[object, int, np.ndarray]], length: int) -> Iterator[tuple]:
    """Pieces of ``(id, stretch, token ids)`` rows, in order; a new stretch starts a new sequence."""
    stretch, number, filled = None, 0, 0
    for name, at, ids in rows:
        if at != stretch:
            stretch, number, filled = at, 0, 0
        start = 0
        while start < len(ids):
            if filled == length:
                number, filled = number + 1, 0
            take = min(length - filled, len(ids) - start)
            yield (name, start, take, zlib.crc32(ids[start:start + take].astype("<u4").tobytes()), len(ids),
                   (at << 32) + number, filled)
            start, filled = start + take, filled + take


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   end_id: int = 1, tokenizer_dir: str | None = None, stretch_tokens: int = 1 << 20) -> DataFrame:
    """Where every token of every document goes in sequences of ``length`` tokens.

    One row per piece: the id, ``start`` and ``length`` among the document's
    tokens, ``ids_crc32`` of the piece's ids, the document's ``doc_tokens``
    with its end id, ``sequence_id`` and the piece's ``offset`` there.  Only the
    last sequence of a stretch, of about ``stretch_tokens`` tokens, isn't full.
    A null or empty text is its end id alone; rows that repeat an id are packed
    one by one.  The vocabulary, a rank file and the tokenizer's added tokens, lies
    in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    make_importable(spark)
    vocabulary = spark.sparkContext.broadcast(_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    kind = docs.schema[id_col].dataType
    rows = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))

    # Scales of the axes and cuts between ranges come from a sample of some 48 documents a range, 50,000 at the most.
    size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    stretches = max(1, round(size[1] / 2.5 / stretch_tokens))
    ranges = min(stretches, RANGES)
    within = -(-stretches // ranges)  # stretches of equal width that divide each range
    one_in = max(1, size[0] // (48 * ranges + 1000))

    def measured(batches):
        for batch in batches:
            if len(batch):
                ids, means = _encode(batch.column("text"), vocabulary.value, end_id)
                yield pa.RecordBatch.from_pydict({"tokens": [len(i) for i in ids], "spread": batch.column("spread")}
                                                 | {f"m{a}": means[:, a] for a in range(AXES)})

    spread = F.shiftrightunsigned(F.xxhash64("id", F.octet_length("text")), 64 - SPREAD_BITS)
    rows = rows.withColumn("spread", spread)
    sample = (rows.filter(F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(one_in)) == 0)
              .mapInArrow(measured, "tokens long, spread long, " + ", ".join(f"m{a} double" for a in range(AXES)))
              .toPandas())
    means = sample[[f"m{a}" for a in range(AXES)]].to_numpy()
    levels = np.linspace(0, 1, (1 << AXIS_BITS) + 1)[1:-1]
    edges = [np.quantile(means[:, a], levels) if len(means) else levels for a in range(AXES)]

    def keys(means: np.ndarray, spread: np.ndarray) -> np.ndarray:
        cells = np.stack([np.searchsorted(edges[a], means[:, a]) for a in range(AXES)], axis=1)
        return hilbert_place(cells, AXIS_BITS) << SPREAD_BITS | spread

    placed = keys(means, sample["spread"].to_numpy(np.int64))
    order = np.argsort(placed)
    upto = np.cumsum(sample["tokens"].to_numpy()[order])
    cuts = placed[order][np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges)] if len(upto) else placed

    top = 1 << AXES * AXIS_BITS + SPREAD_BITS
    edges_of = np.concatenate([[0], cuts, [top]]).astype(np.int64)

    def stretch_of(key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(cuts, key)
        low, width = edges_of[at], np.maximum(edges_of[at + 1] - edges_of[at], 1)
        return at * within + np.minimum((key - low) / width * within, within - 1).astype(np.int64)

    def encoded(batches):
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                ids, means = _encode(part.column("text"), vocabulary.value, end_id)
                key = keys(means, part.column("spread").to_numpy())
                wide = np.uint16 if _encoding(vocabulary.value).n_vocab <= 1 << 16 > end_id else np.uint32
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(stretch_of(key)), pa.array(key),
                     pa.array([i.astype(wide).tobytes() for i in ids], pa.binary()), pa.array([len(i) for i in ids])],
                    names=["id", "stretch", "key", "ids", "tokens"])

    def packed(batches):
        def in_order():
            for batch in batches:
                for name, at, ids, tokens in zip(*(batch.column(c) for c in ("id", "stretch", "ids", "tokens"))):
                    data = ids.as_py()
                    yield name.as_py(), at.as_py(), np.frombuffer(data, f"<u{len(data) // tokens.as_py()}")

        pieces = []
        for piece in _pack(in_order(), length):
            pieces.append(piece)
            if len(pieces) == 10_000:
                yield _batch(pieces)
                pieces = []
        if pieces:
            yield _batch(pieces)

    from pyspark.sql.pandas.types import to_arrow_type
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(kind)] + [pa.int64()] * 6

    def _batch(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

    listed = rows.mapInArrow(encoded, f"id {kind.simpleString()}, stretch long, key long, ids binary, tokens long")
    ordered = listed.repartition(stretches, "stretch").sortWithinPartitions("stretch", "key", "id")
    return ordered.mapInArrow(packed, ", ".join(
        [f"`{id_col}` {kind.simpleString()}"] + [f"`{n}` long" for n in names[1:]]))
