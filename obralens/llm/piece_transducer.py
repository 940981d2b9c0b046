"""Encoding with a byte-pair piece vocabulary as a shortest path through a transducer.

The transducer is composed of three parts.  The normaliser turns spaces into
their visible mark and puts one before the text.  The piece part reads the
characters of a piece and writes its id at a cost of one; characters that no
piece holds are written as bytes.  The third part, whose states are the last
piece written, lets one piece follow another only if merging the characters of
both together leaves that boundary.  The vocabulary's merges are judged
between neighbours alone, so exactly one path through the composition has no
forbidden step: what merging the whole text would give.

Texts are composed stretch by stretch, cut where no piece can cross.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from obralens.llm.columns import others, quoted
from obralens.session import make_importable

MARK = "▁"  # stands for a space in pieces
MODEL = "piece_bpe_32k.model"
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # kinds of piece in a model file
NEVER = float("-inf")
REMEMBERED = 800_000  # stretches whose ids a worker keeps


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model's normaliser does more than mark spaces")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.names = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.longest = max(map(len, self.ids))
        self.first = self._prefix_tree()
        self.stretches = self._cuts()
        self.known: dict[str, tuple[int, ...]] = {}
        self.grown = lru_cache(None)(self._grown)
        self.follows = lru_cache(1 << 18)(self._follows)

    def _prefix_tree(self) -> dict:
        """States of the piece part: a dict of the states that characters lead to, and at ``""`` the piece read so far."""
        first: dict = {}
        for piece in self.ids:
            state = first
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        return first

    def _cuts(self) -> re.Pattern:
        """Stretches between places that no piece crosses: before spaces, and between letters and most signs."""
        steps = {(a, b) for p in self.ids for a, b in zip(p, p[1:])}
        if any(b == MARK != a for a, b in steps):
            return re.compile("(?s).+")
        signs = {c for c in map(chr, range(128)) if not c.isalnum() and c not in "_ "}
        joined = {c for a, b in steps for c, d in ((a, b), (b, a)) if c in signs and d.isalnum()}
        own = "".join(re.escape(c) for c in sorted(signs - joined))
        # After its first character a stretch goes on unless a letter and such a sign meet.
        return re.compile(f"{MARK}*[^{MARK}](?:(?<=[{own}])[{own}]+|(?<![{own}])[^{MARK}{own}]+|(?<=[^\\w{own}])[{own}]+"
                          f"|(?<=[{own}])[^\\w{MARK}{own}]+)*|{MARK}+")

    def _merges(self, text: str) -> Iterator[list[str]]:
        """The text's parts after each merge, best score first and then from the left, from single characters on."""
        parts = list(text)
        while True:
            yield parts
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return
            parts = [*parts[:-best[1]], parts[-best[1]] + parts[1 - best[1]], *parts[2 - best[1]:]]

    def _grown(self, piece: str) -> tuple[list[str], list[str]] | None:
        """What the piece's first and last part are while it grows; None if merging doesn't make it, or not in order of score."""
        steps = list(self._merges(piece))
        made = [self.scores[next(p for p, q in zip(now, [*before, ""]) if p != q)] for before, now in zip(steps, steps[1:])]
        if len(steps[-1]) > 1 or made != sorted(made, reverse=True):
            return None
        return list(dict.fromkeys(s[0] for s in steps)), list(dict.fromkeys(s[-1] for s in steps))

    def _follows(self, last: str, piece: str) -> bool:
        """Whether the merges keep the boundary between two pieces; an empty ``last`` asks for the piece alone."""
        after = self.grown(piece)
        before = self.grown(last) if last else None
        if after is None or last and before is None:
            return [*self._merges(last + piece)][-1] == [p for p in (last, piece) if p]
        if not last:
            return True
        # Both sides grow in order of score; the boundary falls if a merge across it comes first.
        scores, lefts, rights, i, j = self.scores, before[1], after[0], 0, 0
        while True:
            across = scores.get(lefts[i] + rights[j], NEVER)
            left = scores[lefts[i + 1]] if i + 1 < len(lefts) else NEVER
            right = scores[rights[j + 1]] if j + 1 < len(rights) else NEVER
            if across > left and across >= right:
                return False
            if left == right == NEVER:
                return True
            if left >= right:
                i += 1
            else:
                j += 1

    def _pieces(self, text: str, at: int) -> list[str]:
        """The pieces that begin at a character, the longest last; none for a character written as bytes."""
        found, state = [], self.first
        for character in text[at:at + self.longest]:
            state = state.get(character)
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        return found

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids along the cheapest path through one stretch.

        Forbidden steps cost without bound and one path has none, so the first
        complete path that a search by longest pieces finds is the cheapest.
        """
        follows, ids, n = self.follows, self.ids, len(text)
        at, last, path, dead = 0, "", [], set()
        ways = self._pieces(text, 0)
        while at < n:
            piece = None
            if text[at] not in ids and (at + 1, "") not in dead:
                piece, end = "", at + 1  # bytes, next to which nothing merges
            while piece is None and ways:
                way = ways.pop()
                end = at + len(way)
                if follows(last, way) and (not dead or (end, way) not in dead):
                    piece = way
            if piece is None:
                dead.add((at, last))
                at, last, ways = path.pop()
            else:
                path.append((at, last, ways))
                at, last = end, piece
                ways = self._pieces(text, at) if at < n else []
        written: list[int] = []
        for (start, _, _), piece in zip(path, [*[step[1] for step in path[1:]], last]):
            if piece:
                written.append(ids[piece])
            else:
                written += [self.bytes.get(b, self.unknown) for b in text[start].encode("utf-8", "replace")]
        return tuple(written)

    def _stretch(self, text: str) -> tuple[int, ...]:
        found = self.known.get(text)
        if found is None:
            found = self.shortest_path(text)
            if len(text) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        stretches = self.stretches.findall(self.prefix + text.replace(" ", MARK))
        found = list(map(self.known.get, stretches))
        if None in found:
            found = [ids or self._stretch(stretch) for ids, stretch in zip(found, stretches)]
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that make no character turn into the replacement character."""
        parts, run = [], bytearray()
        for i in ids.tolist():
            byte = self.byte_of.get(i)
            if byte is not None:
                run.append(byte)
                continue
            if run:
                parts.append(run.decode("utf-8", "replace"))
                run = bytearray()
            parts.append(self.names[i])
        text = "".join(parts) + run.decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(MARK, " ")


@lru_cache(maxsize=1)
def _compiled(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the ``piece_ids`` of every whole text, and whether they decode to it (``round_trip``).

    Null and empty texts have no ids.  A text that itself holds the mark for
    spaces doesn't decode to itself.  The model file lies in ``tokenizer_dir``,
    by default the folder that TOKENIZER_DIR names.  Input columns with the
    name of a result are replaced.
    """
    spark = docs.sparkSession
    make_importable(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encoded(texts: pa.Array) -> pa.Array:
        transducer, ids, same = _compiled(model.value), [], []
        for text in texts:
            text = text.as_py() or ""
            ids.append(transducer.encode(text))
            same.append(transducer.decode(ids[-1]) == text)
        ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
        listed = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([listed, pa.array(same, pa.bool_())], names=["piece_ids", "round_trip"])

    found = docs.select(*others(docs, "piece_ids", "round_trip"), encoded(quoted(text_col)).alias("_encoded"))
    return found.select(*[quoted(c) for c in found.columns[:-1]], "_encoded.piece_ids", "_encoded.round_trip")


def decode_pieces(rows: DataFrame, ids_col: str = "piece_ids", tokenizer_dir: str | None = None) -> DataFrame:
    """``rows`` with the ``decoded`` text of their piece ids; null ids give null, and none give an empty text."""
    spark = rows.sparkSession
    make_importable(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        transducer = _compiled(model.value)
        return pa.array([None if not i.is_valid else transducer.decode(np.array(i.as_py(), np.int64)) for i in ids], pa.string())

    return rows.select(*others(rows, "decoded"), decoded(quoted(ids_col)).alias("decoded"))
