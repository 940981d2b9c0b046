"""Toxicity of texts by a support vector machine over a gap-tolerant string kernel.

The kernel compares two words by the letter triples they share in order, each
weighted down by the letters it skips, so an insult still matches when letters
are inserted, left out or changed at the end.  Landmark words stand for the
kernel's feature space (Nystroem), in which a linear machine is trained.  Since
every triple has its own place in a table, the trained machine folds into one
weight for each triple, and scoring a text is a matter of looking those up.

A text is as toxic as its worst word.  Which words of a toxic training text
make it so isn't labelled: training starts with those that toxic texts hold
more often than others and then takes each text's highest-scoring word.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.llm.columns import hash_sample, others, quoted
from obralens.session import make_importable

DECAY = 0.7  # weight of a triple for each letter that it skips
# Places of a triple's second and third letter after its first.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
LETTERS = 64
EDGE = 63  # stands before and after words that are too short to have three letters in a row to tell them by
SHORT = 3
SKIPPED = 255
RIDGE = 0.01  # keeps the curve finite where scores tell all toxic texts apart
BLOCK = 1 << 20
WIDE = 0x2E80  # from here on scripts write a syllable or a word with one character


def _letter_table() -> np.ndarray:
    """A code for every character up to U+1FFFF: 0 ends a word, 1 to 62 are letters without case, others are skipped.

    Compatible forms, as full-width letters, count as their plain letter.
    Accented Latin letters get codes of their own, and letters of other
    scripts share what is left.  Signs of East Asian scripts end a word.
    """
    table = np.full(0x20000, SKIPPED, np.uint8)
    codes = {chr(97 + i): i + 1 for i in range(26)}
    for point in range(0x20000):
        low = unicodedata.normalize("NFKC", chr(point))[0].lower()[0]
        kind = unicodedata.category(low)
        if chr(point).isspace() or point == 0 or 0x3000 <= point < 0xFF00 and kind[0] == "P":
            table[point] = 0
        elif kind[0] == "L":
            if ord(low) >= WIDE:
                table[point] = _mixed(np.array([ord(low)]))[0]
            else:
                table[point] = codes.setdefault(low, len(codes) + 1 if len(codes) < 58 else 59 + ord(low) % 4)
    return table


def _mixed(points: np.ndarray, by: int = 40_503) -> np.ndarray:
    """A letter code drawn from the whole range by a character's number."""
    return (points.astype(np.int64) * by >> 7) % (EDGE - 1) + 1


TABLE = _letter_table()


def _plain_codes(text: str) -> np.ndarray:
    """Letter codes of a text, two for each character that stands for a syllable or a word."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    codes = TABLE[np.minimum(points, len(TABLE) - 1)]
    beyond = points >= len(TABLE)
    if beyond.any():
        codes[beyond] = _mixed(points[beyond])
    wide = (points >= WIDE) & (codes != 0) & (codes != SKIPPED) & ((points < 0xFF00) | (points > 0xFFEF))
    if wide.any():
        at = np.nonzero(wide)[0]
        codes = np.insert(codes, at + 1, _mixed(points[at], 25_117))
    return codes[codes != SKIPPED]


def letter_codes(text: str) -> np.ndarray:
    """Letter codes of a text, with 0 before, between and after its words.

    Spelled-out words are closed up, and short words get a mark at both ends.
    """
    codes = _plain_codes(text)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) > 4:  # a gap between two single letters: both places two further on are gaps too
        gap = np.zeros(len(codes), bool)
        gap[2:-2] = (codes[2:-2] == 0) & (codes[:-4] == 0) & (codes[4:] == 0)
        codes = codes[~gap]
    ends = np.nonzero(codes == 0)[0]
    short = np.nonzero(np.diff(ends) <= SHORT + 1)[0]
    return np.insert(codes, np.concatenate([ends[short] + 1, ends[short + 1]]), EDGE).astype(np.int32)


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """First places, table places and weight of the letter triples inside words, one kind of gap after the other."""
    word = np.cumsum(codes == 0, dtype=np.int32)
    for second, third in STEPS:
        n = len(codes) - third
        if n > 0:
            at = np.nonzero((word[:n] == word[third:]) & (codes[:n] != 0))[0]
            place = (codes[at] * LETTERS + codes[at + second]) * LETTERS + codes[at + third]
            yield at, place, DECAY ** (third - 2)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Size of a word's feature vector if no triple repeats, from its length."""
    squares = sum(np.maximum(lengths - third, 0) * DECAY ** (2 * (third - 2)) for _, third in STEPS)
    return np.sqrt(np.maximum(squares, 1e-9))


def word_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``codes`` and the sum of its triples' weights over its norm."""
    ends = np.nonzero(codes == 0)[0]
    starts, lengths = ends[:-1] + 1, np.diff(ends) - 1
    total = np.zeros(len(codes), np.float32)
    for at, place, weight in triples(codes):
        total[at] += np.float32(weight) * weights[place]
    sums = np.add.reduceat(total, starts) if len(starts) else np.zeros(0, np.float32)
    return starts, sums / _norms(lengths)


@dataclass
class ToxicityModel:
    """Weights of the letter triples, and slope and offset that turn a worst-word score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest word score of each text."""
        result = np.zeros(len(texts))
        block: list[np.ndarray] = []
        owners: list[int] = []
        size = 0

        def settle() -> None:
            codes = np.concatenate(block)
            starts, scores = word_scores(codes, self.weights)
            bounds = np.cumsum([0] + [len(b) for b in block])
            owner = np.array(owners)[np.searchsorted(bounds, starts, side="right") - 1]
            np.maximum.at(result, owner, scores)

        for i, text in enumerate(texts):
            for start, stop in _cuts(text or ""):
                codes = letter_codes(text[start:stop])
                block.append(codes)
                owners.append(i)
                size += len(codes)
                if size > BLOCK:
                    settle()
                    block, owners, size = [], [], 0
        if block:
            settle()
        return result

    def probability(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.offset, -30, 30)))


def _cuts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of a long text that end at white space where there is some."""
    start = 0
    while start < len(text):
        stop = start + BLOCK
        if stop < len(text):
            gap = max(text.rfind(" ", start, stop), text.rfind("\n", start, stop))
            stop = gap + 1 if gap > start else stop
        yield start, min(stop, len(text))
        start = stop


def _spelled(codes: np.ndarray) -> list[bytes]:
    """The words of a text as bytes of letter codes, so that spellings which score alike are one word."""
    return [w for w in codes.astype(np.uint8).tobytes().split(b"\0") if w]


def _joined(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\0" + b"".join(w + b"\0" for w in words), np.uint8).astype(np.int32)


def _word_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, table place and weight of all triples of the words, whose feature vectors have length one."""
    codes = _joined(words)
    word = np.cumsum(codes == 0) - 1
    norm = _norms(np.array([len(w) for w in words]))
    found = [(word[at], place, weight / norm[word[at]]) for at, place, weight in triples(codes)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found))


def _landmark_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each held triple's weight in every landmark word, and the row of that triple; the last row is empty."""
    owner, place, weight = _word_triples(words)
    held = np.unique(place)
    row = np.full(LETTERS ** 3, len(held), np.int64)
    row[held] = np.arange(len(held))
    features = np.zeros((len(held) + 1, len(words)), np.float32)
    np.add.at(features, (row[place], owner), weight.astype(np.float32))
    return features, row


def _kernel(words: list[bytes], features: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark."""
    result = np.zeros((len(words), features.shape[1]), np.float32)
    for first in range(0, len(words), 2048):
        owner, place, weight = _word_triples(words[first:first + 2048])
        known = row[place] < len(features) - 1
        order = np.argsort(owner[known], kind="stable")
        owner, at, weight = owner[known][order], row[place[known][order]], weight[known][order]
        if len(owner):
            starts = np.nonzero(np.diff(owner, prepend=-1))[0]
            result[first + owner[starts]] = np.add.reduceat(features[at] * weight[:, None].astype(np.float32), starts)
    return result


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights and offset that minimise half their square plus the squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    inside = None
    for _ in range(50):
        now = y * (x @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside, part = now, x[now]
        w = np.linalg.solve(np.eye(len(w)) + part.T @ (part * cost[now, None]), part.T @ (cost[now] * y[now]))
    return w


def _calibrate(scores: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the scores, for a share ``prior`` of toxic texts."""
    n = max(1, toxic.sum()), max(1, (~toxic).sum())
    weight = np.where(toxic, prior / n[0], (1 - prior) / n[1]) * len(scores)
    x, w = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + RIDGE * np.eye(2),
                               x.T @ (weight * (toxic - p)) - RIDGE * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 0.0)), float(w[1])


def _with_a_letter_more(words: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """Each word with a random letter put somewhere inside."""
    places = [int(rng.integers(1, len(w))) for w in words]
    return [w[:at] + bytes([int(rng.integers(1, 27))]) + w[at:] for w, at in zip(words, places)]


def fit_toxicity(texts: list[str], toxic: np.ndarray, prior: float, landmarks: int = 192,
                 negatives: int = 10_000, rounds: int = 3, seed: int = 5) -> ToxicityModel:
    """Learn from whole texts, or their distinct words, and whether each is toxic."""
    codes = [letter_codes(t).astype(np.uint8) for t in texts]
    pool: dict[bytes, bytes] = {}  # one object for each distinct word
    bags = [{pool.setdefault(w, w) for w in _spelled(c)} for c in codes]
    held = [Counter(w for bag, t in zip(bags, toxic) if t == side for w in bag) for side in (True, False)]
    n = [max(1, int(toxic.sum())), max(1, int((~toxic).sum()))]
    # How much more often toxic texts hold a word than the others, in standard deviations.
    lift = {w: (c / n[0] - held[1][w] / n[1]) / np.sqrt((c + held[1][w]) / (n[0] + n[1]) * (1 / n[0] + 1 / n[1]))
            for w, c in held[0].items()}
    typical = [w for w in sorted(lift, key=lambda w: (-lift[w], w)) if lift[w] > 0]
    clean = sorted(held[1])
    if not typical or not clean:
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 0.0, float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))

    rng = np.random.default_rng(seed)
    spread = [clean[i] for i in rng.permutation(len(clean))[:landmarks // 4]]
    features, row = _landmark_features(list(dict.fromkeys(typical[:landmarks - len(spread)] + spread)))
    values, vectors = np.linalg.eigh((features.T @ features).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2))  # from kernel columns to coordinates
    blocks = np.array_split(np.arange(len(codes)), 1 + sum(map(len, codes)) // (1 << 18))
    del pool, bags

    positive = set(typical[:landmarks // 4])
    negative = {clean[i] for i in rng.permutation(len(clean))[:negatives]}
    for _ in range(rounds):
        good, bad = sorted(negative - positive), sorted(positive)
        bad += _with_a_letter_more(bad, rng)
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        cost = np.where(y > 0, max(1.0, len(good) / len(bad) / 10), 1.0)
        machine = _linear_machine(_kernel(bad + good, features, row) @ whiten, y, cost)
        weights = np.append(features[:-1] @ (whiten @ machine[:-1]), 0).astype(np.float32)[row]
        worst, picked = np.zeros(len(texts)), []
        for block in blocks:
            flat = np.concatenate([codes[i] for i in block]).astype(np.int32)
            text_of = np.repeat(block, [len(codes[i]) for i in block])
            starts, scores = word_scores(flat, weights)
            np.maximum.at(worst, text_of[starts], scores)
            # The word that speaks most for toxicity stands for its text, in toxic and in other texts.
            top = starts[(scores == worst[text_of[starts]]) & (scores > 0)]
            stop = np.nonzero(flat == 0)[0]
            picked += [(flat[a:b].astype(np.uint8).tobytes(), toxic[text_of[a]])
                       for a, b in zip(top, stop[np.searchsorted(stop, top)])]
        negative |= {w for w, t in picked if not t}
        positive = {w for w, t in picked if t and lift.get(w, 0) > 0} or positive
    return ToxicityModel(weights, *_calibrate(worst, toxic, prior))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = 1500) -> ToxicityModel:
    """Fit a model on ``sample`` toxic and twice as many other labelled texts at the most, each by its distinct words."""
    sides = labels.groupBy((quoted(label_col) == 1).alias("toxic")).count().collect()
    count = {r["toxic"]: r["count"] for r in sides}
    ids = [hash_sample(labels.filter(quoted(label_col) == side), id_col, n).withColumn("toxic", F.lit(side == 1))
           for side, n in ((1, sample), (0, 2 * sample))]
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), "[\\x20\\x09-\\x0D]+"))
    rows = (docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
            .join(F.broadcast(ids[0].union(ids[1])), "id")
            .select("id", "toxic", F.concat_ws(" ", words).alias("words")).toPandas().sort_values("id"))
    prior = count.get(True, 0) / max(1, count.get(True, 0) + count.get(False, 0))
    return fit_toxicity(list(rows["words"]), rows["toxic"].to_numpy(bool), prior)


def probability_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the probability that a whole text is toxic; null and empty texts hold no toxic word."""
    make_importable(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(shared.value.probability([t or "" for t in part]))

    return probability


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic; an input column of that name is replaced."""
    score = probability_of(docs.sparkSession, model)(quoted(text_col))
    return docs.select(*others(docs, "score"), score.alias("score"))
