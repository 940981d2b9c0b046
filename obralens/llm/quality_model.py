"""Text quality learnt from trusted good texts and unlabelled web text alone.

Negative examples of bad text are rarely complete, so none are used.  The risk
of calling text bad is measured on unlabelled text and corrected by what the
trusted texts would add to it, given the share of good text among unlabelled
text; that share is estimated from the two samples.  The corrected risk can't
be negative, and training steps back where a mini-batch makes it so.

A text is described by its form, not its words: which kinds of character follow
each other, and how much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import hash_sample, others, quoted
from obralens.session import make_importable

# Kinds of character, told apart by UTF-8 byte: small and other letters are one kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\f", "\n", ".", ",;:",
         "!?", "|", "#*$%&<>=+~^@\\", "-_/", "'\"()[]{}`"]
CHUNK = 1 << 20


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, characters in enumerate(KINDS):
        table[[ord(c) for c in characters]] = number
    return table


KIND_OF = _kind_table()
N_PAIRS = len(KINDS) ** 2
N_FEATURES = N_PAIRS + 6


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of character-kind pairs, then measures of length and repetition."""
    data = (text or "").encode("utf-8", "replace")
    result = np.zeros(N_FEATURES, np.float32)
    counts = np.zeros(N_PAIRS, np.int64)
    for start in range(0, len(data), CHUNK):
        kinds = KIND_OF[np.frombuffer(data, np.uint8, min(CHUNK + 1, len(data) - start), start)]
        counts += np.bincount(kinds[:-1] * len(KINDS) + kinds[1:], minlength=N_PAIRS)
    result[:N_PAIRS] = np.sqrt(counts / max(1, counts.sum()))
    words = data.split()
    n = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line]
    result[N_PAIRS:] = (np.log1p(len(words)) / 10, min(len(data) / n, 50) / 10, sum(map(bytes.__eq__, words, words[1:])) / n,
                        len(set(words)) / n ** 0.9, 1 - len(set(lines)) / max(1, len(lines)), not words)
    return result


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    offset: float
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, batch: int = 2048,
             rate: float = 0.02, ridge: float = 3e-3, seed: int = 3) -> np.ndarray:
    """Weights, the last one the offset, that minimise the non-negative risk with logistic loss."""
    rng = np.random.default_rng(seed)
    w, mean, square = np.zeros(positive.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        p = positive[rng.integers(len(positive), size=batch)]
        u = unlabelled[rng.integers(len(unlabelled), size=batch)]
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        bad_risk = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        bad_slope = (at_u @ u - prior * (at_p @ p)) / batch
        good_slope = -prior * ((1 - at_p) @ p) / batch
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + ridge * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (1 - step / steps / 1.1) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray, least_share: float = 0.5) -> float:
    """Share of good text among unlabelled text: the least ratio of the shares that lie above a score.

    Where only good text scores, unlabelled text reaches the score as often as
    good text does, times that share.  Scores that fewer than ``least_share``
    of the good texts reach are too noisy to tell.
    """
    cuts = np.quantile(positive_scores, np.linspace(0, 1 - least_share, 50))
    good, all_ = np.sort(positive_scores), np.sort(unlabelled_scores)
    above = lambda x: 1 - np.searchsorted(x, cuts) / len(x)
    return float(np.clip((above(all_) / above(good)).min(), 0.01, 0.99))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Learn from the features of trusted good texts and of unlabelled texts."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)
    centre, scale = positive.mean(0), positive.std(0) + 0.02
    one = lambda x: np.hstack([np.clip((x - centre) / scale, -8, 8), np.ones((len(x), 1))])
    p, u = one(positive), one(unlabelled)
    if prior is None:
        first = _descend(p[::2], u[::2], 0.5)  # the other halves are new to it, so neither side scores too well
        prior = estimate_prior(p[1::2] @ first, u[1::2] @ first) if len(p) > 1 and len(u) > 1 else 0.5
    w = _descend(p, u, prior)
    return QualityModel(centre, scale, w[:-1], float(w[-1]), prior)


def train_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  positives: int = 5000, unlabelled: int = 10_000) -> QualityModel:
    """Fit on ``positives`` of the ``trusted`` ids and ``unlabelled`` documents at the most, picked by hash."""
    make_importable(docs.sparkSession)
    chosen = (hash_sample(trusted, id_col, positives).withColumn("good", F.lit(True))
              .union(hash_sample(docs, id_col, unlabelled).withColumn("good", F.lit(False))))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts])

    rows = (docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("id", "good", features("text").alias("features")).toPandas().sort_values(["good", "id"]))
    stacked = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, N_FEATURES)
    good = rows["good"].to_numpy(bool)
    return fit_quality(stacked[good], stacked[~good])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    Null and empty texts are scored as texts without characters.  An input
    column called ``score`` is replaced.
    """
    make_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            features = np.stack([text_features(t) for t in part]) if len(part) else np.zeros((0, N_FEATURES))
            yield pd.Series(shared.value.probability(features))

    return docs.select(*others(docs, "score"), score(quoted(text_col)).alias("score"))
