"""Document quality by ordinal regression on graded ratings.

A cumulative-link model has one set of weights over hashed features of a text and one threshold
between each two grades, in order. It gives the expected grade and the probability of at least a
given grade, which selects documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable

FEATURES = 512
#: Rated documents that training reads at most.
TRAINING_ROWS = 8000
KEEP_FROM = 0.5
_KNOWN_WORDS = 300_000
_letters, _digits = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def _word_feature(word: str) -> int:
    """A bucket for the shape of a word: letters and digits as one sign each, and its length."""
    shape = _digits.sub("0", _letters.sub("a", word))
    return zlib.crc32(f"{shape[:12]}/{min(len(word) // 4, 8)}".encode()) % (FEATURES - 4)


def features(text: str, known: dict[str, int]) -> np.ndarray:
    """Shares of word shapes, of repeated words and of distinct words, and the length. ``known`` keeps shapes."""
    words = text.split()
    out = np.zeros(FEATURES, np.float32)
    if words:
        for word, n in Counter(words).items():
            if (at := known.get(word)) is None:
                at = known[word] = _word_feature(word)
            out[at] += n
        out = np.sqrt(out / len(words))
        out[-4] = sum(map(str.__eq__, words, words[1:])) / len(words)
        out[-3] = len(set(words)) / len(words)
        out[-2] = np.log1p(len(words))
        out[-1] = len({*text.splitlines()}) / (text.count("\n") + 1)
    return out


@dataclass
class QualityModel:
    """Weights of standardised features, thresholds between ``grades``, and the features' mean and spread."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def at_least(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of each grade above the lowest, or a higher one."""
        scores = (rows - self.mean) / self.spread @ self.weights
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_grades(rows: np.ndarray, ratings: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Maximum likelihood by gradient steps. With fewer than two grades, every text gets the only one, or 0."""
    grades, y = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades if len(grades) else np.zeros(1), np.zeros(FEATURES), np.zeros(0), np.zeros(FEATURES), np.ones(FEATURES))
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 0.01
    x = (rows - mean) / spread
    below = np.array([(y <= k).mean() for k in range(len(grades) - 1)])
    at = np.concatenate([np.zeros(x.shape[1]), np.log(below / (1 - below))])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        limits = np.concatenate([[-np.inf], at[FEATURES:], [np.inf]])
        score = x @ at[:FEATURES]
        low, high = (1 / (1 + np.exp(np.clip(score - limits[y + i], -500, 500))) for i in (0, 1))
        share = np.maximum(high - low, 1e-9)
        slope = np.zeros_like(at)
        slope[:FEATURES] = x.T @ (high + low - 1) / len(y)
        gain = np.bincount(y, high * (1 - high) / share, len(grades))[:-1] - np.bincount(y, low * (1 - low) / share, len(grades))[1:]
        slope[FEATURES:] = gain / len(y)
        slope[:FEATURES] -= decay * at[:FEATURES]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        at += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        at[FEATURES:] = np.maximum.accumulate(at[FEATURES:])
    return QualityModel(grades.astype(float), at[:FEATURES], at[FEATURES:], mean, spread)


def fit(docs: DataFrame, ratings: DataFrame, rating_col: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` rated documents, chosen by a hash of their id. Null ratings are not used."""
    rated = ratings.groupBy(ratings["doc_id"].alias("rated_id")).agg(F.max(ratings[rating_col]).cast("double").alias("rating"))
    chosen = reliable(rated.dropna().orderBy(F.xxhash64("rated_id"), "rated_id").limit(max_rows))
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("rated_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, int] = {}
            yield pd.DataFrame({"rating": batch["rating"], "row": [features(t or "", known).tobytes() for t in batch["text"]]})

    rows = joined.select("rating", "text").mapInPandas(run, "rating double, row binary").toPandas()
    return fit_grades(np.frombuffer(b"".join(rows["row"]), np.float32).reshape(-1, FEATURES).astype(float), rows["rating"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` (of the highest grade) and ``kept`` for each row of ``docs``.

    Null and empty texts are scored as texts without words. Other columns are not read.
    """
    @F.pandas_udf("expected_grade double, top_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            out = []
            for text in batch:
                out.append(model.at_least(features(text or "", known)[None].astype(float))[0])
                if len(known) > _KNOWN_WORDS:
                    known = {}
            tails = np.stack(out).reshape(len(batch), -1) if out else np.empty((0, len(model.thresholds)))
            top = tails[:, -1] if tails.shape[1] else np.ones(len(tails))
            yield pd.DataFrame({"expected_grade": model.grades[0] + tails @ np.diff(model.grades), "top_probability": top})

    return (docs.select(docs["doc_id"], score(docs["text"]).alias("s")).select("doc_id", "s.*")
            .withColumn("kept", F.col("top_probability") >= KEEP_FROM))
