"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct words and their beginnings, hashed to buckets. Training keeps the
buckets whose documents differ most between the labels; the machine then learns a weight for each and
a weight for each pair of them, so that an insult beside a group's name can count for more than both.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import drop_kept, reliable

BUCKETS = 1 << 22
#: Lengths of the word beginnings that count as terms, so that inflected forms share one.
STEMS = (4, 5, 6)
#: Labelled documents that training reads at most from each class, and terms that the model has at most.
CLASS_ROWS, MODEL_TERMS = 6000, 1024
#: Least chi-squared statistic of a term.
ASSOCIATION = 20.0
TOXIC_FROM = 0.7
_KNOWN_WORDS = 300_000

_words = re.compile(r"\w+").findall


def word_terms(word: str) -> list[int]:
    """Buckets of a lower-case word and of its beginnings."""
    return [zlib.crc32(word.encode()) % BUCKETS] + [
        zlib.crc32(f"{word[:n]}*".encode()) % BUCKETS for n in STEMS if len(word) >= n]


@dataclass
class ToxicityModel:
    """Weights of a fitted machine; ``places`` maps a bucket to its row in ``linear`` and ``factors``."""

    places: dict[int, int]
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, places: list[int]) -> float:
        """Probability that a text with these terms is toxic."""
        v = self.factors[places]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        x = self.intercept + float(self.linear[places].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def training_rows(docs: DataFrame, labels: DataFrame, rows_per_class: int = CLASS_ROWS) -> DataFrame:
    """``label`` and ``buckets`` of at most ``rows_per_class`` documents of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; labels other than 0 and 1 are not used.
    """
    one = labels.groupBy(labels["doc_id"].alias("label_id")).agg(F.max(labels["toxic"]).alias("label"))
    some = [one.where((F.col("label") == c) & F.col("label_id").isNotNull())
            .orderBy(F.xxhash64("label_id"), "label_id").limit(rows_per_class) for c in (0, 1)]
    chosen = reliable(some[0].union(some[1]))
    texts = docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("label", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_kept()
        for batch in batches:
            found = [sorted({b for w in set(_words(t.lower())) for b in word_terms(w)}) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"].astype(float), "buckets": found})

    return joined.mapInPandas(run, "label double, buckets array<int>")


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = CLASS_ROWS, terms: int = MODEL_TERMS,
        factors: int = 4, iterations: int = 60, seed: int = 11) -> ToxicityModel:
    """Fit the machine on a bounded sample of labelled documents.

    Without labels of both classes, or without a term that tells them apart, the model gives every
    text the share of toxic labels (0 if there are none).
    """
    rows = reliable(training_rows(docs, labels, rows_per_class))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = totals.get(0.0, 0), totals.get(1.0, 0)
    share = toxic / max(1, clean + toxic)
    a, b = F.col("in_toxic"), F.col("in_clean")
    n = float(clean + toxic)
    chi = n * (a * (clean - b) - b * (toxic - a)) ** 2 / (float(max(1, clean * toxic)) * (a + b) * (n - a - b))
    found = [r["bucket"] for r in rows.select("label", F.explode("buckets").alias("bucket"))
             .groupBy("bucket").agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean"))
             .where((a + b >= 3) & (a + b < n)).withColumn("chi", chi).where(F.col("chi") >= ASSOCIATION)
             .orderBy(F.desc("chi"), "bucket").limit(terms).collect()] if clean and toxic else []
    if not found:
        odds = np.log(share / (1 - share)) if 0 < share < 1 else (500.0 if share else -500.0)
        return ToxicityModel({}, float(odds), np.zeros(0), np.zeros((0, factors)))
    vectors = CountVectorizerModel.from_vocabulary(list(map(str, found)), "terms", "features")
    vectors.setBinary(True)
    data = reliable(vectors.transform(rows.select("label", F.col("buckets").cast("array<string>").alias("terms")))
                    .select("label", "features"))
    machine = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.2, regParam=1e-4, seed=seed).fit(data)
    return ToxicityModel({bucket: i for i, bucket in enumerate(found)}, float(machine.intercept),
                         machine.linear.toArray(), machine.factors.toArray())


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the score of a whole text, from 0 to 1. Null and empty texts get the score of no terms."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        drop_kept()
        plain: set[str] = set()  # words without a term of the model
        for batch in batches:
            out = []
            for text in batch:
                places = set()
                for word in set(_words((text or "").lower())).difference(plain):
                    if found := [model.places[b] for b in word_terms(word) if b in model.places]:
                        places.update(found)
                    else:
                        plain.add(word)
                if len(plain) > _KNOWN_WORDS:
                    plain = set()
                out.append(model.score(sorted(places)))
            yield pd.Series(out)

    return score


def held_out(doc_id: Column) -> Column:
    """Every third document by a hash of its id; its label is never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_without_held_out(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    return fit(docs, labels.where(~held_out(labels["doc_id"])), **options)


def toxicity_scores(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7 on) for each row of ``docs``."""
    score = scorer(fit_without_held_out(docs, labels, **options))
    return docs.select(docs["doc_id"], F.coalesce(held_out(docs["doc_id"]), F.lit(False)).alias("held_out"),
                       score(docs["text"]).alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that the model takes for toxic; all columns stay."""
    return docs.where(scorer(fit_without_held_out(docs, labels, **options))(docs["text"]) < TOXIC_FROM)
