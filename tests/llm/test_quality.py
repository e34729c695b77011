"""The ordinal quality model on invented features and on held-out labels."""

import numpy as np
from pyspark.sql import functions as F

from reviewpulse.llm import quality, toxicity


def test_grades_are_learned_in_order():
    rows = np.random.default_rng(0).random((900, quality.FEATURES))
    grades = np.digitize(rows[:, 0] + rows[:, 1], [0.7, 1.2])
    model = quality.fit_grades(rows, grades)
    tails = model.at_least(rows)
    assert (np.diff(model.thresholds) >= 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert np.corrcoef(tails.sum(axis=1), grades)[0, 1] > 0.8


def test_quality_of_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.held_out(labels["doc_id"])
    scores = quality.quality_scores(docs, quality.fit(docs, labels.where(~held)))
    found = scores.join(labels.where(held & F.col("quality").isNotNull()), "doc_id")
    right = found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 5000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(docs, none)
    assert {r.doc_id: r.expected_grade for r in quality.quality_scores(docs, model).collect()} == {1: 0.0, 2: 0.0, 3: 0.0}
    assert quality.quality_scores(docs.limit(0), model).count() == 0
