"""The rating classifier: learning, persistence, scoring and weighted metrics."""

import pytest
from pyspark.sql import functions as F

from reviewpulse.operators import model as MD
from reviewpulse.plans import reviews as R

SMALL = MD.ModelParams(max_iter=30, num_features=1 << 10)


def corpus(spark):
    # Made-up reviews for the test: each rating has its own vocabulary.
    words = {1: "filthy rude broken", 3: "average okay plain", 5: "superb lovely spotless"}
    rows = []
    for i in range(60):
        r = [1, 3, 5][i % 3]
        rows.append((i, f"{words[r]} room number{i % 7}", r))
    return spark.createDataFrame(rows, "review_id long, review string, rating int")


def test_separable_corpus_is_learned_and_reloads(spark, scratch):
    df = corpus(spark)
    model = MD.train(df, params=SMALL)
    scored = MD.score(model, df, keep=["review_id", "rating"])
    assert scored.where(F.col("prediction") != F.col("rating")).count() == 0
    path = f"{scratch}/model"
    MD.save_model(model, path)
    with pytest.raises(Exception):
        MD.save_model(model, path)
    reloaded = MD.load_model(path)
    again = MD.score(reloaded, df, keep=["review_id"]).withColumnRenamed("prediction", "p2")
    joined = scored.join(again, "review_id")
    assert joined.where(F.col("prediction") != F.col("p2")).count() == 0
    MD.save_model(model, path, overwrite=True)
    assert MD.load_model(path) is not None


def test_score_without_model_fails_clearly(spark, scratch):
    with pytest.raises(MD.ModelNotLoaded):
        MD.score(None, corpus(spark))
    with pytest.raises(MD.ModelNotLoaded):
        MD.load_model(f"{scratch}/nothing-here")


def test_weighted_metrics_hand_case(spark):
    pairs = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 2.0), (2, 2.0), (3, 2.0)],
                                  "label int, prediction double")
    r = MD.weighted_metrics(pairs).first()
    assert r["rows"] == 5
    assert round(r["precision"], 6) == 0.6 and round(r["recall"], 6) == 0.6
    assert round(r["f1"], 6) == 0.533333


def test_majority_and_stand_in_metrics_on_tables(spark, tables):
    m = R.majority_class_baseline(spark, tables).first()
    rows = spark.read.parquet(f"{tables}/hotel_reviews.parquet").where(
        "review IS NOT NULL AND rating BETWEEN 1 AND 5")
    counts = sorted(((-r["count"], r["rating"]) for r in rows.groupBy("rating").count().collect()))
    assert m["majority_rating"] == counts[0][1] and m["rows"] == rows.count()
    assert abs(m["recall"] - m["share"]) < 1e-12 and abs(m["precision"] - m["share"] ** 2) < 1e-12
    w = R.weighted_classification_metrics(spark, tables).first()
    assert 0 <= w["f1"] <= 1 and w["rows"] == spark.read.parquet(
        f"{tables}/hotel_reviews.parquet").where("rating IS NOT NULL").count()


def test_trained_model_beats_majority_on_held_out_rows(spark, tables):
    preds = R.train_rating_classifier(spark, tables)
    metrics = MD.weighted_metrics(preds, "rating", "prediction").first()
    baseline = R.majority_class_baseline(spark, tables).first()
    assert metrics["f1"] >= baseline["f1"] + 0.15
    ev = R.evaluate_rating_classifier(spark, tables).first()
    assert abs(ev["f1"] - metrics["f1"]) < 1e-9 and ev["test_rows"] == preds.count()
    same = R.save_and_reload_classifier(spark, tables)
    assert same.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    batch = R.score_reviews_batch(spark, tables)
    per_text = batch.groupBy("review").agg(F.countDistinct("prediction").alias("n"))
    assert per_text.where("n > 1").count() == 0


def test_used_bucket_fit_predicts_like_full_fit(spark, tables):
    params = MD.ModelParams(max_iter=15, num_features=1 << 12)
    rows = R.training_rows(spark, tables)
    compact = MD.train(rows, params=params)
    data = rows.where("review IS NOT NULL").select("review", F.col("rating").cast("double").alias("label"))
    full = MD.build_pipeline(params=params).fit(data)
    test = R.held_out_rows(spark, tables)
    a = MD.score(compact, test, keep=["review_id"]).withColumnRenamed("prediction", "a")
    b = MD.score(full, test, keep=["review_id"]).withColumnRenamed("prediction", "b")
    j = a.join(b, "review_id")
    assert j.count() == test.count()
    assert j.where(F.col("a") != F.col("b")).count() <= max(1, test.count() // 50)


def test_weighted_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    import random
    rng = random.Random(5)
    rows = [(float(rng.choice([1, 2, 4, 5, 5, 5])), float(rng.choice([1, 2, 3, 4, 5]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = MD.weighted_metrics(df).first()
    for metric, col in [("weightedPrecision", "precision"), ("weightedRecall", "recall"), ("f1", "f1")]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert abs(theirs - ours[col]) < 1e-9


def test_candidates_are_compared_out_of_fold(spark, scratch):
    from dataclasses import replace
    df = corpus(spark).persist()
    weak, strong = MD.out_of_fold_predictions(df, [replace(SMALL, reg=0.001), replace(SMALL, reg=50.0)])
    assert weak.count() == strong.count() == 60
    assert weak.where("label <> prediction").count() == 0
    # So strong a regularisation leaves nothing but the most common rating of the other folds.
    assert strong.where("label <> prediction").count() >= 30
    # A word that only one fold has can't help to predict it.
    alone = df.withColumn("review", F.concat(F.lit("word"), F.col("review_id").cast("string")))
    (lonely,) = MD.out_of_fold_predictions(alone, [SMALL])
    assert lonely.where("label = prediction").count() <= 30


def test_tuning_chooses_one_candidate_and_saves_its_model(spark, scratch):
    corpus(spark).coalesce(1).write.parquet(f"{scratch}/t/hotel_reviews.parquet")
    report = R.tune_rating_classifier(spark, f"{scratch}/t", candidates=(0.001, 50.0), params=SMALL, model_path=f"{scratch}/model")
    rows = {r["reg_param"]: r for r in report.collect()}
    assert [r["chosen"] for r in rows.values()] == [True, False] and {r["rows"] for r in rows.values()} == {48}
    assert rows[0.001]["f1"] > rows[0.001]["baseline_f1"] + 0.15 and len({r["baseline_f1"] for r in rows.values()}) == 1
    assert MD.load_model(f"{scratch}/model").stages[-1].getRegParam() == 0.001


def test_folds_of_one_partition_are_fitted_in_several_tasks(spark):
    df = spark.range(0, 9_000, 1, 1).selectExpr(
        "id AS review_id", "concat('word', id % 50) AS review", "CAST(id % 3 + 1 AS INT) AS rating")
    (found,) = MD.out_of_fold_predictions(df, [MD.ModelParams(max_iter=1, num_features=1 << 10)])
    assert found.count() == 9_000
    assert found.rdd.getNumPartitions() == 3 * min(3, spark.sparkContext.defaultParallelism)


def test_reviews_of_one_file_are_scored_in_several_tasks(spark, scratch):
    model = MD.train(corpus(spark), params=SMALL)
    spark.range(0, 9_000, 1, 1).selectExpr(
        "id AS review_id", "concat('superb room', id % 50) AS review", "5 AS rating").write.parquet(f"{scratch}/t/hotel_reviews.parquet")
    found = R.score_reviews_batch(spark, f"{scratch}/t", model=model)
    assert found.count() == 9_000 and found.rdd.getNumPartitions() == min(3, spark.sparkContext.defaultParallelism)
