"""The text-to-rating classifier: fit, score, persist and evaluate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, VarianceThresholdSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.operators.text import NUM_FEATURES, stop_word_remover, tokenizer


#: Reviews that a task takes at least, as each step of the regression runs all tasks, and at most.
TASK_ROWS, MOST_TASK_ROWS = 4_000, 100_000


@dataclass(frozen=True)
class ModelParams:
    """Elastic-net logistic regression settings and the feature space size."""

    max_iter: int = 100
    reg: float = 0.001
    l1_ratio: float = 0.8
    num_features: int = NUM_FEATURES


class ModelNotLoaded(RuntimeError):
    """Raised when scoring is asked of a model that was never fitted or loaded."""


def feature_pipeline(text_col: str = "review",
                     params: ModelParams = ModelParams()) -> Pipeline:
    """Tokenize, drop stop words, hash into buckets and weight by IDF."""
    return Pipeline(stages=[
        tokenizer(text_col, "tokens"),
        stop_word_remover("tokens", "tokens_clean"),
        HashingTF(inputCol="tokens_clean", outputCol="tf", numFeatures=params.num_features),
        IDF(inputCol="tf", outputCol="features"),
    ])


def classifier(label_col: str = "label", params: ModelParams = ModelParams(),
               features_col: str = "features") -> LogisticRegression:
    """Elastic-net logistic regression; multinomial when there are more than two classes."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col,
                              maxIter=params.max_iter, regParam=params.reg,
                              elasticNetParam=params.l1_ratio)


def build_pipeline(text_col: str = "review", label_col: str = "label",
                   params: ModelParams = ModelParams()) -> Pipeline:
    """The full pipeline over all buckets, as one estimator."""
    return Pipeline(stages=[*feature_pipeline(text_col, params).getStages(),
                            classifier(label_col, params)])


def _labelled(df: DataFrame, text_col: str, label_col: str, *keep: Column) -> DataFrame:
    return (df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
            .select(text_col, F.col(label_col).cast("double").alias("label"), *keep))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over as many tasks as its rows can keep busy.

    A table may come in a few large row groups. Each is read by one task, which would then also
    do all the work on its rows.
    """
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    full = cores * -(-rows // (cores * MOST_TASK_ROWS))
    return df.repartition(max(1, min(full, -(-rows // TASK_ROWS))))


def _hash_terms(data: DataFrame, text_col: str, params: ModelParams) -> tuple[list[Transformer], DataFrame]:
    """The feature stages that need no fitting, and ``data`` with ``tf`` for the text, persisted."""
    stages = feature_pipeline(text_col, params).getStages()[:-1]
    hashed = PipelineModel(stages=stages).transform(spread(data))
    return stages, hashed.drop(text_col, "tokens", "tokens_clean").persist()


def _fit_weights(hashed: DataFrame, params: ModelParams) -> tuple[list[Transformer], DataFrame]:
    """The fitted feature stages, and the persisted ``label`` and ``used_features`` of ``hashed``."""
    idf = feature_pipeline(params=params).getStages()[-1].fit(hashed)
    features = idf.transform(hashed).select("label", "features")
    # Buckets that no training review uses have zero variance, so the regression gives them zero
    # weight anyway. Without them, gradients have the size of the vocabulary.
    used = VarianceThresholdSelector(featuresCol="features", outputCol="used_features", varianceThreshold=0.0).fit(features)
    narrow = used.transform(features).select("label", "used_features").persist()
    narrow.count()
    return [idf, used], narrow


def train(df: DataFrame, text_col: str = "review", label_col: str = "rating",
          params: ModelParams = ModelParams()) -> PipelineModel:
    """Fit the pipeline on rows with text and label; the label is the class index."""
    words, hashed = _hash_terms(_labelled(df, text_col, label_col), text_col, params)
    weights, features = _fit_weights(hashed, params)
    hashed.unpersist()
    lr = classifier("label", params, features_col="used_features").fit(features)
    features.unpersist()
    return PipelineModel(stages=[*words, *weights, lr])


def out_of_fold_predictions(df: DataFrame, candidates: Sequence[ModelParams], folds: int = 3, seed: int = 42,
                            id_col: str = "review_id", text_col: str = "review", label_col: str = "rating",
                            parallelism: int = 8) -> list[DataFrame]:
    """For each candidate, ``label`` and ``prediction`` of every row by a model fitted without the row's fold.

    Folds are dealt by a seeded hash of ``id_col``.  Term weights are fitted
    anew for each fold, once for all candidates, which differ in the regression
    only.  Up to ``parallelism`` regressions of one fold are fitted at a time, so
    that the features of one fold are in memory.  The results are persisted.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col(id_col)), F.lit(folds)).alias("fold")
    _, hashed = _hash_terms(_labelled(df, text_col, label_col, fold), text_col, candidates[0])
    parts = []
    with ThreadPool(parallelism) as pool:
        for k in range(folds):
            weights, features = _fit_weights(hashed.where(F.col("fold") != k), candidates[0])
            models = pool.map(lambda params: classifier("label", params, features_col="used_features").fit(features),
                              candidates, chunksize=1)
            features.unpersist()
            rest = PipelineModel(stages=weights).transform(hashed.where(F.col("fold") == k))
            parts.append([m.transform(rest).select("label", "prediction") for m in models])
    found = [reduce(DataFrame.union, of_candidate).persist() for of_candidate in zip(*parts)]
    for predictions in found:
        predictions.count()
    hashed.unpersist()
    return found


def score(model: PipelineModel | None, df: DataFrame, text_col: str = "review",
          keep: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Add ``prediction`` for every row of a table or stream with non-null text."""
    if model is None:
        raise ModelNotLoaded("no rating model is loaded; train or load one first")
    cols = list(keep) if keep is not None else df.columns
    out = model.transform(df.where(F.col(text_col).isNotNull()))
    return out.select(*cols, "prediction")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save to ``path``; an existing model there is kept unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a path without one raises ``ModelNotLoaded``."""
    try:
        return PipelineModel.load(path)
    except Exception as e:
        raise ModelNotLoaded(f"no rating model could be loaded from {path}: {e}") from e


def weighted_metrics(pairs: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """One row: rows and support-weighted precision, recall and F1.

    For each true class: P = tp / predicted, R = tp / support, F = 2PR / (P + R),
    each 0 when its denominator is 0; means are weighted by support.  Only the
    confusion matrix leaves the first aggregation, so one pass over the rows.
    """
    cm = pairs.select(F.col(label_col).cast("double").alias("l"),
                      F.col(prediction_col).cast("double").alias("p")) \
        .groupBy("l", "p").agg(F.count(F.lit(1)).alias("n"))
    support = cm.groupBy("l").agg(F.sum("n").alias("s"),
                                  F.sum(F.when(F.col("l") == F.col("p"), F.col("n"))
                                        .otherwise(0)).alias("tp"))
    predicted = cm.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("pc"))
    per = support.join(predicted, "l", "left").fillna(0, ["pc"])
    prec = F.when(F.col("pc") > 0, F.col("tp") / F.col("pc")).otherwise(F.lit(0.0))
    rec = F.when(F.col("s") > 0, F.col("tp") / F.col("s")).otherwise(F.lit(0.0))
    per = per.withColumn("P", prec).withColumn("R", rec)
    per = per.withColumn("F", F.when(F.col("P") + F.col("R") > 0,
                                     2 * F.col("P") * F.col("R") / (F.col("P") + F.col("R")))
                         .otherwise(F.lit(0.0)))
    total = F.sum("s")
    return per.agg(total.cast("long").alias("rows"),
                   (F.sum(F.col("s") * F.col("P")) / total).alias("precision"),
                   (F.sum(F.col("s") * F.col("R")) / total).alias("recall"),
                   (F.sum(F.col("s") * F.col("F")) / total).alias("f1"))


def majority_label(df: DataFrame, label_col: str = "rating") -> DataFrame:
    """One row: the most frequent label (ties to the smaller), its count and the row count."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(label_col))
    # One row per distinct label: a small, bounded ranking.
    ranked = counts.withColumn("_r", F.row_number().over(w)).withColumn(
        "rows", F.sum("n").over(Window.partitionBy()))
    return ranked.where(F.col("_r") == 1).select(F.col(label_col).alias("majority"),
                                                 F.col("n").alias("majority_rows"), "rows")
