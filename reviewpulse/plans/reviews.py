"""Jobs over the labelled review export: validation, split, features and the classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import dataset as D
from reviewpulse.operators import model as MD
from reviewpulse.operators import text as TX
from reviewpulse.sources import files
from reviewpulse.sources.topics import FolderTopic
from reviewpulse.storage import work_path
from reviewpulse.tables import read_table

DEFAULT_SEED = 42
TEST_FRACTION = 0.2


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_reviews").select("review_id", "review", "rating")


def validate_review_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its status: valid, or why a classifier may not learn from it."""
    return D.validate(reviews(spark, tables_dir))


def write_validated(spark: SparkSession, tables_dir: str, valid_dir: str,
                    quarantine_dir: str) -> None:
    """Write valid rows as the training input and the others, with status, to a quarantine."""
    v = validate_review_dataset(spark, tables_dir)
    v.where("status = 'valid'").drop("status").write.mode("errorifexists").parquet(valid_dir)
    v.where("status <> 'valid'").write.mode("errorifexists").parquet(quarantine_dir)


def split_review_dataset(spark: SparkSession, tables_dir: str,
                         seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Every export row with its side; exactly ceil(0.2 n) rows are 'test'."""
    return D.split(reviews(spark, tables_dir), "review_id", seed, test_fraction)


def write_split(sides: DataFrame, out_dir: str) -> dict[str, str]:
    """Write train and test CSVs with a header, and the unlabelled test feed as JSON lines."""
    paths = {"train": f"{out_dir}/train.csv", "test": f"{out_dir}/test.csv",
             "feed": f"{out_dir}/test_feed.jsonl"}
    cols = ["review_id", "review", "rating"]
    files.write_csv(sides.where("side = 'train'").select(*cols), paths["train"])
    test = sides.where("side = 'test'")
    files.write_csv(test.select(*cols), paths["test"])
    files.write_json_lines(to_feed(test).select("review"), paths["feed"])
    return paths


def to_feed(test: DataFrame, label_col: str = "rating") -> DataFrame:
    """The unlabelled feed: drop the label and lower-case the column names."""
    d = test.drop(label_col, "side")
    return d.toDF(*[c.lower() for c in d.columns])


def publish_review_feed(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One JSON review message per test-side row; the rating is dropped."""
    test = split_review_dataset(spark, tables_dir, seed).where("side = 'test'")
    feed = to_feed(test)
    value = F.to_json(F.struct("review"), {"ignoreNullFields": "false"})
    return feed.select("review_id", value.alias("value"))


def publish_feed_to_topic(spark: SparkSession, tables_dir: str, feed_path: str,
                          topic: FolderTopic, seed: int = DEFAULT_SEED) -> int:
    """Write the feed as JSON lines, then append one keyless message per line to ``topic``."""
    msgs = publish_review_feed(spark, tables_dir, seed)
    msgs.select("value").write.mode("errorifexists").text(feed_path)
    lines = spark.read.text(feed_path).select(F.col("value"))
    return topic.append(lines)


def prepare_dataset(spark: SparkSession, tables_dir: str, out_dir: str,
                    topic: FolderTopic | None = None, seed: int = DEFAULT_SEED) -> dict[str, str]:
    """The preparation job: split, write both sides and the feed, and load the feed into a topic."""
    paths = write_split(split_review_dataset(spark, tables_dir, seed), out_dir)
    if topic is not None:
        publish_feed_to_topic(spark, tables_dir, f"{out_dir}/feed_messages", topic, seed)
    return paths


def load_labelled_reviews(spark: SparkSession, tables_dir: str, side: str = "test",
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Write one side of the split as CSV, then read it back with the declared schema."""
    out = work_path(spark, "split", fresh=True)
    paths = write_split(split_review_dataset(spark, tables_dir, seed), out)
    return files.read_labelled(spark, paths[side])


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every non-null review."""
    r = reviews(spark, tables_dir).where(F.col("review").isNotNull())
    return TX.tokenize(r).select("review_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str,
                      words: Sequence[str] | None = None) -> DataFrame:
    """Review tokens without stop words, order and repeats kept."""
    return TX.remove_stop_words(tokenize_reviews(spark, tables_dir), "tokens", words=words)


def hashed_term_frequencies(spark: SparkSession, tables_dir: str,
                            num_buckets: int = TX.NUM_FEATURES) -> DataFrame:
    """Per review and hashed bucket, the number of its cleaned tokens in the bucket."""
    return TX.hashed_counts(remove_stop_words(spark, tables_dir), num_buckets=num_buckets)


def _num_docs(spark: SparkSession, tables_dir: str) -> int:
    return reviews(spark, tables_dir).where(F.col("review").isNotNull()).count()


def review_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of each used bucket over all non-null reviews."""
    return TX.idf_weights(hashed_term_frequencies(spark, tables_dir), _num_docs(spark, tables_dir))


def tfidf_review_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts weighted by IDF, one row per review and bucket."""
    counts = hashed_term_frequencies(spark, tables_dir)
    idf = TX.idf_weights(counts, _num_docs(spark, tables_dir))
    return TX.tfidf(counts, idf)


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned token with the reviews containing it and its total occurrences."""
    return TX.term_frequencies(remove_stop_words(spark, tables_dir))


# ---- classifier -----------------------------------------------------------------------------

_MODELS: dict[tuple, str] = {}


def labelled_sides(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split rows with their validation status."""
    return D.validate(split_review_dataset(spark, tables_dir, seed))


def training_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return labelled_sides(spark, tables_dir, seed).where("status = 'valid' AND side = 'train'")


def held_out_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return labelled_sides(spark, tables_dir, seed).where("status = 'valid' AND side = 'test'")


def fit_and_save(spark: SparkSession, tables_dir: str, model_path: str,
                 seed: int = DEFAULT_SEED, params: MD.ModelParams = MD.ModelParams(),
                 overwrite: bool = False) -> PipelineModel:
    """Fit on valid training rows and save the model to ``model_path``."""
    model = MD.train(training_rows(spark, tables_dir, seed), params=params)
    MD.save_model(model, model_path, overwrite=overwrite)
    _MODELS[(tables_dir, seed, params)] = model_path
    return model


def saved_model(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                params: MD.ModelParams = MD.ModelParams()) -> tuple[PipelineModel, str]:
    """The model saved for these tables in this session, fitted and saved on first use."""
    key = (tables_dir, seed, params)
    if key in _MODELS:
        return MD.load_model(_MODELS[key]), _MODELS[key]
    path = work_path(spark, "models", fresh=True)
    return fit_and_save(spark, tables_dir, path, seed, params), path


def train_rating_classifier(spark: SparkSession, tables_dir: str,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and save the classifier; predictions for the valid held-out rows."""
    path = work_path(spark, "models", fresh=True)
    model = fit_and_save(spark, tables_dir, path, seed)
    test = MD.spread(held_out_rows(spark, tables_dir, seed))
    return MD.score(model, test, keep=["review_id", "rating"])


def tune_rating_classifier(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                           candidates: tuple[float, ...] = (0.0001, 0.001, 0.01), folds: int = 3,
                           params: MD.ModelParams = MD.ModelParams(), model_path: str | None = None) -> DataFrame:
    """Compare strengths of regularisation by cross-validation, then fit and save the best one's model.

    One row per candidate: its F1 over the out-of-fold predictions of all
    training rows, beside that of always predicting their most common rating.
    The highest F1 is chosen, and of equal ones the strongest regularisation.
    """
    rows = training_rows(spark, tables_dir, seed)
    schema = "reg_param double, rows long, f1 double, baseline_f1 double, chosen boolean"
    common = MD.majority_label(rows).first()
    if common is None:
        return spark.createDataFrame([], schema)
    baseline = MD.weighted_metrics(rows.select("rating", F.lit(common["majority"]).alias("majority")), "rating", "majority").first()
    settings = [replace(params, reg=reg) for reg in candidates]
    predictions = MD.out_of_fold_predictions(rows, settings, folds, seed)
    scores = [MD.weighted_metrics(p).first() for p in predictions]
    best = max(range(len(candidates)), key=lambda i: (scores[i]["f1"], candidates[i]))
    for p in predictions:
        p.unpersist()
    fit_and_save(spark, tables_dir, model_path or work_path(spark, "models", fresh=True), seed, settings[best])
    return spark.createDataFrame([(reg, m["rows"], m["f1"], baseline["f1"], i == best)
                                  for i, (reg, m) in enumerate(zip(candidates, scores))], schema)


def evaluate_rating_classifier(spark: SparkSession, tables_dir: str,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Weighted precision, recall and F1 of the saved model on the held-out rows."""
    model, _ = saved_model(spark, tables_dir, seed)
    scored = MD.score(model, MD.spread(held_out_rows(spark, tables_dir, seed)), keep=["rating"])
    m = MD.weighted_metrics(scored, "rating", "prediction")
    return m.select(F.col("rows").alias("test_rows"), "precision", "recall", "f1")


def save_and_reload_classifier(spark: SparkSession, tables_dir: str,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Predictions of the in-memory model beside those of the same model saved and reloaded."""
    model, _ = saved_model(spark, tables_dir, seed)
    path = work_path(spark, "models", fresh=True)
    MD.save_model(model, path)
    reloaded = MD.load_model(path)
    rows = MD.spread(reviews(spark, tables_dir).where(F.col("review").isNotNull()))
    before = MD.score(model, rows, keep=["review_id", "review"]).withColumnRenamed(
        "prediction", "prediction_before")
    after = reloaded.transform(before).select("review_id", "prediction_before",
                                              F.col("prediction").alias("prediction_after"))
    return after


def score_reviews_batch(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                        model: PipelineModel | None = None) -> DataFrame:
    """A predicted rating for every review with text, using the saved model."""
    if model is None:
        model, _ = saved_model(spark, tables_dir, seed)
    return MD.score(model, MD.spread(reviews(spark, tables_dir)), keep=["review_id", "review"])


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The always-most-common-rating predictor and its weighted scores."""
    lo, hi = D.RATING_RANGE
    rows = reviews(spark, tables_dir).where(F.col("review").isNotNull() &
                                            F.col("rating").between(lo, hi))
    maj = MD.majority_label(rows).first()
    if maj is None:
        return rows.limit(0).select(
            F.lit(None).cast("int").alias("majority_rating"), F.lit(0).cast("long").alias("rows"),
            *[F.lit(None).cast("double").alias(c) for c in ("share", "precision", "recall", "f1")])
    pairs = rows.select("rating", F.lit(maj["majority"]).alias("majority"))
    metrics = MD.weighted_metrics(pairs, "rating", "majority")
    return metrics.select(
        F.lit(maj["majority"]).cast("int").alias("majority_rating"), "rows",
        (F.lit(maj["majority_rows"]) / F.col("rows")).alias("share"), "precision", "recall", "f1")


def weighted_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted scores of the stand-in prediction 1 + (review_id mod 5) against the rating."""
    rows = reviews(spark, tables_dir).where(F.col("rating").isNotNull())
    pairs = rows.select(F.col("rating").alias("label"),
                        (F.lit(1) + F.pmod("review_id", F.lit(5))).alias("prediction"))
    return MD.weighted_metrics(pairs)


def term_frequency_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per star rating and cleaned token: reviews containing it, occurrences and the share of
    that rating's reviews that contain it, over valid rows; the words that mark each class."""
    valid = D.validate(reviews(spark, tables_dir)).where("status = 'valid'")
    tokens = TX.remove_stop_words(TX.tokenize(valid), "tokens")
    per_doc = (tokens.select("review_id", "rating", F.explode("tokens").alias("token"))
               .groupBy("review_id", "rating", "token").agg(F.count(F.lit(1)).alias("n")))
    counts = per_doc.groupBy("rating", "token").agg(F.count(F.lit(1)).alias("docs"),
                                                    F.sum("n").alias("occurrences"))
    per_rating = valid.groupBy("rating").agg(F.count(F.lit(1)).alias("_reviews"))
    # At most one row per rating value: a bounded broadcast.
    return counts.join(F.broadcast(per_rating), "rating").select(
        "rating", "token", "docs", "occurrences",
        (F.col("docs") / F.col("_reviews")).alias("doc_share"))


def repeated_review_texts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Review texts submitted more than once, compared after trimming spaces and lower-casing.

    Per repeated text: copies, distinct raw spellings, distinct ratings, copies on each side
    of the split, and whether the text sits on both sides (train/test leakage).
    """
    sides = split_review_dataset(spark, tables_dir, seed).where(F.col("review").isNotNull())
    key = F.lower(F.trim(F.col("review"))).alias("text_key")
    g = sides.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("review").alias("spellings"),
        F.countDistinct("rating").alias("ratings"),
        F.sum(F.when(F.col("side") == "train", 1).otherwise(0)).cast("long").alias("train_copies"),
        F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("long").alias("test_copies"))
    return g.where(F.col("copies") > 1).withColumn(
        "on_both_sides", (F.col("train_copies") > 0) & (F.col("test_copies") > 0))


# Reference SQL (DuckDB) for the same results, used by the test suite.
VALIDATED_REVIEWS_SQL = r"""
SELECT review_id, review, rating,
  CASE WHEN review IS NULL THEN 'missing_review' WHEN rating IS NULL THEN 'missing_rating'
       WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' ELSE 'valid' END AS status
FROM hotel_reviews
"""

_WEIGHTED = r"""
cm AS (SELECT label, prediction, count(*) AS n FROM pairs GROUP BY ALL),
per AS (SELECT l.label, sum(l.n) AS s, sum(CASE WHEN l.label = l.prediction THEN l.n ELSE 0 END) AS tp,
               coalesce((SELECT sum(n) FROM cm p WHERE p.prediction = l.label), 0) AS pc
        FROM cm l GROUP BY l.label),
m AS (SELECT s, CASE WHEN pc > 0 THEN tp / pc ELSE 0 END AS p, tp / s AS r FROM per)
SELECT sum(s)::BIGINT AS rows, sum(s * p) / sum(s) AS precision, sum(s * r) / sum(s) AS recall,
       sum(s * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) / sum(s) AS f1 FROM m
"""

WEIGHTED_METRICS_SQL = r"""
WITH pairs AS (SELECT CAST(rating AS DOUBLE) AS label, CAST(1 + review_id % 5 AS DOUBLE) AS prediction
               FROM hotel_reviews WHERE rating IS NOT NULL),
""" + _WEIGHTED

MAJORITY_BASELINE_SQL = r"""
WITH rows_ AS (SELECT rating FROM hotel_reviews WHERE review IS NOT NULL AND rating BETWEEN 1 AND 5),
maj AS (SELECT rating AS majority, count(*) AS n FROM rows_ GROUP BY rating ORDER BY n DESC, rating LIMIT 1),
pairs AS (SELECT CAST(rating AS DOUBLE) AS label, CAST((SELECT majority FROM maj) AS DOUBLE) AS prediction
          FROM rows_),
w AS (WITH """ + _WEIGHTED.strip() + r""")
SELECT CAST((SELECT majority FROM maj) AS INTEGER) AS majority_rating, w.rows,
       (SELECT n FROM maj) / w.rows AS share, w.precision, w.recall, w.f1 FROM w
"""


def prepare_from_export(spark: SparkSession, export_csv: str, out_dir: str, id_col: str = "review_id",
                        topic: FolderTopic | None = None, seed: int = DEFAULT_SEED) -> dict[str, str]:
    """The preparation job over a raw CSV export with inferred types.

    Column names are lower-cased (an export may say ``Review`` and ``Rating``);
    the split, the files and the optional topic feed follow ``prepare_dataset``.
    """
    raw = files.read_raw(spark, export_csv)
    raw = raw.toDF(*[c.lower() for c in raw.columns])
    sides = D.split(raw.select(F.col(id_col).cast("long").alias("review_id"),
                               F.col("review").cast("string"),
                               F.col("rating").cast("int")), "review_id", seed)
    paths = write_split(sides, out_dir)
    if topic is not None:
        value = F.to_json(F.struct("review"), {"ignoreNullFields": "false"})
        topic.append(to_feed(sides.where("side = 'test'")).select(value.alias("value")))
    return paths


def train_from_files(spark: SparkSession, train_csv: str, test_csv: str, model_path: str,
                     params: MD.ModelParams = MD.ModelParams(), overwrite: bool = False) -> DataFrame:
    """The training job over written sides: fit on valid training rows, save, then evaluate.

    Returns one row of weighted precision, recall and F1 on the valid test rows,
    scored in one pass by the saved-and-reloaded model.
    """
    train_rows = D.validate(files.read_labelled(spark, train_csv)).where("status = 'valid'")
    MD.save_model(MD.train(train_rows, params=params), model_path, overwrite=overwrite)
    model = MD.load_model(model_path)
    test_rows = D.validate(files.read_labelled(spark, test_csv)).where("status = 'valid'")
    scored = MD.score(model, test_rows, keep=["rating"])
    m = MD.weighted_metrics(scored, "rating", "prediction")
    return m.select(F.col("rows").alias("test_rows"), "precision", "recall", "f1")


# Spark ML's default English stop-word list (181 words, in its own order), as text for the
# reference SQL below; tests check it against StopWordsRemover.loadDefaultStopWords.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did
    doing a an the and but if or because as until while of at by for with about against between
    into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now i'll you'll
    he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's
    we're they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't
    don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could
    here's how's let's ought that's there's what's when's where's who's why's would
""".split()

# Punctuation and whitespace classes of the token gap, in RE2 syntax for DuckDB.
_GAP_RE2 = ("(?:['\u2019]s)?[,!?\"'`:;.\\x{2014}-\\x{201D}]*[ \\t\\n\\x0B\\f\\r]+"
            "[,!?\"'`:;.\\x{2014}-\\x{201D}]*")


def _tokens_sql() -> str:
    # Full case mapping lowers U+0130 to 'i' plus a combining dot; DuckDB's lower() maps
    # one code point to one, so that single two-character mapping is spelled out.
    gap = _GAP_RE2.replace("'", "''")
    utf16 = "length(t) + length(regexp_replace(t, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))"
    lowered = "lower(replace(review, chr(304), 'i' || chr(775)))"
    return (f"SELECT review_id, list_filter(regexp_split_to_array({lowered}, '{gap}'), "
            f"lambda t: {utf16} >= 2) AS tokens FROM hotel_reviews WHERE review IS NOT NULL")


TOKENS_SQL = _tokens_sql()

CLEAN_TOKENS_SQL = ("SELECT review_id, list_filter(tokens, lambda t: lower(t) NOT IN ("
                    + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
                    + ")) AS tokens FROM (" + TOKENS_SQL + ")")

TERM_DOCUMENT_FREQUENCY_SQL = r"""
WITH c AS (""" + CLEAN_TOKENS_SQL + r"""),
o AS (SELECT review_id, unnest(tokens) AS token FROM c),
d AS (SELECT review_id, token, count(*) AS n FROM o GROUP BY ALL)
SELECT token, count(*) AS docs, sum(n)::BIGINT AS occurrences FROM d GROUP BY token
"""

TERM_FREQUENCY_BY_RATING_SQL = r"""
WITH v AS (SELECT review_id, rating FROM hotel_reviews
           WHERE review IS NOT NULL AND rating BETWEEN 1 AND 5),
c AS (""" + CLEAN_TOKENS_SQL + r"""),
o AS (SELECT v.review_id, v.rating, unnest(c.tokens) AS token FROM c JOIN v USING (review_id)),
d AS (SELECT review_id, rating, token, count(*) AS n FROM o GROUP BY ALL),
per AS (SELECT rating, count(*) AS reviews FROM v GROUP BY rating)
SELECT d.rating, token, count(*) AS docs, sum(n)::BIGINT AS occurrences,
       count(*) / any_value(per.reviews) AS doc_share
FROM d JOIN per USING (rating) GROUP BY d.rating, token
"""
