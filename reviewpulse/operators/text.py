"""Review text to model features: tokens, stop words, hashed counts, IDF, TF-IDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Punctuation that may stick to a gap between tokens: , ! ? " ' ` : ; . and U+2014 to U+201D.
PUNCTUATION = ",!?\"'`:;.\\u2014-\\u201D"
# Whitespace that separates tokens: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \\t\\n\\x0B\\f\\r"
# A gap: an optional possessive ('s or U+2019 s), punctuation, whitespace, punctuation.
GAP_PATTERN = f"(?:['\\u2019]s)?[{PUNCTUATION}]*[{WHITESPACE}]+[{PUNCTUATION}]*"
MIN_TOKEN_LENGTH = 2
NUM_FEATURES = 262_144


def tokenizer(input_col: str = "review", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-cases, splits at gaps and keeps tokens of at least two UTF-16 units."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=GAP_PATTERN,
                          gaps=True, toLowercase=True, minTokenLength=MIN_TOKEN_LENGTH)


def stop_word_remover(input_col: str = "tokens", output_col: str = "tokens_clean",
                      words: Sequence[str] | None = None) -> StopWordsRemover:
    """Case-insensitive removal of ``words`` (default: Spark's English list)."""
    r = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                         locale="en_US")
    if words is not None:
        r.setStopWords(list(words))
    return r


def tokenize(df: DataFrame, text_col: str = "review", out_col: str = "tokens") -> DataFrame:
    """Add the token list of ``text_col``; null texts must be filtered first."""
    return tokenizer(text_col, out_col).transform(df)


def remove_stop_words(df: DataFrame, col: str = "tokens", out_col: str | None = None,
                      words: Sequence[str] | None = None) -> DataFrame:
    """Remove stop words from ``col``, keeping order and repeats."""
    target = out_col or col
    tmp = "_tokens_clean"
    out = stop_word_remover(col, tmp, words).transform(df)
    return out.drop(target).withColumnRenamed(tmp, target) if target == col else \
        out.withColumnRenamed(tmp, target)


def hashed_counts(df: DataFrame, id_col: str = "review_id", col: str = "tokens",
                  num_buckets: int = NUM_FEATURES) -> DataFrame:
    """``id, bucket, count``: tokens per hashed bucket, one row per non-empty bucket.

    The buckets are the feature numbers of the rating model. A row of ``df`` is one document.
    """
    vectors = HashingTF(inputCol=col, outputCol="_counts", numFeatures=num_buckets).transform(df.select(id_col, col))
    sparse = F.unwrap_udt("_counts")
    entries = F.explode(F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("count")))
    return (vectors.select(id_col, entries.alias("_e"))
            .select(id_col, F.col("_e.bucket").alias("bucket"), F.col("_e.count").cast("long").alias("count")))


def idf_weights(counts: DataFrame, num_docs: int | DataFrame) -> DataFrame:
    """``bucket, doc_freq, idf`` with idf = ln((N + 1) / (doc_freq + 1))."""
    df_ = counts.where(F.col("count") > 0).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    n = F.lit(num_docs)
    return df_.withColumn("idf", F.log((n + 1) / (F.col("doc_freq") + 1)))


def tfidf(counts: DataFrame, idf: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Weights count * idf per (id, bucket).

    The IDF table has at most one row per bucket, a bound fixed by the number of
    buckets, so it is broadcast.
    """
    w = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return w.select(id_col, "bucket", (F.col("count") * F.col("idf")).alias("weight"))


def term_frequencies(df: DataFrame, id_col: str = "review_id", col: str = "tokens") -> DataFrame:
    """``token, docs, occurrences`` over all rows; partial aggregation absorbs hot tokens."""
    per_doc = (df.select(id_col, F.explode(col).alias("token"))
               .groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("docs"),
                                        F.sum("n").alias("occurrences"))
