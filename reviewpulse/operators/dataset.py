"""The labelled review export: validation and an exact, seeded train/test split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Star ratings a classifier may learn from.
RATING_RANGE = (1, 5)


def validate(df: DataFrame, text_col: str = "review", label_col: str = "rating") -> DataFrame:
    """Add ``status``: missing_review, missing_rating, rating_out_of_range or valid."""
    lo, hi = RATING_RANGE
    status = (F.when(F.col(text_col).isNull(), "missing_review")
              .when(F.col(label_col).isNull(), "missing_rating")
              .when(~F.col(label_col).between(lo, hi), "rating_out_of_range")
              .otherwise("valid"))
    return df.withColumn("status", status)


def test_size(n: int, test_fraction: float) -> int:
    """ceil(test_fraction * n), computed exactly."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def split(df: DataFrame, id_col: str, seed: int, test_fraction: float = 0.2,
          hash_bits: int = 20) -> DataFrame:
    """Add ``side``: exactly ``ceil(test_fraction * n)`` rows are 'test', the rest 'train'.

    Rows are ordered by a seeded 64-bit hash of ``id_col`` (ties by the id), and
    the first rows in that order form the test side, so the sides depend only on
    the seed and the rows.  No global sort: ids are counted per hash prefix
    (``2 ** hash_bits`` buckets), the last test row is looked up in the one bucket
    that holds the cut, and then a single pass compares each row with it.
    """
    n = df.count()
    k = test_size(n, test_fraction)
    if k == 0 or k >= n:
        return df.withColumn("side", F.lit("test" if k else "train"))
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ids = df.select(h.alias("h"), F.col(id_col).alias("id")).withColumn("b", F.shiftright("h", 64 - hash_bits))
    through = lambda *order: F.sum("n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # At most 2 ** hash_bits rows: the running count is cheap in one task.
    hist = ids.groupBy("b").agg(F.count("*").alias("n")).withColumn("through", through("b"))
    bucket = hist.where(F.col("through") >= k).orderBy("b").first()
    need = k - (bucket["through"] - bucket["n"])
    cut = (ids.where(F.col("b") == bucket["b"]).groupBy("h", "id").agg(F.count("*").alias("n"))
           .withColumn("through", through("h", "id")).where(F.col("through") >= need).orderBy("h", "id").first())
    last = F.struct(F.lit(cut["h"]).alias("h"), F.lit(cut["id"]).cast(df.schema[id_col].dataType).alias("id"))
    place = F.struct(h.alias("h"), F.col(id_col).alias("id"))
    if cut["through"] == need:
        return df.withColumn("side", F.when(place <= last, "test").otherwise("train"))
    # The cut falls between rows that repeat one id: only those are numbered.
    rest = df.where(place != last).withColumn("side", F.when(place < last, "test").otherwise("train"))
    tied = df.where(place == last)
    number = F.row_number().over(Window.partitionBy(id_col).orderBy(F.to_json(F.struct(*df.columns))))
    taken = need - (cut["through"] - cut["n"])
    return rest.unionByName(tied.withColumn("side", F.when(number <= taken, "test").otherwise("train")))
