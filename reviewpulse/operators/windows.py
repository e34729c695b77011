"""Sliding-window statistics of rated reviews, for tables and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.columns import floor_time

# Measures whose minimum, maximum, mean and sample standard deviation are reported.
MEASURES = ("review_length", "rating", "time_diff_ms")

STATISTICS_COLUMNS = (
    "window_start", "window_end", "count",
    "min_review_length", "max_review_length", "avg_review_length", "stddev_review_length",
    "min_rating", "max_rating", "avg_rating", "stddev_rating",
    "min_time_diff_ms", "max_time_diff_ms", "avg_time_diff_ms", "stddev_time_diff_ms",
)


def window_stats(df: DataFrame, time_col: str = "processing_time",
                 measures: Sequence[str] = MEASURES, size: str = "5 minutes",
                 slide: str = "30 seconds", watermark: str | None = None) -> DataFrame:
    """One row per non-empty sliding window: count and four statistics per measure.

    Windows are epoch-aligned and half-open; each row falls into size/slide
    windows.  ``count`` counts every row, nulls included; the statistics skip
    nulls.  Measures are projected before the window expansion so that text is
    never copied.  ``watermark`` bounds state on a stream and drops later rows.
    """
    d = df.select(time_col, *measures)
    if watermark:
        d = d.withWatermark(time_col, watermark)
    aggs = [F.count(F.lit(1)).alias("count")]
    for m in measures:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"),
                 F.avg(m).alias(f"avg_{m}"), F.stddev_samp(m).alias(f"stddev_{m}")]
    g = d.groupBy(F.window(time_col, size, slide).alias("window")).agg(*aggs)
    return g.select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    *[c for c in g.columns if c != "window"])


def latency_quantiles(df: DataFrame, time_col: str = "processing_time",
                      size: str = "5 minutes", slide: str = "30 seconds",
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per sliding window.

    ``percentile_approx`` keeps a bounded sketch per window and returns values
    present in the data, with rank error at most ``1 / accuracy`` of the rows.
    """
    d = df.select(time_col, "time_diff_ms")
    q = F.percentile_approx("time_diff_ms", [0.5, 0.95, 0.99], accuracy)
    g = d.groupBy(F.window(time_col, size, slide).alias("window")).agg(
        F.count("time_diff_ms").alias("latency_rows"), q.alias("q"))
    return g.select(F.col("window.start").alias("window_start"), "latency_rows",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"))


def distinct_reviews_per_hour(df: DataFrame, time_col: str = "processing_time",
                              rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct review texts per UTC hour."""
    hour = floor_time(time_col, 3600).alias("hour_start")
    return df.groupBy(hour).agg(F.count(F.lit(1)).alias("messages"),
                                F.approx_count_distinct("review", rsd).alias("distinct_reviews"))


# Predicted ratings that get their own column; anything else counts as other.
RATING_CLASSES = (0, 1, 2, 3, 4, 5)


def rating_distribution_per_hour(df: DataFrame, time_col: str = "processing_time") -> DataFrame:
    """Per UTC hour: messages, mean rating and the count of each predicted rating class.

    A pivot over the fixed class list needs no pass to discover the classes.
    """
    hour = floor_time(time_col, 3600).alias("hour_start")
    cls = (F.when(F.col("rating").isin([float(c) for c in RATING_CLASSES]),
                  F.concat(F.lit("rated_"), F.col("rating").cast("int").cast("string")))
           .when(F.col("rating").isNotNull(), "rated_other").otherwise("rated_none"))
    names = [f"rated_{c}" for c in RATING_CLASSES] + ["rated_other", "rated_none"]
    d = df.select(hour, "rating", cls.alias("cls"))
    counts = d.groupBy("hour_start").pivot("cls", names).agg(F.count(F.lit(1)))
    totals = d.groupBy("hour_start").agg(F.count(F.lit(1)).alias("messages"),
                                         F.avg("rating").alias("avg_rating"))
    return totals.join(counts, "hour_start").select(
        "hour_start", "messages", "avg_rating",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
