"""Service checks: lost and repeated ratings, consumer lag, target availability, sample history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.columns import latency_ms
from reviewpulse.functions.ordering import with_neighbours
from reviewpulse.operators.series import label, series_key

DAY_US = 86_400_000_000
LAG_METRIC = "kafka_consumer_fetch_manager_metrics_records_lag"


def match_ratings(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare review messages with their ratings, matched by text and sensor time in milliseconds.

    ``reviews`` are decoded review messages and ``ratings`` decoded rated messages. One row per
    distinct text and time of either side, with the number of messages on both and a ``status``:
    unknown (never received), lost, repeated or ok. Rated messages without text or time are left out.
    """
    moment = F.date_trunc("millisecond", "sensor_time").alias("sensor_time")
    sides = (reviews.select("review", moment, F.lit(1).alias("in"), F.lit(0).alias("out"),
                            F.lit(None).cast("timestamp").alias("rated_at"))
             .union(ratings.where(F.col("review").isNotNull() & F.col("sensor_time").isNotNull())
                    .select("review", moment, F.lit(0), F.lit(1), "processing_time")))
    received, rated = F.col("received"), F.col("rated")
    return (sides.groupBy("review", "sensor_time")
            .agg(F.sum("in").alias("received"), F.sum("out").alias("rated"), F.min("rated_at").alias("first_rated_at"))
            .select("*", latency_ms("sensor_time", "first_rated_at").alias("latency_ms"),
                    F.when(received == 0, "unknown").when(rated < received, "lost")
                    .when(rated > received, "repeated").otherwise("ok").alias("status")))


def consumer_lag(commits: DataFrame, messages: DataFrame, static_labels: Mapping[str, str],
                 bucket_s: int = 600) -> DataFrame:
    """A lag sample for each commit: offsets between it and the end of the log at that moment, at least 0.

    The end of the log is a running maximum per topic partition. It is taken within time buckets and
    joined with the maximum of all earlier buckets, so that a busy partition is spread over tasks.
    """
    keys = ["topic", "partition"]
    bucket = F.floor(F.unix_micros("ts") / (bucket_s * 1_000_000)).alias("bucket")
    events = (commits.select(*keys, F.col("committed_at").alias("ts"), "committed_offset", "client_id", "instance",
                             F.lit(None).cast("long").alias("offset"))
              .unionByName(messages.select(*keys, F.col("timestamp").alias("ts"), "offset"), allowMissingColumns=True)
              .select("*", bucket))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy(*keys, "bucket").agg(F.max("offset").alias("newest"))
              .select(*keys, "bucket", F.max("newest").over(earlier).alias("before")))
    # Rows of one instant are peers, so a message written at the moment of a commit counts.
    so_far = F.max("offset").over(Window.partitionBy(*keys, "bucket").orderBy("ts"))
    lag = F.greatest("so_far", "before") + 1 - F.col("committed_offset")
    names = [x for k, v in static_labels.items() for x in (F.lit(k), F.lit(v))]
    labels = F.create_map(*names, F.lit("topic"), F.col("topic"), F.lit("partition"), F.col("partition").cast("string"),
                          F.lit("client_id"), F.col("client_id"), F.lit("instance"), F.col("instance"))
    return (events.withColumn("so_far", so_far).where(F.col("committed_offset").isNotNull())
            .join(before, [*keys, "bucket"])
            .select(F.lit(LAG_METRIC).alias("metric"), labels.alias("labels"), "ts",
                    F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).cast("double").alias("value")))


def _one_per_instant(samples: DataFrame, *keys: str | Column) -> DataFrame:
    """The largest value of each key and time ``ts_us``; NaN values are left out."""
    return (samples.where(~F.isnan("value")).groupBy(*keys, F.unix_micros("ts").alias("ts_us"))
            .agg(F.max("value").alias("value")))


def availability(samples: DataFrame) -> DataFrame:
    """Scrapes, failed scrapes, outages and downtime of each target and UTC day, from the metric ``up``.

    An outage begins with a failed scrape whose predecessor succeeded or doesn't exist. A failed
    scrape counts as downtime until the target's next scrape, also on another day.
    """
    part = lambda name: F.coalesce(label(name), F.lit("")).alias(name)
    scrapes = (_one_per_instant(samples.where(F.col("metric") == "up"), part("job"), part("instance"))
               .select("job", "instance", "ts_us", (F.col("value") == 0).alias("down")))
    rows = with_neighbours(scrapes, ["job", "instance"], "ts_us", DAY_US // 4, carry=["down"])
    starts = F.col("down") & ~F.coalesce("prev_down", F.lit(False))
    lost_us = F.when(F.col("down"), F.coalesce(F.col("next_ts_us") - F.col("ts_us"), F.lit(0))).otherwise(0)
    day = F.date_from_unix_date(F.floor(F.col("ts_us") / DAY_US).cast("int")).alias("day")
    return (rows.groupBy("job", "instance", day)
            .agg(F.count("*").alias("scrapes"), F.count_if("down").alias("failed"),
                 F.count_if(starts).alias("outages"), F.sum(lost_us).alias("lost_us"))
            .select("job", "instance", "day", "scrapes", "failed",
                    (1 - F.col("failed") / F.col("scrapes")).alias("availability"),
                    "outages", (F.col("lost_us") / 1_000_000).alias("downtime_s")))


def downsample(samples: DataFrame, bucket_s: int = 300) -> DataFrame:
    """One summary for each series and time bucket; repeated samples of an instant count once."""
    width = bucket_s * 1_000_000
    start = F.timestamp_micros(F.floor(F.col("ts_us") / width) * width).alias("bucket_start")
    return (_one_per_instant(samples, "metric", series_key().alias("sid")).groupBy("metric", "sid", start)
            .agg(F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value"), F.max_by("value", "ts_us").alias("last_value"))
            .withColumn("sid", F.map_from_entries("sid")).withColumnRenamed("sid", "labels"))


def reconcile(published: DataFrame, actual: DataFrame, key: str, columns: Sequence[str],
              tolerance: float = 1e-6) -> DataFrame:
    """Match two versions of a table by ``key`` and name the ``columns`` that differ.

    Both tables have each key once.  Returns ``key``, both rows as structs
    (``published`` and ``actual``, null where a side lacks the key),
    ``differing`` (names joined by commas) and ``status``: unpublished,
    unfounded, differs or equal.  Doubles may differ by ``tolerance``, relative
    to the larger one where that is above 1.  Null equals only null.
    """
    kinds = dict(actual.dtypes)

    def differs(c: str) -> Column:
        a, b = F.col(f"published.{c}"), F.col(f"actual.{c}")
        same = a.eqNullSafe(b)
        if kinds[c] in ("double", "float"):
            near = F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
            # Nothing is near an infinite number but itself.
            same |= F.coalesce(near & (F.abs(a - b) < float("inf")), F.lit(False))
        return F.when(~same, F.lit(c))

    one, two = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((published, "published"), (actual, "actual")))
    both = F.col("published").isNotNull() & F.col("actual").isNotNull()
    differing = F.when(both, F.concat_ws(",", *map(differs, columns))).otherwise(F.lit(""))
    return one.join(two, key, "full_outer").select("*", differing.alias("differing")).withColumn(
        "status", F.when(F.col("published").isNull(), "unpublished").when(F.col("actual").isNull(), "unfounded")
        .when(F.col("differing") != "", "differs").otherwise("equal"))
