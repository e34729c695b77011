"""Values derived from a stream of samples, which late samples correct.

A resampled value or a rate depends only on the samples of the last few minutes
before its instant.  So a batch can change nothing but the instants from its own
samples to that reach after them.  Each batch joins a history of samples kept
by hour; the hours that it reaches are derived again, for its series only, and
written as newer rows.  Readers take the newest row of each series and hour.
The result is that of a batch job over all samples, in whatever order and
batches they came.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.sources.store import SAMPLE_COLUMNS, subfolders
from reviewpulse.streaming.sinks import claim_folder

_US = 1_000_000
#: Instants have no end while they are derived; readers stop at the newest sample.
NO_END = 2 ** 62

Derive = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RevisedSeries:
    """Derived series under ``root``.

    ``feeds`` keeps the samples that matter and adds ``series``, an array of
    the derived series (``name``, ``key``) that each one feeds.  ``points``
    derives ``name, key, t, value`` from samples, with ``t`` in epoch
    microseconds; a point may use the samples of ``reach_s`` seconds.
    """

    root: str
    feeds: Derive
    points: Derive
    reach_s: int
    span_s: int = 3600

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Store the rows of a batch by span of time; a repeated batch replaces its own rows."""
        (df.withColumn("batch", F.lit(batch_id)).hint("rebalance", F.col("span"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("span", "batch").parquet(f"{self.root}/{table}"))

    def _stored(self, spark: SparkSession, table: str, spans: set[int] | None = None) -> DataFrame | None:
        root = f"{self.root}/{table}"
        names = [n for n in subfolders(spark, root, "span=") if spans is None or int(n[5:]) in spans]
        if not names:
            return None
        return spark.read.option("basePath", root).parquet(*[f"{root}/{n}" for n in names])

    def newest_us(self, spark: SparkSession) -> int | None:
        """The time of the newest sample of any metric so far."""
        slots = [f"{self.root}/newest/{n}" for n in subfolders(spark, f"{self.root}/newest", "slot=")]
        return spark.read.schema("t long").parquet(*slots).agg(F.max("t")).first()[0] if slots else None

    def add(self, samples: DataFrame, batch_id: int) -> None:
        """Take a batch of samples and revise what it reaches; for ``foreachBatch``."""
        spark = samples.sparkSession
        claim_folder(spark, self.root)
        times = [t for t in (self.newest_us(spark), samples.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None]
        if not times:
            return
        # Two slots take turns, so one is whole if a write is cut off.
        spark.createDataFrame([(max(times),)], "t long").write.mode("overwrite").parquet(
            f"{self.root}/newest/slot={batch_id % 2}")

        span, reach = self.span_s * _US, self.reach_s * _US
        fresh = self.feeds(samples.select(*SAMPLE_COLUMNS)).withColumn("_t", F.unix_micros("ts"))
        self._write(fresh.select(*SAMPLE_COLUMNS, F.floor(F.col("_t") / span).alias("span")), "samples", batch_id)
        hours = F.sequence(F.floor(F.col("_t") / span), F.floor((F.col("_t") + reach - 1) / span))
        reached = fresh.select("series", F.explode(hours).alias("span")).select(F.explode("series").alias("_s"), "span")
        reached = reached.select("_s.name", "_s.key", "span").distinct().persist()
        try:
            # One row per hour: bounded by the time that the samples cover.
            spans = {r["span"] for r in reached.select("span").distinct().collect()}
            before = range(-(-reach // span) + 1)
            past = self._stored(spark, "samples", {s - i for s in spans for i in before})
            if past is None:
                return
            own = self.feeds(past.select(*SAMPLE_COLUMNS)).select(*SAMPLE_COLUMNS, F.explode("series").alias("_s"))
            own = own.select(*SAMPLE_COLUMNS, "_s.name", "_s.key").join(
                reached.select("name", "key").distinct(), ["name", "key"], "left_semi")
            points = self.points(own.select(*SAMPLE_COLUMNS)).withColumn("span", F.floor(F.col("t") / span))
            points = points.groupBy("name", "key", "span").agg(F.collect_list(F.struct("t", "value")).alias("points"))
            # A span without points left must hide its older ones, so it is written too.
            self._write(reached.join(points, ["name", "key", "span"], "left"), "points", batch_id)
        finally:
            reached.unpersist()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """``name, key, t, value`` as of the last batch; None before any sample has come."""
        stored = self._stored(spark, "points")
        if stored is None:
            return None
        newest = stored.groupBy("name", "key", "span").agg(F.max_by("points", "batch").alias("points"))
        return newest.select("name", "key", F.explode("points").alias("p")).select("name", "key", "p.t", "p.value").where(
            F.col("t") <= self.newest_us(spark))
