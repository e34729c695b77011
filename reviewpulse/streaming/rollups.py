"""Recording rules as streams: derived series that are stored while samples come in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import series as S
from reviewpulse.plans.series import CPU_RATE_METRIC
from reviewpulse.storage import work_path
from reviewpulse.streaming.revisions import NO_END, RevisedSeries
from reviewpulse.streaming.sinks import CAUGHT_UP, run_until_caught_up
from reviewpulse.tables import stream_table


def recorded_rates(root: str, metric: str, by: Sequence[str], name: str, range_s: int = S.LOOKBACK_S,
                   step_s: int = S.STEP_S) -> RevisedSeries:
    """The average rate of a counter by the labels ``by``, recorded as metric ``name`` under ``root``."""
    def feeds(samples: DataFrame) -> DataFrame:
        group = F.map_filter("labels", lambda k, v: k.isin(list(by)) & (v != ""))
        return samples.where(F.col("metric") == metric).withColumn(
            "series", F.array(F.struct(F.lit(name).alias("name"), S.series_key(group).alias("key"))))

    def points(samples: DataFrame) -> DataFrame:
        recorded = S.record(S.rate(samples, range_s, step_s, NO_END), name, by)
        return recorded.select(F.col("metric").alias("name"), S.series_key().alias("key"),
                               F.unix_micros("ts").alias("t"), "value")

    return RevisedSeries(root, feeds, points, range_s)


def recorded_samples(spark: SparkSession, recorded: RevisedSeries) -> DataFrame:
    """The recorded series as samples: ``metric, labels, ts, value``."""
    points = recorded.read(spark)
    if points is None:
        return spark.createDataFrame([], "metric string, labels map<string,string>, ts timestamp, value double")
    return points.select(F.col("name").alias("metric"), F.map_from_entries("key").alias("labels"),
                         F.timestamp_micros("t").alias("ts"), "value")


def cpu_mode_rate_rollup_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                checkpoint: str | None = None, max_files: int | None = None,
                                source: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Average CPU-time rate by job, instance and mode, recorded while samples stream in.

    Each batch stores the values that it adds or corrects; a sample may be late
    by any time.  The result is that of ``cpu_mode_rate_rollup`` over all
    samples so far.
    """
    base = work_path(spark, "streams", "cpu_rates", fresh=True)
    recorded = recorded_rates(store_dir or f"{base}/store", "node_cpu_seconds_total", ["job", "instance", "mode"], CPU_RATE_METRIC)
    src = stream_table(spark, tables_dir, "metric_samples", max_files) if source is None else source
    query = (src.writeStream.queryName("cpu_rates").option("checkpointLocation", checkpoint or f"{base}/checkpoint")
             .foreachBatch(recorded.add).trigger(**(trigger or CAUGHT_UP)).start())
    run_until_caught_up(query)
    return recorded_samples(spark, recorded)
