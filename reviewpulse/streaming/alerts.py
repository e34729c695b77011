"""Alert evaluation as a stream.

Each batch derives again the instants that its samples reach, and runs are
joined from all true instants.  So a late sample corrects the alerts that it
changes, and the result is that of the batch evaluator over all samples so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import alerts as A
from reviewpulse.operators.series import LOOKBACK_S, STEP_S, series_key
from reviewpulse.plans.alerts import rules as load_rules
from reviewpulse.storage import work_path
from reviewpulse.streaming.revisions import NO_END, RevisedSeries
from reviewpulse.streaming.sinks import CAUGHT_UP, run_until_caught_up
from reviewpulse.tables import stream_table


def alert_instants(root: str, rules: list[A.AlertRule], step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> RevisedSeries:
    """The instants at which each rule holds for each series, kept under ``root``."""
    def feeds(samples: DataFrame) -> DataFrame:
        alerts = F.array_compact(F.array(*[F.when(F.col("metric") == r.metric, F.struct(
            F.lit(r.alert).alias("name"), series_key().alias("key"))) for r in rules]))
        return samples.where(F.col("metric").isin(sorted({r.metric for r in rules}))).withColumn("series", alerts)

    def points(samples: DataFrame) -> DataFrame:
        trues = A.true_instants(samples, rules, step_s, lookback_s, NO_END)
        return trues.select(F.col("alert").alias("name"), F.col("sid").alias("key"),
                            (F.col("k") * step_s * 1_000_000).alias("t"), F.lit(1.0).alias("value"))

    return RevisedSeries(root, feeds, points, lookback_s)


def evaluate_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, step_s: int = STEP_S,
                           lookback_s: int = LOOKBACK_S, max_files: int | None = None,
                           source: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Alert states per rule, series and instant, kept up to date from a checkpoint.

    Samples may be late by any time and come in any order.  ``alert_states``
    gives the states at any moment, also while the stream runs.
    """
    base = work_path(spark, "streams", "alerts", fresh=True)
    out, ckpt = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    rules = load_rules(spark, tables_dir)
    src = stream_table(spark, tables_dir, "metric_samples", max_files) if source is None else source
    if rules:
        query = (src.writeStream.queryName("alerts").option("checkpointLocation", ckpt)
                 .foreachBatch(alert_instants(out, rules, step_s, lookback_s).add)
                 .trigger(**(trigger or CAUGHT_UP)).start())
        run_until_caught_up(query)
    return alert_states(spark, out, rules, step_s, lookback_s)


def alert_states(spark: SparkSession, out_dir: str, rules: list[A.AlertRule], step_s: int = STEP_S,
                 lookback_s: int = LOOKBACK_S) -> DataFrame:
    """The rows of ``evaluate_alerts`` for all samples that the stream writing to ``out_dir`` has taken."""
    points = alert_instants(out_dir, rules, step_s, lookback_s).read(spark) if rules else None
    if points is None:
        trues = spark.createDataFrame([], "alert string, sid array<struct<key:string,value:string>>, k long")
    else:
        trues = points.select(F.col("name").alias("alert"), F.col("key").alias("sid"),
                              F.expr(f"t div {step_s * 1_000_000}").alias("k"))
    return A.run_states(A.joined_runs(trues), rules, step_s)
