"""Jobs that check the rating service: lost ratings, consumer lag, availability, sample history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import messages as M
from reviewpulse.operators import service as S
from reviewpulse.operators import windows as W
from reviewpulse.plans.messages import WINDOW_STATISTICS_SQL, review_window_statistics
from reviewpulse.plans.statistics import UPSERTED_WINDOWS_SQL, upsert_window_statistics
from reviewpulse.sources.store import SampleStore, SummaryHistory
from reviewpulse.tables import read_table


def audit_review_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each review message was rated exactly once, and how long that took."""
    return S.match_ratings(M.decode_reviews(read_table(spark, tables_dir, "review_messages")),
                           M.decode_ratings(read_table(spark, tables_dir, "scored_messages")))


def export_consumer_lag(spark: SparkSession, tables_dir: str, job: str = "kafka", env: str = "lab") -> DataFrame:
    """How far each consumer of the statistics topic was behind at each commit, as metric samples."""
    return S.consumer_lag(read_table(spark, tables_dir, "consumer_commits"),
                          read_table(spark, tables_dir, "statistics_messages"), {"job": job, "env": env})


def store_consumer_lag(spark: SparkSession, tables_dir: str, store_path: str) -> str:
    """Append the lag samples to the sample store; samples that it holds are not added again."""
    return SampleStore(store_path).append(export_consumer_lag(spark, tables_dir))


def reconcile_window_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose last published statistics are wrong or missing, found by computing them anew from the rated topic."""
    compared = S.reconcile(upsert_window_statistics(spark, tables_dir), review_window_statistics(spark, tables_dir),
                           "window_start", W.STATISTICS_COLUMNS[2:])
    return compared.select("window_start", F.col("published.count").alias("published_count"),
                           F.col("actual.count").alias("actual_count"), "differing", "status")


def target_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability, outages and downtime of each monitored target."""
    return S.availability(read_table(spark, tables_dir, "metric_samples"))


def downsample_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute summaries of all series, to keep when the raw samples are deleted."""
    return S.downsample(read_table(spark, tables_dir, "metric_samples"))


def store_summaries(spark: SparkSession, tables_dir: str, history_dir: str) -> None:
    """Add the five-minute summaries that are new or have changed to ``history_dir``."""
    SummaryHistory(history_dir).merge(downsample_metric_samples(spark, tables_dir))


# Reference SQL (DuckDB) for the same results, used by the test suite.
# NaN is compared as text: DuckDB trusts the files' statistics, which leave NaN out, and drops other conditions.
CONSUMER_LAG_SQL = r"""
SELECT 'kafka_consumer_fetch_manager_metrics_records_lag' AS metric,
       MAP {'job': 'kafka', 'env': 'lab', 'topic': topic, 'partition': "partition"::VARCHAR,
            'client_id': client_id, 'instance': instance} AS labels,
       committed_at AS ts,
       greatest(coalesce((SELECT max(m."offset") + 1 FROM statistics_messages m
                          WHERE m.topic = c.topic AND m."partition" = c."partition"
                            AND m."timestamp" <= c.committed_at) - committed_offset, 0), 0)::DOUBLE AS value
FROM consumer_commits c
"""

AVAILABILITY_SQL = r"""
WITH s AS (
  SELECT coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance, ts, max(value) = 0 AS down
  FROM metric_samples WHERE metric = 'up' AND value::VARCHAR <> 'nan' GROUP BY ALL),
n AS (
  SELECT *, lag(down) OVER w AS before, lead(ts) OVER w AS next_ts
  FROM s WINDOW w AS (PARTITION BY job, instance ORDER BY ts))
SELECT job, instance, ts::DATE AS day, count(*) AS scrapes, count(*) FILTER (down) AS failed,
       1 - count(*) FILTER (down) / count(*) AS availability,
       count(*) FILTER (down AND NOT coalesce(before, false)) AS outages,
       coalesce(sum(epoch_us(next_ts) - epoch_us(ts)) FILTER (down), 0) / 1000000 AS downtime_s
FROM n GROUP BY ALL
"""

DOWNSAMPLED_SQL = r"""
WITH s AS (
  SELECT metric, list_sort(map_entries(labels)) AS sid, ts, max(value) AS value
  FROM metric_samples WHERE value::VARCHAR <> 'nan' GROUP BY ALL)
SELECT metric, map_from_entries(sid) AS labels, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS bucket_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       arg_max(value, ts) AS last_value
FROM s GROUP BY ALL
"""


def _differs_sql(column: str) -> str:
    a, b = f"CAST(p.{column} AS DOUBLE)", f"CAST(a.{column} AS DOUBLE)"
    near = f"abs({a} - {b}) <= 1e-6 * greatest(1, abs({a}), abs({b}))" if column.startswith(("avg", "stddev")) or "rating" in column else "false"
    return f"CASE WHEN NOT ({a} IS NOT DISTINCT FROM {b} OR coalesce({near}, false)) THEN '{column}' END"


RECONCILED_SQL = f"""
WITH p AS ({UPSERTED_WINDOWS_SQL}), a AS ({WINDOW_STATISTICS_SQL}),
j AS (SELECT coalesce(p.window_start, a.window_start) AS window_start, p."count" AS published_count, a."count" AS actual_count,
        CASE WHEN p.window_start IS NULL OR a.window_start IS NULL THEN ''
             ELSE concat_ws(',', {", ".join(map(_differs_sql, W.STATISTICS_COLUMNS[2:]))}) END AS differing,
        p.window_start IS NULL AS unpublished, a.window_start IS NULL AS unfounded
      FROM p FULL JOIN a ON p.window_start = a.window_start)
SELECT window_start, published_count, actual_count, differing,
       CASE WHEN unpublished THEN 'unpublished' WHEN unfounded THEN 'unfounded' WHEN differing <> '' THEN 'differs' ELSE 'equal' END AS status
FROM j
"""
