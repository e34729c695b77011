"""Jobs over stored metric samples: selection, resampling, aggregation, rates, rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import series as S
from reviewpulse.tables import read_table

CPU_RATE_METRIC = "job_instance_mode:node_cpu_seconds:avg_rate5m"


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def add_static_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with its scrape job's static labels attached."""
    return S.add_static_labels(samples(spark, tables_dir),
                               read_table(spark, tables_dir, "scrape_targets"))


def select_series(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                  matchers: Mapping[str, str] | None = None, start=None, end=None) -> DataFrame:
    """Samples of one metric matching label values within a time range."""
    return S.select_series(samples(spark, tables_dir), metric,
                           {"env": "lab"} if matchers is None else matchers, start, end)


def resampled(spark: SparkSession, tables_dir: str, metrics: Sequence[str] | None = None,
              matchers: Mapping[str, str] | None = None) -> DataFrame:
    """Series of ``metrics`` on the 15 s grid; the end is the last sample of the whole table."""
    s = samples(spark, tables_dir)
    end = S.default_end(s)
    if metrics is not None:
        s = s.where(F.col("metric").isin(list(metrics)))
    for k, v in (matchers or {}).items():
        s = s.where(F.coalesce(S.label(k), F.lit("")) == F.lit(v))
    return S.resample(s, end_us=end)


def resample_series(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    """Every series (or those of ``metric``) sampled on the grid with a 5-minute lookback."""
    return resampled(spark, tables_dir, None if metric is None else [metric])


def sum_series_by_labels(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                         by: Sequence[str] = ("topic",)) -> DataFrame:
    """Resampled series of a metric summed per instant and group of label values."""
    g = S.sum_by(resampled(spark, tables_dir, [metric]), by)
    return g.select("group", "ts", "series", "value")


def partition_size_per_replica_by_topic(spark: SparkSession, tables_dir: str,
                                        env: str = "lab") -> DataFrame:
    """Per topic, the sum over partitions of log size divided by replica count."""
    r = resampled(spark, tables_dir, ["kafka_log_size", "kafka_cluster_partition_replicascount"],
                  {"env": env})
    return S.size_per_replica_by_topic(r.where(F.col("metric") == "kafka_log_size"),
                                       r.where(F.col("metric") == "kafka_cluster_partition_replicascount"))


def count_series_by_value(spark: SparkSession, tables_dir: str,
                          metric: str = "kafka_log_numlogsegments") -> DataFrame:
    """At each instant, how many series of a metric hold each distinct value."""
    return S.count_values(resampled(spark, tables_dir, [metric]))


def counter_rate(spark: SparkSession, tables_dir: str,
                 metric: str = "node_cpu_seconds_total") -> DataFrame:
    """Per-second rate of a counter over a trailing 5 minutes, allowing for resets."""
    s = samples(spark, tables_dir)
    end = S.default_end(s)
    return S.rate(s.where(F.col("metric") == metric), end_us=end)


def cpu_mode_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average CPU-time rate by job, instance and mode, recorded as a new metric."""
    rates = counter_rate(spark, tables_dir, "node_cpu_seconds_total")
    return S.record(rates, CPU_RATE_METRIC, ["job", "instance", "mode"])


def label_values(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                 name: str = "topic") -> DataFrame:
    """Sorted distinct values of one label of a metric."""
    return S.label_values(samples(spark, tables_dir), metric, name)


def current_values_sorted(spark: SparkSession, tables_dir: str,
                          metric: str = "kafka_log_size") -> DataFrame:
    """Current value of every series of a metric, ranked from largest to smallest."""
    return S.current(samples(spark, tables_dir), metric)


# Reference SQL (DuckDB) for the same results, used by the test suite.  Series
# are keyed by their sorted label text; the grid end is the table's last sample.
_KEYED_SAMPLES = r"""
  SELECT metric, labels, array_to_string(list_sort(list_transform(map_entries(labels),
           lambda e: e.key || '=' || e.value)), ',') AS sid, epoch_us(ts) AS us, value
  FROM metric_samples
"""

RESAMPLED_SQL = r"""
WITH s AS (""" + _KEYED_SAMPLES + r"""),
e AS (SELECT (max(us) // 15000000) * 15000000 AS e FROM s),
ser AS (SELECT metric, sid, any_value(labels) AS labels, min(us) AS first_us FROM s GROUP BY ALL),
g AS (SELECT metric, sid, labels, unnest(generate_series(((first_us + 14999999) // 15000000) * 15000000,
             (SELECT e FROM e), 15000000)) AS t FROM ser),
j AS (SELECT g.metric, g.sid, g.labels, g.t, max(s.us) AS newest FROM g JOIN s
      ON s.metric = g.metric AND s.sid = g.sid AND s.us > g.t - 300000000 AND s.us <= g.t
      GROUP BY ALL)
SELECT j.metric, j.labels, make_timestamp(j.t) AS ts, max(s.value) AS value
FROM j JOIN s ON s.metric = j.metric AND s.sid = j.sid AND s.us = j.newest
GROUP BY j.metric, j.sid, j.labels, j.t
"""

COUNTER_RATE_SQL = r"""
WITH s0 AS (""" + _KEYED_SAMPLES + r""" WHERE metric = 'node_cpu_seconds_total'),
e AS (SELECT (max(epoch_us(ts)) // 15000000) * 15000000 AS e FROM metric_samples),
s AS (SELECT metric, sid, any_value(labels) AS labels, us, max(value) AS value
      FROM s0 WHERE value::VARCHAR NOT ILIKE '%nan' GROUP BY metric, sid, us),
i AS (SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 0
                     WHEN value < lag(value) OVER w THEN value
                     ELSE value - lag(value) OVER w END AS inc
      FROM s WINDOW w AS (PARTITION BY metric, sid ORDER BY us)),
ser AS (SELECT metric, sid, any_value(labels) AS labels, min(us) AS first_us FROM s GROUP BY ALL),
g AS (SELECT metric, sid, labels, unnest(generate_series(((first_us + 14999999) // 15000000) * 15000000,
             (SELECT e FROM e), 15000000)) AS t FROM ser),
w AS (SELECT g.metric, g.sid, g.labels, g.t, count(*) AS n, sum(i.inc) - arg_min(i.inc, i.us) AS d,
             max(i.us) - min(i.us) AS span
      FROM g JOIN i ON i.metric = g.metric AND i.sid = g.sid AND i.us > g.t - 300000000 AND i.us <= g.t
      GROUP BY ALL)
SELECT metric, labels, make_timestamp(t) AS ts, d / (span / 1e6) AS value FROM w WHERE n >= 2
"""

LABEL_VALUES_SQL = r"""
SELECT v AS value, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS position
FROM (SELECT DISTINCT labels['topic'] AS v FROM metric_samples
      WHERE metric = 'kafka_log_size' AND labels['topic'] IS NOT NULL)
"""

CURRENT_VALUES_SQL = r"""
WITH s AS (""" + _KEYED_SAMPLES + r""" WHERE metric = 'kafka_log_size'),
a AS (SELECT max(us) AS at FROM s),
n AS (SELECT sid, any_value(labels) AS labels, max(us) AS us FROM s, a
      WHERE us > a.at - 300000000 AND us <= a.at GROUP BY sid),
v AS (SELECT n.sid, n.labels, n.us, max(s.value) AS value FROM n JOIN s ON s.sid = n.sid AND s.us = n.us
      GROUP BY ALL)
SELECT labels, make_timestamp(us) AS ts, value,
       CAST(row_number() OVER (ORDER BY value::VARCHAR ILIKE '%nan', value DESC, sid) AS INTEGER) AS rank FROM v
"""

SUM_BY_TOPIC_SQL = r"""
WITH r AS (""" + RESAMPLED_SQL + r""")
SELECT CASE WHEN coalesce(labels['topic'], '') = '' THEN MAP {}::MAP(VARCHAR, VARCHAR)
            ELSE MAP {'topic': labels['topic']} END AS "group",
       ts, count(*) AS series, sum(value) AS value
FROM r WHERE metric = 'kafka_log_size' GROUP BY coalesce(labels['topic'], ''), ts, 1
"""

STATIC_LABELLED_SQL = r"""
SELECT s.metric, CASE WHEN t.job IS NULL THEN s.labels ELSE map_concat(s.labels, t.static_labels) END
       AS labels, s.ts, s.value
FROM metric_samples s LEFT JOIN scrape_targets t ON t.job = s.labels['job']
"""

SELECTED_SERIES_SQL = r"""
SELECT * FROM metric_samples WHERE metric = 'kafka_log_size' AND coalesce(labels['env'], '') = 'lab'
"""

COUNT_VALUES_SQL = r"""
WITH r AS (""" + RESAMPLED_SQL + r""")
SELECT ts, CASE WHEN value::VARCHAR ILIKE '%nan' THEN 'NaN'
                ELSE regexp_replace(value::VARCHAR, '\.0$', '') END AS value_label, count(*) AS series
FROM r WHERE metric = 'kafka_log_numlogsegments' GROUP BY ts, 2
"""

SIZE_PER_REPLICA_SQL = r"""
WITH r AS (""" + RESAMPLED_SQL + r""" ),
e AS (SELECT metric, coalesce(labels['topic'], '') AS topic, coalesce(labels['partition'], '') AS part,
             ts, value FROM r WHERE coalesce(labels['env'], '') = 'lab'),
s AS (SELECT topic, part, ts, sum(value) AS size FROM e WHERE metric = 'kafka_log_size' GROUP BY ALL),
c AS (SELECT topic, part, ts, sum(value) AS copies FROM e
      WHERE metric = 'kafka_cluster_partition_replicascount' GROUP BY ALL)
SELECT s.topic, s.ts, sum(size / copies) AS value FROM s JOIN c USING (topic, part, ts)
WHERE copies <> 0 AND copies::VARCHAR NOT ILIKE '%nan' GROUP BY s.topic, s.ts
"""

CPU_RATE_ROLLUP_SQL = r"""
WITH r AS (""" + COUNTER_RATE_SQL + r"""),
g AS (SELECT coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance,
             coalesce(labels['mode'], '') AS mode, ts, avg(value) AS value FROM r GROUP BY ALL)
SELECT 'job_instance_mode:node_cpu_seconds:avg_rate5m' AS metric,
       map_from_entries(list_filter([{'key': 'job', 'value': job}, {'key': 'instance', 'value': instance},
                                     {'key': 'mode', 'value': mode}], lambda e: e.value <> '')) AS labels,
       ts, value
FROM g
"""


def store_cpu_mode_rate_rollup(spark: SparkSession, tables_dir: str, store_path: str) -> str:
    """Append the recorded CPU rate rollup to the sample store, once per content."""
    from reviewpulse.sources.store import SampleStore
    return SampleStore(store_path).append(cpu_mode_rate_rollup(spark, tables_dir))
