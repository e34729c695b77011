"""Dashboard panels as long tables ``panel, legend, ts, value``.

Each dashboard selects all the metrics it draws in one scan and resamples them
in one pass; panels are then filters and aggregations of that one grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import series as S
from reviewpulse.plans.series import resampled

_L = S.label


def _panel(df: DataFrame, name: str, legend: Column, value: Column | None = None) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), legend.alias("legend"), "ts",
                     (value if value is not None else F.col("value")).alias("value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lbl(name: str) -> Column:
    return F.coalesce(_L(name), F.lit(""))


# Review dashboard: panel name and the gauge it draws.
REVIEW_PANELS = {
    "latency_s": "hotel_review_avg_processing_time_ms",
    "avg_rating": "hotel_review_avg_review_rating",
    "avg_length": "hotel_review_avg_review_length",
}


def review_dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average scoring latency in seconds, average predicted rating and average length."""
    return review_panels(resampled(spark, tables_dir, list(REVIEW_PANELS.values())))


def review_panels(r: DataFrame) -> DataFrame:
    """The review dashboard from resampled gauge series."""
    frames = []
    for panel, metric in REVIEW_PANELS.items():
        v = F.col("value") / 1000 if panel == "latency_s" else F.col("value")
        frames.append(r.where(F.col("metric") == metric).select(
            F.lit(panel).alias("panel"), "labels", "ts", v.alias("value")))
    return _union(frames)


def broker_disk_panels(spark: SparkSession, tables_dir: str, env: str = "lab") -> DataFrame:
    """Log size by topic, size per replica by topic, and log size by broker instance."""
    r = resampled(spark, tables_dir, ["kafka_log_size", "kafka_cluster_partition_replicascount"],
                  {"env": env})
    sizes = r.where(F.col("metric") == "kafka_log_size")
    copies = r.where(F.col("metric") == "kafka_cluster_partition_replicascount")
    by_topic = S.sum_by(sizes, ["topic"])
    by_inst = S.sum_by(sizes, ["instance"])
    per_copy = S.size_per_replica_by_topic(sizes, copies)
    return _union([
        _panel(by_topic, "size_by_topic", F.col("_g0")),
        per_copy.select(F.lit("size_per_replica_by_topic").alias("panel"),
                        F.col("topic").alias("legend"), "ts", "value"),
        _panel(by_inst, "size_by_instance", F.col("_g0")),
    ])


TOPIC_RATE_PANELS = {
    "messages_in": "kafka_server_broker_topic_metrics_messagesinpersec_rate",
    "bytes_in": "kafka_server_broker_topic_metrics_bytesinpersec_rate",
    "bytes_out": "kafka_server_broker_topic_metrics_bytesoutpersec_rate",
}


def topic_panels(spark: SparkSession, tables_dir: str, topic: str = "statistics",
                 env: str = "lab") -> DataFrame:
    """Total size, segment-count histogram, replication health, segments and traffic of a topic."""
    metrics = ["kafka_log_size", "kafka_log_numlogsegments", "kafka_cluster_partition_underminisr",
               "kafka_cluster_partition_underreplicated", *TOPIC_RATE_PANELS.values()]
    r = resampled(spark, tables_dir, metrics, {"topic": topic})
    both = r.where(_lbl("env") == F.lit(env))

    def m(df, name):
        return df.where(F.col("metric") == name)

    frames = [
        _panel(S.sum_by(m(both, "kafka_log_size"), []), "total_size", F.lit("")),
        _panel(S.count_values(m(r, "kafka_log_numlogsegments")).withColumnRenamed("series", "n")
               .select("ts", "value_label", F.col("n").cast("double").alias("value")),
               "segment_counts", F.col("value_label")),
        _panel(S.sum_by(m(both, "kafka_cluster_partition_underminisr"), []), "under_min_isr",
               F.lit("")),
        _panel(S.sum_by(m(both, "kafka_cluster_partition_underreplicated"), []),
               "under_replicated", F.lit("")),
        _panel(m(both, "kafka_log_numlogsegments"), "segments",
               F.concat(_lbl("instance"), F.lit("/"), _lbl("partition"))),
    ]
    rates = both.where(_lbl("aggregate") == F.lit("OneMinute"))
    for panel, metric in TOPIC_RATE_PANELS.items():
        frames.append(_panel(m(rates, metric), panel, _lbl("instance")))
    return _union(frames)


JVM_OS_PANELS = {
    "system_cpu": "kafka_jvm_os_systemcpuload",
    "process_cpu": "kafka_jvm_os_processcpuload",
    "open_fds": "kafka_jvm_os_openfiledescriptorcount",
    "free_memory": "kafka_jvm_os_freephysicalmemorysize",
    "committed_virtual": "kafka_jvm_os_committedvirtualmemorysize",
}


def broker_jvm_os_panels(spark: SparkSession, tables_dir: str, env: str = "lab") -> DataFrame:
    """Heap, non-heap, GC time, CPU loads, file descriptors and memory of the brokers."""
    metrics = ["kafka_jvm_non_heap_usage", "kafka_jvm_heap_usage", "kafka_jvm_gc_collection_time",
               *JVM_OS_PANELS.values()]
    r = resampled(spark, tables_dir, metrics, {"env": env})
    used = r.where(_lbl("type") == F.lit("used"))
    frames = [
        _panel(used.where(F.col("metric") == "kafka_jvm_non_heap_usage"), "non_heap_used",
               _lbl("instance")),
        _panel(used.where(F.col("metric") == "kafka_jvm_heap_usage"), "heap_used", _lbl("instance")),
        _panel(r.where(F.col("metric") == "kafka_jvm_gc_collection_time"), "gc_time",
               F.concat(_lbl("instance"), F.lit("/"), _lbl("name"))),
    ]
    for panel, metric in JVM_OS_PANELS.items():
        frames.append(_panel(r.where(F.col("metric") == metric), panel, _lbl("instance")))
    return _union(frames)


_DRIVER = "metrics_spark_app_driver_"
# Spark dashboard metrics per scrape job; the driver's listener timers carry type 'timers'.
SPARK_PANELS = {
    "spark-master": ["metrics_master_workers_Number"],
    "spark-worker": ["metrics_worker_coresFree_Number", "metrics_worker_coresUsed_Number",
                     "metrics_worker_memFree_MB_Number", "metrics_worker_memUsed_MB_Number"],
    "spark-driver": [_DRIVER + s for s in (
        "DAGScheduler_job_allJobs_Number", "DAGScheduler_job_activeJobs_Number",
        "DAGScheduler_stage_runningStages_Number", "DAGScheduler_stage_waitingStages_Number",
        "DAGScheduler_stage_failedStages_Number", "DAGScheduler_messageProcessingTime_Max",
        "DAGScheduler_messageProcessingTime_Min", "DAGScheduler_messageProcessingTime_Mean",
        "DAGScheduler_messageProcessingTime_StdDev", "BlockManager_memory_maxMem_MB_Number",
        "BlockManager_memory_maxOnHeapMem_MB_Number", "BlockManager_memory_maxOffHeapMem_MB_Number",
        "BlockManager_disk_diskSpaceUsed_MB_Number")],
}
SPARK_TIMER_PANELS = [
    _DRIVER + "LiveListenerBus_listenerProcessingTime_org_apache_spark_HeartbeatReceiver_" + s
    for s in ("Count", "Max", "Mean", "Min")]


def spark_cluster_panels(spark: SparkSession, tables_dir: str,
                         instance: str | None = None) -> DataFrame:
    """Master, worker and driver series of the Spark cluster dashboard."""
    metrics = [m for ms in SPARK_PANELS.values() for m in ms] + SPARK_TIMER_PANELS
    r = resampled(spark, tables_dir, metrics, {"group": "spark"})
    if instance is not None:
        r = r.where(_lbl("instance") == F.lit(instance))
    cond = None
    for job, ms in SPARK_PANELS.items():
        c = (_lbl("job") == F.lit(job)) & F.col("metric").isin(ms)
        cond = c if cond is None else cond | c
    cond = cond | ((_lbl("job") == F.lit("spark-driver")) & F.col("metric").isin(SPARK_TIMER_PANELS)
                   & (_lbl("type") == F.lit("timers")))
    return r.where(cond).select(F.col("metric").alias("panel"), _lbl("instance").alias("instance"),
                                "ts", "value")


_CONSUMER = "kafka_consumer_fetch_manager_metrics_"


def consumer_lag_panels(spark: SparkSession, tables_dir: str, env: str = "lab",
                        topic: str = "statistics") -> DataFrame:
    """Records lag per client, fetch size and consumption rates of one topic."""
    series_panels = {"fetch_size_avg": _CONSUMER + "fetch_size_avg",
                     "bytes_consumed_rate": _CONSUMER + "bytes_consumed_rate",
                     "records_consumed_rate": _CONSUMER + "records_consumed_rate"}
    metrics = [_CONSUMER + "records_lag", *series_panels.values()]
    r = resampled(spark, tables_dir, metrics, {"env": env, "topic": topic})
    legend = F.concat(_lbl("client_id"), F.lit(" ("), _lbl("instance"), F.lit(")"))
    lag = S.sum_by(r.where(F.col("metric") == _CONSUMER + "records_lag"),
                   ["topic", "client_id", "instance"])
    frames = [_panel(lag, "records_lag",
                     F.concat(F.col("_g1"), F.lit(" ("), F.col("_g2"), F.lit(")")))]
    for panel, metric in series_panels.items():
        frames.append(_panel(r.where(F.col("metric") == metric), panel, legend))
    return _union(frames)


def _review_panels_sql() -> str:
    from reviewpulse.plans.series import RESAMPLED_SQL
    return r"""
WITH r AS (""" + RESAMPLED_SQL + r""")
SELECT CASE metric WHEN 'hotel_review_avg_processing_time_ms' THEN 'latency_s'
                   WHEN 'hotel_review_avg_review_rating' THEN 'avg_rating'
                   ELSE 'avg_length' END AS panel, labels, ts,
       CASE WHEN metric = 'hotel_review_avg_processing_time_ms' THEN value / 1000 ELSE value END AS value
FROM r WHERE metric IN ('hotel_review_avg_processing_time_ms', 'hotel_review_avg_review_rating',
                        'hotel_review_avg_review_length')
"""


# Reference SQL (DuckDB) for the review dashboard, used by the test suite.
REVIEW_PANELS_SQL = _review_panels_sql()


def _panels_sql(body: str) -> str:
    from reviewpulse.plans.series import RESAMPLED_SQL
    return "WITH r AS (" + RESAMPLED_SQL + "),\n" + body


BROKER_DISK_PANELS_SQL = _panels_sql(r"""
e AS (SELECT metric, coalesce(labels['topic'], '') AS topic, coalesce(labels['partition'], '') AS part,
             coalesce(labels['instance'], '') AS instance, ts, value
      FROM r WHERE coalesce(labels['env'], '') = 'lab'),
s AS (SELECT topic, part, ts, sum(value) AS size FROM e WHERE metric = 'kafka_log_size' GROUP BY ALL),
c AS (SELECT topic, part, ts, sum(value) AS copies FROM e
      WHERE metric = 'kafka_cluster_partition_replicascount' GROUP BY ALL)
SELECT 'size_by_topic' AS panel, topic AS legend, ts, sum(value) AS value
FROM e WHERE metric = 'kafka_log_size' GROUP BY topic, ts
UNION ALL
SELECT 'size_per_replica_by_topic', s.topic, s.ts, sum(size / copies) FROM s JOIN c USING (topic, part, ts)
WHERE copies <> 0 AND copies::VARCHAR NOT ILIKE '%nan' GROUP BY s.topic, s.ts
UNION ALL
SELECT 'size_by_instance', instance, ts, sum(value) FROM e WHERE metric = 'kafka_log_size' GROUP BY instance, ts
""")

JVM_OS_PANELS_SQL = _panels_sql(r"""
e AS (SELECT * FROM r WHERE coalesce(labels['env'], '') = 'lab')
SELECT CASE metric WHEN 'kafka_jvm_non_heap_usage' THEN 'non_heap_used'
                   WHEN 'kafka_jvm_heap_usage' THEN 'heap_used' END AS panel,
       coalesce(labels['instance'], '') AS legend, ts, value
FROM e WHERE metric IN ('kafka_jvm_non_heap_usage', 'kafka_jvm_heap_usage')
  AND coalesce(labels['type'], '') = 'used'
UNION ALL
SELECT 'gc_time', coalesce(labels['instance'], '') || '/' || coalesce(labels['name'], ''), ts, value
FROM e WHERE metric = 'kafka_jvm_gc_collection_time'
UNION ALL
SELECT CASE metric WHEN 'kafka_jvm_os_systemcpuload' THEN 'system_cpu'
                   WHEN 'kafka_jvm_os_processcpuload' THEN 'process_cpu'
                   WHEN 'kafka_jvm_os_openfiledescriptorcount' THEN 'open_fds'
                   WHEN 'kafka_jvm_os_freephysicalmemorysize' THEN 'free_memory'
                   ELSE 'committed_virtual' END,
       coalesce(labels['instance'], ''), ts, value
FROM e WHERE metric IN ('kafka_jvm_os_systemcpuload', 'kafka_jvm_os_processcpuload',
                        'kafka_jvm_os_openfiledescriptorcount', 'kafka_jvm_os_freephysicalmemorysize',
                        'kafka_jvm_os_committedvirtualmemorysize')
""")

SPARK_CLUSTER_PANELS_SQL = _panels_sql(r"""
e AS (SELECT * FROM r WHERE coalesce(labels['group'], '') = 'spark')
SELECT metric AS panel, coalesce(labels['instance'], '') AS instance, ts, value FROM e
WHERE (labels['job'] = 'spark-master' AND metric = 'metrics_master_workers_Number')
   OR (labels['job'] = 'spark-worker' AND metric IN ('metrics_worker_coresFree_Number',
       'metrics_worker_coresUsed_Number', 'metrics_worker_memFree_MB_Number', 'metrics_worker_memUsed_MB_Number'))
   OR (labels['job'] = 'spark-driver' AND metric LIKE 'metrics\_spark\_app\_driver\_%' ESCAPE '\' AND (
       regexp_matches(metric, '^metrics_spark_app_driver_(DAGScheduler_job_allJobs_Number|DAGScheduler_job_activeJobs_Number|DAGScheduler_stage_runningStages_Number|DAGScheduler_stage_waitingStages_Number|DAGScheduler_stage_failedStages_Number|DAGScheduler_messageProcessingTime_(Max|Min|Mean|StdDev)|BlockManager_memory_maxMem_MB_Number|BlockManager_memory_maxOnHeapMem_MB_Number|BlockManager_memory_maxOffHeapMem_MB_Number|BlockManager_disk_diskSpaceUsed_MB_Number)$')
       OR (regexp_matches(metric, '^metrics_spark_app_driver_LiveListenerBus_listenerProcessingTime_org_apache_spark_HeartbeatReceiver_(Count|Max|Mean|Min)$')
           AND coalesce(labels['type'], '') = 'timers')))
""")

TOPIC_PANELS_SQL = _panels_sql(r"""
t AS (SELECT * FROM r WHERE coalesce(labels['topic'], '') = 'statistics'),
b AS (SELECT * FROM t WHERE coalesce(labels['env'], '') = 'lab')
SELECT 'total_size' AS panel, '' AS legend, ts, sum(value) AS value
FROM b WHERE metric = 'kafka_log_size' GROUP BY ts
UNION ALL
SELECT 'segment_counts', CASE WHEN value::VARCHAR ILIKE '%nan' THEN 'NaN'
                              ELSE regexp_replace(value::VARCHAR, '\.0$', '') END, ts, count(*)::DOUBLE
FROM t WHERE metric = 'kafka_log_numlogsegments' GROUP BY ts, 2
UNION ALL
SELECT 'under_min_isr', '', ts, sum(value) FROM b WHERE metric = 'kafka_cluster_partition_underminisr' GROUP BY ts
UNION ALL
SELECT 'under_replicated', '', ts, sum(value) FROM b
WHERE metric = 'kafka_cluster_partition_underreplicated' GROUP BY ts
UNION ALL
SELECT 'segments', coalesce(labels['instance'], '') || '/' || coalesce(labels['partition'], ''), ts, value
FROM b WHERE metric = 'kafka_log_numlogsegments'
UNION ALL
SELECT CASE metric WHEN 'kafka_server_broker_topic_metrics_messagesinpersec_rate' THEN 'messages_in'
                   WHEN 'kafka_server_broker_topic_metrics_bytesinpersec_rate' THEN 'bytes_in'
                   ELSE 'bytes_out' END, coalesce(labels['instance'], ''), ts, value
FROM b WHERE coalesce(labels['aggregate'], '') = 'OneMinute'
  AND metric IN ('kafka_server_broker_topic_metrics_messagesinpersec_rate',
                 'kafka_server_broker_topic_metrics_bytesinpersec_rate',
                 'kafka_server_broker_topic_metrics_bytesoutpersec_rate')
""")

CONSUMER_LAG_PANELS_SQL = _panels_sql(r"""
e AS (SELECT * FROM r WHERE coalesce(labels['env'], '') = 'lab'
                        AND coalesce(labels['topic'], '') = 'statistics')
SELECT 'records_lag' AS panel,
       coalesce(labels['client_id'], '') || ' (' || coalesce(labels['instance'], '') || ')' AS legend,
       ts, sum(value) AS value
FROM e WHERE metric = 'kafka_consumer_fetch_manager_metrics_records_lag'
GROUP BY coalesce(labels['topic'], ''), coalesce(labels['client_id'], ''), coalesce(labels['instance'], ''),
         ts, 2
UNION ALL
SELECT replace(metric, 'kafka_consumer_fetch_manager_metrics_', ''),
       coalesce(labels['client_id'], '') || ' (' || coalesce(labels['instance'], '') || ')', ts, value
FROM e WHERE metric IN ('kafka_consumer_fetch_manager_metrics_fetch_size_avg',
                        'kafka_consumer_fetch_manager_metrics_bytes_consumed_rate',
                        'kafka_consumer_fetch_manager_metrics_records_consumed_rate')
""")
