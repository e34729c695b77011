"""Alerts and recorded rates as streams give the batch results, however the samples are dealt to batches."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from reviewpulse.operators import alerts as A
from reviewpulse.plans import alerts as PA
from reviewpulse.plans import series as PS
from reviewpulse.streaming import alerts as SA
from reviewpulse.streaming import rollups as SR

SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def busy_hours(spark, tables, tmp_path_factory):
    """A table folder with the first hours of the monitoring samples."""
    root = str(tmp_path_factory.mktemp("busy"))
    s = PS.samples(spark, tables)
    first = s.agg(F.min("ts")).first()[0]
    s.where(F.col("ts") < F.lit(first) + F.expr("interval 5 hours")).coalesce(1).write.parquet(f"{root}/metric_samples.parquet")
    shutil.copyfile(f"{tables}/alert_rules.parquet", f"{root}/alert_rules.parquet")
    return root


def deal(spark, source, out, part):
    """Copy the samples of ``source`` into a table folder with one file for each value of ``part``, in order."""
    target = f"{out}/metric_samples.parquet"
    os.makedirs(target)
    shutil.copyfile(f"{source}/alert_rules.parquet", f"{out}/alert_rules.parquet")
    s = PS.samples(spark, source).withColumn("_part", F.expr(part)).persist()
    for i, (p,) in enumerate(sorted(s.select("_part").distinct().collect())):
        s.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out}/staging/{i}")
        name = next(n for n in os.listdir(f"{out}/staging/{i}") if n.endswith(".parquet"))
        os.utime(f"{out}/staging/{i}/{name}", (i + 1, i + 1))
        os.rename(f"{out}/staging/{i}/{name}", f"{target}/{i:03d}.parquet")
    s.unpersist()
    return out


DEALS = {
    "by time": "hour(ts) div 2",
    "newest first": "-hour(ts) div 2",
    "all hours in each": "pmod(hash(cast(ts as long)), 3)",
}


@pytest.mark.parametrize("way", DEALS)
def test_alert_stream_equals_batch(spark, busy_hours, scratch, way):
    folder = deal(spark, busy_hours, f"{scratch}/t", DEALS[way])
    s = SA.evaluate_alerts_stream(spark, folder, max_files=1)
    expected = rows_of(PA.evaluate_alerts(spark, busy_hours).select(*s.columns))
    assert expected and rows_of(s) == expected


def test_rate_stream_equals_batch(spark, busy_hours, scratch):
    folder = deal(spark, busy_hours, f"{scratch}/t", DEALS["all hours in each"])
    s = SR.cpu_mode_rate_rollup_stream(spark, folder, max_files=1)
    expected = rows_of(PS.cpu_mode_rate_rollup(spark, busy_hours).select(*s.columns))
    assert expected and rows_of(s) == expected


def samples_of(rows):
    return [(m, {"instance": i, "job": "j"}, T0 + dt.timedelta(seconds=s), v) for m, i, s, v in rows]


def test_late_sample_splits_a_run_after_a_restart(spark, tables, scratch):
    """An outage of series a counts as one run until a late sample shows that it was up in between."""
    target = f"{scratch}/t/metric_samples.parquet"
    down = samples_of([("up", "a", s, 0.0) for s in range(0, 301, 15) if s != 150])
    down += samples_of([("up", "b", s, 1.0) for s in range(0, 601, 15)])
    os.makedirs(f"{scratch}/t")
    shutil.copyfile(f"{tables}/alert_rules.parquet", f"{scratch}/t/alert_rules.parquet")
    keep = dict(out_dir=f"{scratch}/out", checkpoint=f"{scratch}/checkpoint")
    rules = PA.rules(spark, f"{scratch}/t")
    found = []
    for batch in (down, samples_of([("up", "a", 150, 1.0)]), down[:4]):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(target)
        s = SA.evaluate_alerts_stream(spark, f"{scratch}/t", **keep)
        assert rows_of(s) == rows_of(A.evaluate(spark.read.parquet(target), rules).select(*s.columns))
        found.append({r["active_since"].minute * 60 + r["active_since"].second for r in s.collect()})
    # The last sample of a still counts for five minutes.
    assert found == [{0}, {0, 165}, {0, 165}]


def test_streams_over_no_samples(spark, tables, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/t/metric_samples.parquet")
    shutil.copyfile(f"{tables}/alert_rules.parquet", f"{scratch}/t/alert_rules.parquet")
    assert SA.evaluate_alerts_stream(spark, f"{scratch}/t").count() == 0
    assert SR.cpu_mode_rate_rollup_stream(spark, f"{scratch}/t").count() == 0
