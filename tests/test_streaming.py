"""Streams over several batches and a restart give the batch results."""

import os
import shutil

from pyspark.sql import functions as F

from conftest import rows_of
from reviewpulse.plans import readings as PR
from reviewpulse.sources.store import SampleStore
from reviewpulse.streaming import jobs as J


def split_table(spark, tables, name, out, parts, extra_rows=None, order=None):
    """Copy ``name`` into a folder table of ``parts`` files ordered by one column."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    if extra_rows is not None:
        df = df.unionByName(extra_rows(df))
    order = order or ("offset" if "offset" in df.columns else df.columns[0])
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order))
    d = df.withColumn("_part", bucket)
    for p in range(1, parts + 1):
        d.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{out}/staging/{name}/{p:03d}")
    return [f"{out}/staging/{name}/{p:03d}" for p in range(1, parts + 1)]


def publish(spark, part_dirs, target):
    os.makedirs(target, exist_ok=True)
    for d in part_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(d, f), os.path.join(target, os.path.basename(d) + "-" + f))


def copy_config(tables, out, names):
    for n in names:
        shutil.copyfile(f"{tables}/{n}.parquet", f"{out}/{n}.parquet")


def test_jmx_stream_equals_batch(spark, tables, scratch):
    parts = split_table(spark, tables, "jmx_readings", scratch, 3)
    os.makedirs(f"{scratch}/t")
    copy_config(tables, f"{scratch}/t", ["object_filters", "relabel_rules", "scrape_targets"])
    publish(spark, parts, f"{scratch}/t/jmx_readings.parquet")
    s = J.ingest_jmx_readings_stream(spark, f"{scratch}/t", max_files=1)
    assert rows_of(s) == rows_of(PR.ingest_jmx_readings(spark, tables))


def test_sample_store_rerun_adds_no_copy(spark, tables, scratch):
    store = SampleStore(f"{scratch}/store")
    batch = PR.ingest_jmx_readings(spark, tables)
    k1 = store.append(batch)
    k2 = store.append(PR.ingest_jmx_readings(spark, tables))
    assert k1 == k2 and store.read(spark).count() == batch.count()


def test_end_to_end_chain_draws_review_panels(spark, tables):
    from reviewpulse.streaming import monitoring
    panels = {r["panel"] for r in monitoring.end_to_end_review_monitoring(spark, tables).collect()}
    assert panels == {"latency_s", "avg_rating", "avg_length"}
