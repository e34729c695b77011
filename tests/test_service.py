"""Service checks against reference SQL and hand-worked rows."""

import datetime as dt

import pytest

from conftest import duck_rows, rows_of
from reviewpulse.operators import service as S
from reviewpulse.plans import service as PS
from reviewpulse.sources.store import SampleStore, SummaryHistory

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("query,sql", [
    (PS.export_consumer_lag, PS.CONSUMER_LAG_SQL), (PS.target_availability, PS.AVAILABILITY_SQL),
    (PS.downsample_metric_samples, PS.DOWNSAMPLED_SQL)], ids=["lag", "availability", "downsampled"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_service_query_matches_reference_sql(spark, data_root, query, sql, scale):
    df = query(spark, f"{data_root}/{scale}")
    assert rows_of(df) == duck_rows(sql, f"{data_root}/{scale}", df.columns)


def test_ratings_are_matched_by_text_and_time(spark):
    reviews = spark.createDataFrame([("a", at(0)), ("b", at(0)), ("b", at(0.0004)), ("c", at(0)), ("", at(1))],
                                    "review string, sensor_time timestamp")
    ratings = spark.createDataFrame(
        [("a", at(0), at(2.5)), ("b", at(0), at(1)), ("c", at(0), at(9)), ("c", at(0), at(3)), ("", at(1), at(0)),
         ("d", at(0), at(1)), (None, at(0), at(1)), ("a", None, at(1))],
        "review string, sensor_time timestamp, processing_time timestamp")
    found = {r["review"]: (r["received"], r["rated"], r["latency_ms"], r["status"])
             for r in S.match_ratings(reviews, ratings).collect()}
    assert found == {"a": (1, 1, 2500, "ok"), "b": (2, 1, 1000, "lost"), "c": (1, 2, 3000, "repeated"),
                     "": (1, 1, -1000, "ok"), "d": (0, 1, 1000, "unknown")}


def test_audit_counts_every_message(spark, tables):
    found = PS.audit_review_scoring(spark, tables)
    kept = PS.M.decode_reviews(PS.read_table(spark, tables, "review_messages")).count()
    assert found.agg({"received": "sum"}).first()[0] == kept
    assert found.count() == found.select("review", "sensor_time").distinct().count()


def test_one_outage_of_ten_seconds(spark):
    rows = [("up", {"job": "j", "instance": "i"}, at(s), v) for s, v in ((0, 1.0), (5, 0.0), (10, 0.0), (15, 1.0))]
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    r = S.availability(samples).first()
    assert (r["availability"], r["outages"], r["downtime_s"]) == (0.5, 1, 10.0)


def test_stored_lag_is_not_doubled(spark, tables, scratch):
    stored = []
    for _ in range(2):
        PS.store_consumer_lag(spark, tables, f"{scratch}/store")
        stored.append(SampleStore(f"{scratch}/store").read(spark).count())
    assert stored[0] == stored[1] > 0


def test_stored_summaries_are_not_doubled(spark, tables, scratch):
    samples = spark.read.parquet(f"{tables}/metric_samples.parquet")
    middle = samples.selectExpr("timestamp_micros(cast(avg(unix_micros(ts)) as long)) as t").first()["t"]
    samples.where(samples["ts"] < middle).write.parquet(f"{scratch}/tables/metric_samples.parquet")
    for folder in (f"{scratch}/tables", tables, tables):
        PS.store_summaries(spark, folder, f"{scratch}/history")
        assert rows_of(SummaryHistory(f"{scratch}/history").read(spark)) == rows_of(PS.downsample_metric_samples(spark, folder))


def test_each_status_of_reconciled_rows(spark):
    from reviewpulse.operators.service import reconcile
    schema = "k int, n long, mean double, top int"
    nan, inf = float("nan"), float("inf")
    old = spark.createDataFrame([(1, 5, 2.0, 3), (2, 5, 2.0, 3), (3, 5, 2.0, None), (4, 5, 1e9, 3), (5, 1, None, 1), (7, 1, nan, 1), (8, 1, inf, 1)], schema)
    new = spark.createDataFrame([(1, 5, 2.0 + 1e-7, 3), (2, 6, 2.1, 3), (3, 5, 2.0, 3), (4, 5, 1e9 + 100, 3), (6, 1, None, 1), (7, 1, nan, 1), (8, 1, 5.0, 1)], schema)
    got = {r["k"]: (r["differing"], r["status"]) for r in reconcile(old, new, "k", ["n", "mean", "top"]).collect()}
    assert got == {1: ("", "equal"), 2: ("n,mean", "differs"), 3: ("top", "differs"), 4: ("", "equal"),
                   5: ("", "unfounded"), 6: ("", "unpublished"), 7: ("", "equal"), 8: ("mean", "differs")}
