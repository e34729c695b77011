"""Jobs that are stopped, repeated or run over grown input lose nothing and store nothing twice."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reviewpulse.operators import alerts as A
from reviewpulse.operators import readings as RD
from reviewpulse.operators import series as S
from reviewpulse.sources.store import SampleStore
from reviewpulse.sources.topics import FolderTopic
from reviewpulse.streaming import jobs as J


def values(df):
    return sorted(r["v"] for r in df.select(F.col("value").cast("string").alias("v")).collect())


def messages(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def counter(spark, points, metric="requests_total"):
    return spark.createDataFrame([(metric, {"job": "web"}, s, v) for s, v in points],
                                 "metric string, labels map<string,string>, s long, value double").select(
        "metric", "labels", F.timestamp_seconds("s").alias("ts"), "value")


def test_two_producers_share_a_topic(spark, scratch):
    topic = FolderTopic(f"{scratch}/topic", "t")
    topic.append(messages(spark, "a", "b"), batch=0, producer="feed")
    topic.append(messages(spark, "c"), batch=0, producer="chat")
    topic.append(messages(spark, "c"), batch=0, producer="chat")
    topic.append(messages(spark).limit(0), batch=1, producer="chat")
    topic.append(messages(spark, "d"), batch=40_000, producer="chat")
    topic.append(messages(spark, "e"))
    got = topic.read(spark)
    assert values(got) == ["a", "b", "c", "d", "e"]
    assert got.select("offset").distinct().count() == 5
    newest = got.orderBy(F.desc("offset")).first()
    assert bytes(newest["value"]) == b"e"


def chats(spark, path, ids):
    (spark.range(ids.start, ids.stop).select(
        F.col("id").alias("update_id"), F.lit(1).cast("long").alias("chat_id"), F.lit(1).cast("long").alias("sender_id"),
        F.timestamp_seconds("id").alias("sent_at"), F.concat(F.lit("Nice stay "), "id").alias("text"))
     .coalesce(1).write.mode("append").parquet(path))


def test_repeated_batch_and_new_checkpoint(spark, scratch):
    tables, out = f"{scratch}/t", f"{scratch}/out"
    topic = FolderTopic(f"{scratch}/topic", "hotel-reviews")
    topic.append(messages(spark, "from the feed"))
    chats(spark, f"{tables}/chat_updates.parquet", range(0, 5))
    assert J.chat_review_stream(spark, tables, out, f"{scratch}/c1", topic).count() == 5
    # As if the stream had stopped between the output of its batch and the commit.
    commits = f"{scratch}/c1/commits"
    os.makedirs(f"{scratch}/aside")
    for name in os.listdir(commits):
        shutil.move(f"{commits}/{name}", f"{scratch}/aside/{name}")
    chats(spark, f"{tables}/chat_updates.parquet", range(3, 9))
    assert J.chat_review_stream(spark, tables, out, f"{scratch}/c1", topic).count() == 9
    assert topic.read(spark).count() == 10
    with pytest.raises(Exception, match="another checkpoint"):
        J.chat_review_stream(spark, tables, out, f"{scratch}/c2", topic)


def test_store_takes_grown_input(spark, scratch):
    store = SampleStore(f"{scratch}/store")
    old = [(i, float(i)) for i in range(20)] + [(20, float("nan")), (20, None)]
    store.append(counter(spark, old))
    store.append(counter(spark, old + [(i, 1.0) for i in range(15, 30)]))
    assert store.read(spark).count() == 22 + 15
    store.append(counter(spark, []))
    assert store.read(spark).count() == 22 + 15


def brute_force_rate(points, t, width):
    inside = [(s, v) for s, v in sorted(points) if t - width < s <= t]
    if len(inside) < 2:
        return None
    up = sum(b if b < a else b - a for (_, a), (_, b) in zip(inside, inside[1:]))
    return up / (inside[-1][0] - inside[0][0])


@pytest.mark.parametrize("width", [300, 50])
def test_rate_sums_inside_the_window_only(spark, width):
    points = [(1000 + 7 * i, float(i % 40 + i // 3)) for i in range(150)]
    points[5] = (points[5][0], 1e300)
    points[9] = (points[9][0], float("inf"))
    got = {int(r["s"]): r["value"] for r in S.rate(counter(spark, points), width).select(
        F.unix_seconds("ts").alias("s"), "value").collect()}
    want = {t: r for t in range(990, 2041, 15) if (r := brute_force_rate(points, t, width)) is not None}
    assert got.keys() == want.keys()
    assert all(got[t] == pytest.approx(want[t], nan_ok=True) for t in want)


def test_no_rules_give_no_rows(spark):
    samples = counter(spark, [(0, 1.0), (15, 2.0)])
    assert A.evaluate(samples, []).count() == A.transitions(samples, []).count() == 0
    readings = spark.createDataFrame([("b", "x<y=1><>z", 1.0)], "broker string, reading string, value double")
    none = RD.relabel(readings, [])
    assert none.count() == 0 and set(none.columns) == {"broker", "value", "metric", "labels"}
