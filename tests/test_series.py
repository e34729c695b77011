"""Series operators on hand-built samples, and the bucketed ordering helpers."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewpulse.functions.ordering import with_global_rank, with_neighbours, with_running_sum
from reviewpulse.functions.udfs import format_value
from reviewpulse.operators import alerts as A
from reviewpulse.operators import series as S

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"


def samples(spark, rows):
    return spark.createDataFrame(
        [(m, lab, T0 + dt.timedelta(seconds=s), float(v)) for m, lab, s, v in rows], SCHEMA)


def secs(ts_col="ts"):
    return ((F.unix_micros(ts_col) - F.lit(int(T0.timestamp() * 1_000_000))) / 1_000_000).cast("int")


def at(df):
    return {r["s"]: r["value"] for r in df.select(secs().alias("s"), "value").collect()}


def us(seconds):
    return int((T0 + dt.timedelta(seconds=seconds)).timestamp() * 1_000_000)


def test_resample_hand_case(spark):
    s = samples(spark, [("m", {"a": "1"}, 3, 1), ("m", {"a": "1"}, 31, 2)])
    assert at(S.resample(s, end_us=us(45))) == {15: 1.0, 30: 1.0, 45: 2.0}


def test_resample_lookback_bounds_and_ties(spark):
    s = samples(spark, [("m", {"a": "1"}, 0, 1), ("m", {"a": "1"}, 0, 7), ("m", {"a": "1"}, 400, 2)])
    got = at(S.resample(s, end_us=us(420)))
    assert got[0] == 7.0 and got[285] == 7.0 and 300 not in got and got[405] == 2.0
    nan = samples(spark, [("m", {}, 0, 1), ("m", {}, 0, float("nan"))])
    assert str(at(S.resample(nan, end_us=us(0)))[0]) == "nan"


def test_label_order_does_not_split_series(spark):
    rows = [("m", {"a": "1", "b": "2"}, 0, 1), ("m", {"b": "2", "a": "1"}, 15, 2)]
    out = S.resample(samples(spark, rows), end_us=us(15))
    assert out.count() == 2 and out.select(S.series_key()).distinct().count() == 1


def test_size_per_replica_and_count_values(spark):
    sizes = samples(spark, [("kafka_log_size", {"topic": "t", "partition": "0"}, 0, 200),
                            ("kafka_log_size", {"topic": "t", "partition": "1"}, 0, 60)])
    copies = samples(spark, [("r", {"topic": "t", "partition": "0"}, 0, 2),
                             ("r", {"topic": "t", "partition": "1"}, 0, 1)])
    out = S.size_per_replica_by_topic(S.resample(sizes, end_us=us(0)), S.resample(copies, end_us=us(0)))
    assert [(r["topic"], r["value"]) for r in out.collect()] == [("t", 160.0)]
    vals = samples(spark, [("n", {"i": "1"}, 0, 1), ("n", {"i": "2"}, 0, 1), ("n", {"i": "3"}, 0, 3)])
    cv = {r["value_label"]: r["series"] for r in S.count_values(S.resample(vals, end_us=us(0))).collect()}
    assert cv == {"1": 2, "3": 1}


def test_value_labels():
    assert [format_value(v) for v in (1.0, 0.5, 1e22, float("nan"), 0.1 + 0.2, -2.0)] == \
        ["1", "0.5", "10000000000000000000000", "NaN", "0.30000000000000004", "-2"]


def test_rate_with_reset(spark):
    s = samples(spark, [("c", {}, 0, 10), ("c", {}, 15, 40), ("c", {}, 30, 5), ("c", {}, 45, 35)])
    got = at(S.rate(s, end_us=us(45)))
    assert round(got[45], 6) == round(65 / 45, 6) and 0 not in got


def test_sum_by_groups_missing_labels(spark):
    s = samples(spark, [("m", {"topic": "a"}, 0, 1), ("m", {"topic": "a", "x": "1"}, 0, 2),
                        ("m", {}, 0, 5)])
    out = {tuple(sorted(r["group"].items())): (r["series"], r["value"])
           for r in S.sum_by(S.resample(s, end_us=us(0)), ["topic"]).collect()}
    assert out == {(("topic", "a"),): (2, 3.0), (): (1, 5.0)}


def test_alert_pending_then_firing(spark):
    rows = [("up", {"instance": "h", "job": "j"}, t, 0) for t in range(0, 136, 15)]
    rows.append(("up", {"instance": "h", "job": "j"}, 150, 1))
    rule = A.AlertRule("service_down", "up", "==", 0.0, 120, "page",
                       "Target {{ $labels.instance }} down", "{{ $labels.job }} / {{ $labels.x }}")
    out = A.evaluate(samples(spark, rows), [rule], end_us=us(150)).withColumn("s", secs()).collect()
    states = {r["s"]: r["state"] for r in out}
    assert states == {**{t: "pending" for t in range(0, 106, 15)}, 120: "firing", 135: "firing"}
    assert out[0]["summary"] == "Target h down" and out[0]["description"] == "j / "
    ev = {(r["s"], r["state"]) for r in A.transitions(samples(spark, rows), [rule], end_us=us(150))
          .withColumn("s", secs()).collect()}
    assert ev == {(0, "pending"), (120, "firing"), (150, "resolved")}


def test_neighbours_and_running_sum_match_plain_windows(spark):
    df = spark.range(0, 500).select(F.pmod(F.col("id"), F.lit(3)).alias("k"),
                                    (F.col("id") * 7 % 1000).alias("t"),
                                    F.col("id").cast("double").alias("v"))
    ours = with_neighbours(df, ["k"], "t", 50, carry=["v"])
    ours = with_running_sum(ours, ["k"], "t", "v", 37, "cum")
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", "v", F.lag("t").over(w).alias("prev_t"),
                      F.lead("t").over(w).alias("next_t"), F.lag("v").over(w).alias("prev_v"),
                      F.lead("v").over(w).alias("next_v"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    cols = ["k", "t", "v", "prev_t", "next_t", "prev_v", "next_v", "cum"]
    a = ours.select(*cols).collect()
    assert sorted(a) == sorted(plain.select(*cols).collect())


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    r = with_global_rank(df, ["x"], "n", partitions=7).collect()
    assert sorted((row["x"], row["n"]) for row in r) == [(i, i + 1) for i in range(1000)]


def test_scale_and_generic_ratio(spark):
    left = samples(spark, [("a", {"k": "1"}, 0, 10), ("a", {"k": "2"}, 0, 4), ("a", {"k": "3"}, 0, 1)])
    right = samples(spark, [("b", {"k": "1"}, 0, 5), ("b", {"k": "2"}, 0, 0)])
    out = {r["k"]: r["value"] for r in S.ratio(left, right, ["k"]).collect()}
    assert out == {"1": 2.0}
    assert sorted(r["value"] for r in S.scale(left, 1000).collect()) == [0.001, 0.004, 0.01]


def test_stable_message_keys(spark):
    from reviewpulse.operators.messages import encode_messages
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, txt string")
    a = {r["value"]: r["key"] for r in encode_messages(df, key_cols=["id"]).collect()}
    b = {r["value"]: r["key"] for r in encode_messages(df, key_cols=["id"]).collect()}
    assert a == b and len(set(a.values())) == 2
    rnd = [r["key"] for r in encode_messages(df).collect()]
    assert len(set(rnd)) == 2 and all(len(k) == 36 for k in rnd)
