"""Decoding, quarantine and encoding of topic messages, on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reviewpulse.operators import messages as M
from reviewpulse.operators import windows as W
from reviewpulse.sources.topics import ENVELOPE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8") if isinstance(p, str) else p,
             "hotel-reviews", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_review_decoding_keeps_and_drops(spark):
    # Payloads made up for the test, broken ones included on purpose.
    kept = ['{"review":"ok"}', '{"review":""}', '{"review":5}', '{"review":"a","review":"b"}',
            "{'review':'single'}", '{"review":"ok"} junk', '{"review":{"x":1}}']
    dropped = ['{"Review":"ok"}', '{"review":null}', '[{"review":"ok"}]', "oops", None, "",
               '{"review":"raw\nnewline"}', "5", "null", b"\xff\xfe\x00bad"]
    env = envelopes(spark, kept + dropped)
    got = {r["offset"]: r["review"] for r in M.decode_reviews(env).collect()}
    assert got == {0: "ok", 1: "", 2: "5", 3: "b", 4: "single", 5: "ok", 6: '{"x":1}'}


def test_quarantine_reasons_and_partition_law(spark):
    # Payloads made up for the test, broken ones included on purpose.
    payloads = ['{"review":"ok"}', None, "", "oops", '{"review":"cut', "[1]", "null", '"s"',
                '{"rating":4}', '{"review":null}', '{"rating":4} junk']
    env = envelopes(spark, payloads)
    q = {r["offset"]: r["reason"] for r in M.review_quarantine(env).collect()}
    assert q == {1: "empty", 2: "empty", 3: "invalid_json", 4: "invalid_json", 5: "not_object",
                 6: "not_object", 7: "not_object", 8: "missing_review", 9: "missing_review",
                 10: "missing_review"}
    kept = {r["offset"] for r in M.decode_reviews(env).collect()}
    assert kept.isdisjoint(q) and kept | set(q) == set(range(len(payloads)))


def test_rating_decoding_types_and_latency(spark):
    # Rated messages made up for the test.
    payloads = [
        '{"review":"ab ","rating":4.0,"sensor_time":"2023-12-31T23:59:59.900Z"}',
        '{"review":"x","rating":"4.0","sensor_time":"2024-01-01T00:00:01+00:00"}',
        '{"rating":1.0}',
        '{"review":"cut',
    ]
    env = envelopes(spark, payloads)
    got = {r["offset"]: r for r in M.decode_ratings(env).collect()}
    assert got[0]["review_length"] == 3 and got[0]["time_diff_ms"] == 100
    assert got[1]["rating"] is None and got[1]["time_diff_ms"] == 0
    # Sensor time after processing time: latency is negative and truncated toward zero.
    assert got[1]["sensor_time"] > got[1]["processing_time"] - dt.timedelta(seconds=1)
    assert got[2]["review"] is None and got[2]["review_length"] is None
    assert got[3]["rating"] is None and got[3]["time_diff_ms"] is None
    neg = envelopes(spark, ['{"review":"a","rating":1.0,"sensor_time":"2024-01-01T00:00:00.0015Z"}'])
    r = M.decode_ratings(neg.withColumn("timestamp", F.lit(T0))).first()
    assert r["time_diff_ms"] == -1


def _rated(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("ab", 5.0, day + dt.timedelta(seconds=9.9), day + dt.timedelta(seconds=10)),
            ("abcd", 3.0, day + dt.timedelta(seconds=19.7), day + dt.timedelta(seconds=20)),
            ("abcdef", 1.0, day + dt.timedelta(seconds=29.5), day + dt.timedelta(seconds=30))]
    df = spark.createDataFrame(rows, "review string, rating double, sensor_time timestamp, "
                                     "processing_time timestamp")
    from reviewpulse.functions.columns import latency_ms, text_length
    return df.select("*", latency_ms("sensor_time", "processing_time").alias("time_diff_ms"),
                     text_length("review").alias("review_length"))


def test_window_statistics_hand_case(spark):
    out = {r["window_start"].replace(tzinfo=None): r for r in W.window_stats(_rated(spark)).collect()}
    assert len(out) == 11
    first = out[dt.datetime(2023, 12, 31, 23, 55, 30)]
    assert first["count"] == 2 and first["min_review_length"] == 2
    assert round(first["stddev_time_diff_ms"], 6) == 141.421356
    mid = out[dt.datetime(2023, 12, 31, 23, 58, 0)]
    assert (mid["count"], mid["avg_rating"], mid["stddev_rating"]) == (3, 3.0, 2.0)
    assert (mid["min_time_diff_ms"], mid["max_time_diff_ms"]) == (100, 500)
    last = out[dt.datetime(2024, 1, 1, 0, 0, 30)]
    assert last["count"] == 1 and last["stddev_review_length"] is None


def test_chat_commands(spark):
    # Chat texts made up for the test.
    texts = ["/start", "/help", "/start@bot", "/help me", "/Start", " /start", "/HELP", "/helpme",
             "/stop", "/", None, 'say "hi"\\ \n ok']
    rows = [(i, 1, 1, T0, t) for i, t in enumerate(texts)] + [(1, 1, 1, T0, "/help")]
    df = spark.createDataFrame(rows, "update_id long, chat_id long, sender_id long, sent_at timestamp, text string")
    out = {r["update_id"]: r for r in M.chat_to_review_messages(df).collect()}
    assert sorted(out) == [4, 5, 6, 7, 8, 9, 11]
    assert json.loads(out[11]["value"]) == {"review": texts[11] + " "}


def test_partition_offsets_out_of_order(spark):
    ts = [T0 + dt.timedelta(seconds=s) for s in (0, 5, 3, 3, 9)]
    rows = [(None, b"{}", "t", 0, o, t, 0) for o, t in zip([0, 1, 2, 2, 5], ts)]
    env = spark.createDataFrame(rows, ENVELOPE)
    r = M.partition_offsets(env, bucket_offsets=2).first()
    assert (r["messages"], r["min_offset"], r["max_offset"], r["missing_offsets"]) == (5, 0, 5, 2)
    assert r["out_of_order"] == 2


def _py_decode(value):
    """Plain-Python reading of one payload: (review or None, drop reason or None)."""
    if value is None or len(value) == 0:
        return None, "empty"
    text = bytes(value).decode("utf-8", errors="replace")
    dec = json.JSONDecoder(strict=True)
    try:
        obj, _ = dec.raw_decode(text.lstrip())
    except ValueError:
        try:
            # The JSON reader also accepts single-quoted strings.
            obj, _ = dec.raw_decode(text.lstrip().replace("'", '"')) if '"' not in text else (None, 0)
            if obj is None:
                raise ValueError
        except ValueError:
            return None, "invalid_json"
    if not isinstance(obj, dict):
        return None, "not_object"
    if obj.get("review") is None:
        return None, "missing_review"
    r = obj["review"]
    return (r if isinstance(r, str) else json.dumps(r, separators=(",", ":"))), None


def test_invalid_utf8_inside_a_review_is_replaced(spark):
    # A payload made up for the test with one invalid UTF-8 byte inside the text.
    env = envelopes(spark, [b'{"review":"caf\xe9 ok"}'])
    assert [r["review"] for r in M.decode_reviews(env).collect()] == ["caf� ok"]
    assert M.review_quarantine(env).count() == 0


def test_stable_uuid_shape(spark):
    import re as _re
    from reviewpulse.functions.columns import stable_uuid
    df = spark.createDataFrame([(0, 1), (0, 2), (1, 1)], "p int, o long")
    a = [r["k"] for r in df.select(stable_uuid("p", "o").alias("k")).orderBy("p", "o").collect()]
    b = [r["k"] for r in df.select(stable_uuid("p", "o").alias("k")).orderBy("p", "o").collect()]
    assert a == b and len(set(a)) == 3
    assert all(_re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}", k) for k in a)


def test_published_timestamps_are_utc_in_any_session_zone(spark):
    day = dt.datetime(2024, 1, 1, 0, 0, 30, 123000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(day, 1)], "window_start timestamp, count long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        v = json.loads(M.encode_messages(df).first()["value"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert v == {"window_start": "2024-01-01T00:00:30.123Z", "count": 1}


def test_non_json_numbers_and_texts_are_not_accepted(spark):
    from reviewpulse.functions import columns as FC
    texts = ["1", '{"a": 1}', "null", "1] x", "NaN", "[1", "4d", "1e3f", "-2.5e1", "Infinity", "7 8"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", FC.is_json("t").alias("json"), FC.to_number(F.col("t")).alias("number")).collect()
    assert {r["t"] for r in rows if r["json"]} == {"1", '{"a": 1}', "null", "-2.5e1"}
    assert {r["t"]: r["number"] for r in rows if r["number"] is not None} == {"1": 1.0, "-2.5e1": -25.0}


def test_sensor_times_may_have_any_fraction(spark):
    from reviewpulse.functions import columns as FC
    texts = [f"2024-03-04T05:06:07.{'123456789'[:n]}Z" for n in range(1, 10)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(FC.parse_instant("t").alias("ts")).collect()
    assert [r["ts"].microsecond for r in rows] == [int("123456789"[:n][:6].ljust(6, "0")) for n in range(1, 10)]
