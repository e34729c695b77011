"""Topic messages: decoding, quarantine, encoding, redelivery and offset checks.

Messages carry the topic envelope ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp``.  Payloads are UTF-8 JSON;
invalid UTF-8 sequences are replaced by U+FFFD before parsing, the same text
that the quarantine reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.columns import (is_json, iso_utc, latency_ms, message_key,
                                           parse_instant, payload_text, text_length)
from reviewpulse.functions.ordering import with_neighbours

CORRUPT = "_corrupt_record"
_JSON_OPTS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def _parse(text: Column, fields: str) -> Column:
    return F.from_json(text, f"{fields}, {CORRUPT} string", _JSON_OPTS)


def classify_review_payloads(envelopes: DataFrame) -> DataFrame:
    """Add ``review`` and ``drop_reason`` (null for kept messages) to review envelopes.

    A kept message is one JSON object whose exactly-named ``review`` member is
    not null; a non-string review is kept as its compact JSON text.  The reasons
    for dropping are, first that applies: empty, invalid_json, not_object,
    missing_review.
    """
    text = payload_text("value")
    parsed = _parse(text, "review string")
    d = envelopes.withColumn("_p", parsed)
    reason = (F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
              .when(F.col("_p.review").isNotNull(), F.lit(None).cast("string"))
              .when(F.col(f"_p.{CORRUPT}").isNotNull() & ~is_json(text), "invalid_json")
              .when(F.col(f"_p.{CORRUPT}").isNotNull(), "not_object")
              .otherwise("missing_review"))
    return d.withColumn("drop_reason", reason).withColumn("review", F.col("_p.review")).drop("_p")


def decode_reviews(envelopes: DataFrame) -> DataFrame:
    """Kept review messages: ``partition, offset, review, sensor_time``.

    ``sensor_time`` is the message timestamp.  Empty reviews are kept; every
    message that carries no review is dropped.
    """
    text = payload_text("value")
    parsed = _parse(text, "review string")
    return (envelopes
            .select("partition", "offset", parsed.getField("review").alias("review"),
                    F.col("timestamp").alias("sensor_time"))
            .where(F.col("review").isNotNull()))


def review_quarantine(envelopes: DataFrame) -> DataFrame:
    """Dropped review messages with the reason: ``partition, offset, timestamp, reason, payload``."""
    c = classify_review_payloads(envelopes)
    return (c.where(F.col("drop_reason").isNotNull())
            .select("partition", "offset", "timestamp", F.col("drop_reason").alias("reason"),
                    payload_text("value").alias("payload")))


RATED_FIELDS = "review string, rating double, sensor_time string"


def decode_ratings(envelopes: DataFrame) -> DataFrame:
    """Rated messages with latency and length; every message gives a row.

    ``processing_time`` is the message timestamp; ``time_diff_ms`` is processing
    minus sensor time in whole milliseconds; ``review_length`` counts code points.
    """
    parsed = F.from_json(payload_text("value"), RATED_FIELDS)
    rating = parsed.getField("rating")
    d = envelopes.select(
        "partition", "offset",
        parsed.getField("review").alias("review"),
        F.when(F.abs(rating) < float("inf"), rating).alias("rating"),
        parse_instant(parsed.getField("sensor_time")).alias("sensor_time"),
        F.col("timestamp").alias("processing_time"),
    )
    return d.select("*",
                    latency_ms("sensor_time", "processing_time").alias("time_diff_ms"),
                    text_length("review").alias("review_length"))


def encode_messages(df: DataFrame, cols: Sequence[str] | None = None,
                    keep: Sequence[str] = (), key_cols: Sequence[str] | None = None) -> DataFrame:
    """Pack ``cols`` (default all) into a JSON ``value`` with a random UUID ``key``.

    ``key_cols`` makes the key a stable hash of those columns instead.
    Null columns are left out of the JSON; timestamps are written as ISO-8601
    UTC with milliseconds whatever the session time zone.
    """
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    fields = [iso_utc(c).alias(c) if types[c] == "timestamp" else F.col(c) for c in cols]
    value = F.to_json(F.struct(*fields))
    key = message_key(list(key_cols) if key_cols else None)
    return df.select(*keep, key.alias("key"), value.alias("value"))


def dedupe_copies(envelopes: DataFrame) -> DataFrame:
    """One row per group of byte-equal (key, value) messages, keeping the earliest copy.

    Earliest is the smallest (timestamp, partition, offset).  ``copies`` is the
    group size.  The grouping aggregates map-side first, so a hot payload costs
    one partial row per task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    g = envelopes.groupBy("key", "value").agg(first, F.count(F.lit(1)).alias("copies"))
    return g.select(F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"),
                    F.col("_first.timestamp").alias("timestamp"),
                    F.col("key").cast("string").alias("key"), "copies")


def partition_offsets(envelopes: DataFrame, bucket_offsets: int = 1 << 20) -> DataFrame:
    """Per (topic, partition): counts, offset range and gaps, time range, out-of-order messages.

    A message is out of order when its timestamp is earlier than that of the
    message with the next lower offset.  Copies share an offset, so offsets are
    collapsed first; the previous offset is found per bucket of offsets so that
    one busy partition does not land in a single task.
    """
    per_offset = (envelopes.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("ts"),
                       F.min("timestamp").alias("min_ts_o")))
    per_offset = per_offset.withColumn("ts_us", F.unix_micros("ts"))
    nb = with_neighbours(per_offset, ["topic", "partition"], "offset", bucket_offsets,
                         carry=["ts_us"], nxt=False)
    late = (F.col("prev_ts_us").isNotNull() & (F.col("ts_us") < F.col("prev_ts_us")))
    return nb.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.min("min_ts_o").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("out_of_order"),
    )


# Chat commands that the review bot answers itself instead of forwarding.
BOT_COMMANDS = ("/start", "/help")


def chat_to_review_messages(updates: DataFrame, commands: Sequence[str] = BOT_COMMANDS,
                            unique: bool = False) -> DataFrame:
    """Chat updates to review messages: skip repeats, non-text updates and bot commands.

    A command is text whose first whitespace-separated word, without an
    ``@bot`` suffix, is exactly one of ``commands``.  The review is the text
    with one space appended, and ``value`` is its JSON message.  Updates known
    to be ``unique`` aren't searched for repeats again.
    """
    alts = "|".join(c.replace("/", "\\/") for c in commands)
    is_command = F.col("text").rlike(f"^(?:{alts})(?:@\\S*)?(?:\\s|$)")
    once = updates if unique else updates.dropDuplicates(["update_id"])
    kept = once.where(F.col("text").isNotNull() & ~is_command)
    review = F.concat(F.col("text"), F.lit(" "))
    return kept.select("update_id", "chat_id", "sent_at", review.alias("review"),
                       F.to_json(F.struct(review.alias("review"))).alias("value"))
