"""Streaming jobs over topic-shaped tables.

Every job reads its input table as a file stream, or the stream given as
``source``, such as that of a topic's ``read_stream``.  It keeps offsets and
state in a checkpoint and writes through an idempotent sink.  Each function
runs the stream over the input available now and returns the final result, so a
stopped job restarted with the same ``checkpoint`` continues where it left off.
With another ``trigger``, for example ``{"processingTime": "30 seconds"}``, it
runs until the stream is stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewpulse.functions.columns import iso_utc, stable_uuid
from reviewpulse.functions.ordering import with_global_rank
from reviewpulse.operators import gauges as G
from reviewpulse.operators import messages as M
from reviewpulse.operators import model as MD
from reviewpulse.operators import readings as RD
from reviewpulse.operators import windows as W
from reviewpulse.operators.series import add_static_labels
from reviewpulse.plans import readings as PR
from reviewpulse.plans import reviews as PRV
from reviewpulse.plans.statistics import REVIEW_JOB
from reviewpulse.sources.topics import FolderTopic
from reviewpulse.storage import work_path
from reviewpulse.streaming.sinks import (CAUGHT_UP, all_batches, batch_folder, folder_per_batch,
                                         latest_batch, run_until_caught_up, stream_id, write_batch)
from reviewpulse.tables import read_table, stream_table


def _paths(spark: SparkSession, job: str, out_dir: str | None, checkpoint: str | None):
    base = work_path(spark, "streams", job, fresh=True)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _start(df: DataFrame, name: str, checkpoint: str, fn, mode: str = "append",
           trigger: dict | None = None):
    return (df.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(fn).trigger(**(trigger or CAUGHT_UP)).start())


def review_window_statistics_stream(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None, checkpoint: str | None = None,
                                    max_files: int | None = None, source: DataFrame | None = None,
                                    trigger: dict | None = None,
                                    topic: FolderTopic | None = None) -> DataFrame:
    """Sliding-window statistics kept in state; every window is re-emitted after each batch.

    No watermark: a message of any lateness updates its windows and no window
    is dropped.  Each batch writes the whole result to its own folder (and, if
    ``topic`` is given, as keyed JSON messages to the statistics topic).
    """
    out, ckpt = _paths(spark, "window_statistics", out_dir, checkpoint)
    src = stream_table(spark, tables_dir, "rating_messages", max_files) if source is None else source
    return window_statistics_from(spark, src, out, ckpt, topic, trigger)


def window_statistics_from(spark: SparkSession, envelopes: DataFrame, out: str, ckpt: str,
                           topic: FolderTopic | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the complete-mode window statistics over a stream of rated envelopes."""
    stats = W.window_stats(M.decode_ratings(envelopes))
    write = folder_per_batch(out)

    def emit(df: DataFrame, batch_id: int) -> None:
        write(df, batch_id)
        if topic is not None:
            msgs = M.encode_messages(spark.read.parquet(batch_folder(out, batch_id)),
                                     W.STATISTICS_COLUMNS)
            topic.append(msgs, batch=batch_id, producer=stream_id(spark))

    run_until_caught_up(_start(stats, "window_statistics", ckpt, emit, "complete", trigger=trigger))
    return latest_batch(spark, out, STATISTICS_SCHEMA)


def window_statistics_watermarked(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None, checkpoint: str | None = None,
                                  watermark: str = "10 minutes",
                                  max_files: int | None = None, source: DataFrame | None = None,
                                  trigger: dict | None = None) -> DataFrame:
    """Window statistics with bounded state: windows close once the watermark passes them.

    Rows later than the watermark are dropped; each closed window is appended
    once.  Windows still open when the input runs out are not emitted.
    """
    out, ckpt = _paths(spark, "window_statistics_watermarked", out_dir, checkpoint)
    src = stream_table(spark, tables_dir, "rating_messages", max_files) if source is None else source
    stats = W.window_stats(M.decode_ratings(src), watermark=watermark)
    q = (stats.writeStream.queryName("window_statistics_watermarked").outputMode("append")
         .format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .trigger(**(trigger or CAUGHT_UP)).start())
    run_until_caught_up(q)
    return spark.read.schema(stats.schema).parquet(out)


STATISTICS_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
     T.StructField("count", T.LongType())]
    + [T.StructField(f"{s}_{m}", t) for m, ts in (
        ("review_length", (T.IntegerType(), T.IntegerType(), T.DoubleType(), T.DoubleType())),
        ("rating", (T.DoubleType(),) * 4),
        ("time_diff_ms", (T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType())))
       for s, t in zip(("min", "max", "avg", "stddev"), ts)])

RATED_SCHEMA = ("partition int, offset bigint, review string, sensor_time timestamp, "
                "rating double, key string, value string")


def rate_reviews(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Rated messages: the model's rating, a UUID key and the JSON payload.

    The key is derived from the input message's partition and offset, so it is
    unique per message and unchanged when a batch or a lost task is recomputed.
    """
    scored = MD.score(model, decoded, keep=["partition", "offset", "review", "sensor_time"])
    rated = scored.withColumnRenamed("prediction", "rating")
    payload = F.to_json(F.struct("review", "rating", iso_utc("sensor_time").alias("sensor_time")))
    return rated.select("partition", "offset", "review", "sensor_time", "rating",
                        stable_uuid("partition", "offset").alias("key"), payload.alias("value"))


def score_review_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, model: PipelineModel | None = None,
                        rated_topic: FolderTopic | None = None,
                        max_files: int | None = None, source: DataFrame | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Rate incoming review messages with the saved model and publish them.

    The model is loaded once at start.  Each batch is persisted and written to
    folders named by batch id; keys are derived from the input messages, so the
    rows and the topic messages agree even if a task is recomputed.  Without ``rated_topic`` the messages go to a folder
    topic beside the output.
    """
    out, ckpt = _paths(spark, "score_reviews", out_dir, checkpoint)
    if rated_topic is None:
        rated_topic = FolderTopic(f"{out}_topic", "hotel-reviews-ratings")
    if model is None:
        model, _ = PRV.saved_model(spark, tables_dir)
    src = stream_table(spark, tables_dir, "review_messages", max_files) if source is None else source
    rated = rate_reviews(M.decode_reviews(src), model)

    def emit(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_batch(df, out, batch_id)
            if rated_topic is not None:
                rated_topic.append(df.select("key", "value"), batch=batch_id, producer=stream_id(spark))
        finally:
            df.unpersist()

    run_until_caught_up(_start(rated, "score_reviews", ckpt, emit, trigger=trigger))
    return all_batches(spark, out, spark.createDataFrame([], RATED_SCHEMA).schema)


def rerate_stored_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, model: PipelineModel | None = None,
                          max_files: int | None = None, source: DataFrame | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Rate the stored history of rated messages again; old and new rating of each message with a review.

    The history is read as a stream, so a run that was stopped goes on where
    its ``checkpoint`` ends, and messages stored since are rated too.
    ``out_dir`` gets each message with its new rating and its old position,
    sensor and processing time, so statistics can be rebuilt from it.  The
    stored messages stay as they are.  Another model needs another folder and
    checkpoint.
    """
    out, ckpt = _paths(spark, "rerate_reviews", out_dir, checkpoint)
    if model is None:
        model, _ = PRV.saved_model(spark, tables_dir)
    src = stream_table(spark, tables_dir, "rating_messages", max_files) if source is None else source
    stored = M.decode_ratings(src).withColumnRenamed("rating", "old_rating")
    rated = MD.score(model, stored, keep=["partition", "offset", "review", "sensor_time", "processing_time", "old_rating"])
    payload = F.struct("review", F.col("prediction").alias("rating"), iso_utc("sensor_time").alias("sensor_time"))
    messages = rated.select(
        "partition", "offset", F.col("processing_time").alias("timestamp"), F.to_json(payload).cast("binary").alias("value"),
        stable_uuid("partition", "offset").alias("key"), "old_rating", F.col("prediction").alias("new_rating"))
    query = (messages.writeStream.queryName("rerate_reviews").format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(**(trigger or CAUGHT_UP)).start())
    run_until_caught_up(query)
    return spark.read.schema(messages.schema).parquet(out).select("partition", "offset", "old_rating", "new_rating")


CHAT_SCHEMA = "update_id bigint, chat_id bigint, sent_at timestamp, review string, value string"


def chat_review_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       checkpoint: str | None = None, review_topic: FolderTopic | None = None,
                       dedupe_within: str | None = None, max_files: int | None = None,
                       source: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Forward chat updates as review messages; an update delivered again is dropped.

    Seen update ids live in the checkpointed state.  ``dedupe_within`` (for
    example ``"1 day"``) bounds that state with a watermark on ``sent_at``.
    """
    out, ckpt = _paths(spark, "chat_reviews", out_dir, checkpoint)
    if review_topic is None:
        review_topic = FolderTopic(f"{out}_topic", "hotel-reviews")
    src = stream_table(spark, tables_dir, "chat_updates", max_files) if source is None else source
    if dedupe_within:
        src = src.withWatermark("sent_at", dedupe_within).dropDuplicatesWithinWatermark(["update_id"])
    msgs = M.chat_to_review_messages(src, unique=bool(dedupe_within))

    def emit(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)
        if review_topic is not None:
            review_topic.append(spark.read.parquet(batch_folder(out, batch_id)).select("value"),
                                batch=batch_id, producer=stream_id(spark))

    run_until_caught_up(_start(msgs, "chat_reviews", ckpt, emit, trigger=trigger))
    return all_batches(spark, out, spark.createDataFrame([], CHAT_SCHEMA).schema)


GAUGE_SCHEMA = "metric string, value double, updated_at timestamp, partition int, offset bigint"


def latest_gauges_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files: int | None = None,
                         source: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Current value of each review gauge, kept up to date as statistics arrive.

    The per-gauge maximum of (ts, window_end, partition, offset) is state, so
    an older message arriving late never overwrites a newer one.
    """
    out, ckpt = _paths(spark, "latest_gauges", out_dir, checkpoint)
    src = stream_table(spark, tables_dir, "statistics_messages", max_files) if source is None else source
    latest = G.latest_gauges(G.stats_to_samples(src, with_window_end=True))
    run_until_caught_up(_start(latest, "latest_gauges", ckpt, folder_per_batch(out), "complete", trigger=trigger))
    return latest_batch(spark, out, spark.createDataFrame([], GAUGE_SCHEMA).schema)


COUNTER_SCHEMA = "minute_start timestamp, messages bigint, processed_total bigint"


def processed_counter_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None,
                             max_files: int | None = None, source: DataFrame | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Counted statistics messages per minute and the running processed total."""
    out, ckpt = _paths(spark, "processed_counter", out_dir, checkpoint)
    src = stream_table(spark, tables_dir, "statistics_messages", max_files) if source is None else source
    per_minute = G.messages_per_minute(G.counted_messages(src))
    write = folder_per_batch(out)

    def emit(df: DataFrame, batch_id: int) -> None:
        write(G.with_running_total(df), batch_id)

    run_until_caught_up(_start(per_minute, "processed_counter", ckpt, emit, "complete", trigger=trigger))
    return latest_batch(spark, out, spark.createDataFrame([], COUNTER_SCHEMA).schema)


SAMPLE_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"


def ingest_jmx_readings_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                               checkpoint: str | None = None,
                               max_files: int | None = None, source: DataFrame | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Ingest broker readings batch by batch into the sample store.

    Filters and rules are compiled once at start; each batch's samples go to
    the store under the batch id, so a retried batch replaces its own samples.
    """
    out, ckpt = _paths(spark, "ingest_jmx", store_dir, checkpoint)
    filters = PR.object_filters(spark, tables_dir)
    rules = PR.relabel_rules(spark, tables_dir)
    targets = read_table(spark, tables_dir, "scrape_targets")
    src = stream_table(spark, tables_dir, "jmx_readings", max_files) if source is None else source
    write = folder_per_batch(out)

    def emit(df: DataFrame, batch_id: int) -> None:
        named = RD.relabel(RD.filter_readings(df, filters), rules)
        write(RD.to_samples(named, targets), batch_id)

    run_until_caught_up(_start(src, "ingest_jmx", ckpt, emit, trigger=trigger))
    return all_batches(spark, out, spark.createDataFrame([], SAMPLE_SCHEMA).schema)


def export_review_gauges_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                checkpoint: str | None = None, instance: str = "dispatcher",
                                max_files: int | None = None, source: DataFrame | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Export gauge and counter samples batch by batch into the sample store.

    The counter continues across batches: each batch's counted messages are
    numbered in (timestamp, partition, offset) order after the total of all
    earlier batches, which is kept beside the samples.  A retried batch
    rewrites its own folder with the same numbers, so nothing is repeated or lost.
    """
    out, ckpt = _paths(spark, "export_gauges", store_dir, checkpoint)
    targets = read_table(spark, tables_dir, "scrape_targets")
    src = stream_table(spark, tables_dir, "statistics_messages", max_files) if source is None else source
    labels = F.create_map(F.lit("job"), F.lit(REVIEW_JOB), F.lit("instance"), F.lit(instance))

    def emit(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            before = 0
            totals = f"{out}/_totals"
            done = [b for b in _batch_totals(spark, totals) if b[0] < batch_id]
            if done:
                before = max(t for _, t in done)
            gauges = G.stats_to_samples(df).select("metric", "ts", "value")
            counted = G.counted_messages(df).select("timestamp", "partition", "offset")
            ranked = with_global_rank(counted, ["timestamp", "partition", "offset"], "_n")
            counter = ranked.select(F.lit(G.PROCESSED_COUNTER).alias("metric"),
                                    F.col("timestamp").alias("ts"),
                                    (F.col("_n") + F.lit(before)).cast("double").alias("value"))
            samples = gauges.unionByName(counter).select("metric", labels.alias("labels"), "ts", "value")
            write_batch(add_static_labels(samples, targets), out, batch_id)
            n = counted.count()
            write_batch(df.sparkSession.createDataFrame([(batch_id, before + n)], "batch long, total long"),
                        totals, batch_id)
        finally:
            df.unpersist()

    run_until_caught_up(_start(src, "export_gauges", ckpt, emit, trigger=trigger))
    return all_batches(spark, out, spark.createDataFrame([], SAMPLE_SCHEMA).schema)


def _batch_totals(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    from reviewpulse.streaming.sinks import _list_batches
    if not _list_batches(spark, root):
        return []
    return [(r["batch"], r["total"]) for r in spark.read.parquet(root).select("batch", "total").collect()]
