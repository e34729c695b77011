"""File-writing steps of the jobs: training input, quarantines, feeds and topics."""

from pyspark.sql import functions as F
from reviewpulse.plans import reviews as R
from reviewpulse.sources.topics import FolderTopic, KafkaTopic


def test_validated_rows_are_written_apart(spark, tables, scratch):
    R.write_validated(spark, tables, f"{scratch}/valid", f"{scratch}/quarantine")
    v = spark.read.parquet(f"{scratch}/valid")
    q = spark.read.parquet(f"{scratch}/quarantine")
    n = spark.read.parquet(f"{tables}/hotel_reviews.parquet").count()
    assert v.count() + q.count() == n
    assert q.where("status = 'valid'").count() == 0
    assert v.where("review IS NULL OR rating NOT BETWEEN 1 AND 5").count() == 0


def test_feed_lands_in_topic_once_per_line(spark, tables, scratch):
    topic = FolderTopic(f"{scratch}/topic", "hotel-reviews")
    b = R.publish_feed_to_topic(spark, tables, f"{scratch}/feed", topic)
    msgs = topic.read(spark)
    feed = R.publish_review_feed(spark, tables)
    assert msgs.count() == feed.count() and msgs.where(F.col("key").isNotNull()).count() == 0
    got = sorted(r["v"] for r in msgs.select(F.col("value").cast("string").alias("v")).collect())
    assert got == sorted(r["value"] for r in feed.collect())
    assert msgs.select("partition", "offset").distinct().count() == msgs.count()
    topic.append(spark.read.text(f"{scratch}/feed"), batch=b)
    assert topic.read(spark).count() == feed.count()


def test_messages_without_a_key_are_sent_keyless(spark):
    topic = KafkaTopic("broker:9092", "reviews")
    values = spark.createDataFrame([("{}", 1)], "value string, batch int")
    assert topic.outgoing(values).columns == ["value"]
    assert topic.outgoing(values.withColumn("key", values["value"])).columns == ["key", "value"]


def test_kafka_topic_options():
    t = KafkaTopic("broker:9092", "statistics")
    assert t.reader_options() == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "statistics",
                                  "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert t.writer_options()["topic"] == "statistics"


def test_prepare_and_train_from_files(spark, tables, scratch):
    from reviewpulse.operators import model as MD
    from reviewpulse.sources import files
    export = spark.read.parquet(f"{tables}/hotel_reviews.parquet").toDF("review_id", "Review", "Rating")
    files.write_csv(export, f"{scratch}/export.csv")
    topic = FolderTopic(f"{scratch}/feed_topic", "hotel-reviews")
    paths = R.prepare_from_export(spark, f"{scratch}/export.csv", f"{scratch}/prepared", topic=topic)
    want = R.split_review_dataset(spark, tables)
    test = files.read_labelled(spark, paths["test"])
    assert sorted(r["review_id"] for r in test.collect()) == sorted(
        r["review_id"] for r in want.where("side = 'test'").collect())
    assert topic.read(spark).count() == test.count()
    m = R.train_from_files(spark, paths["train"], paths["test"], f"{scratch}/model",
                           params=MD.ModelParams(max_iter=20)).first()
    assert m["test_rows"] > 0 and 0 < m["f1"] <= 1
