"""Message topics: Kafka when its connector is present, else a folder of envelopes.

Both carry the same envelope ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp, timestampType int``.  A
folder topic stores each append under its own folder, named by its first
offset, its producer and the producer's batch number.  Offsets go on after the
newest append, so readers see Kafka-like ordering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Offsets set aside for an append that stopped before its end and may be repeated.
_UNFINISHED_OFFSETS = 1 << 43


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; needs the Spark Kafka connector on the classpath."""

    bootstrap: str
    name: str

    def reader_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap, "subscribe": self.name,
                "startingOffsets": "earliest", "failOnDataLoss": "false"}

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap, "topic": self.name}

    def read_stream(self, spark: SparkSession, max_offsets: int | None = None) -> DataFrame:
        r = spark.readStream.format("kafka").options(**self.reader_options())
        if max_offsets:
            r = r.option("maxOffsetsPerTrigger", str(max_offsets))
        return r.load()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.reader_options()).load()

    def outgoing(self, messages: DataFrame) -> DataFrame:
        """The columns that Kafka takes; messages without a ``key`` are sent keyless."""
        return messages.select(*[c for c in ("key", "value") if c in messages.columns])

    def append(self, messages: DataFrame, batch: int | None = None, producer: str = "") -> None:
        """Send messages; delivery is at least once, so a repeated ``batch`` is sent again."""
        (self.outgoing(messages).write.format("kafka")
         .options(**self.writer_options()).save())


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet envelopes in ``path``; any producers, appending one at a time."""

    path: str
    name: str
    partitions: int = 2

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE).parquet(self.path).select(*ENVELOPE.names)

    def read_stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        r = spark.readStream.schema(ENVELOPE)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(self.path).select(*ENVELOPE.names)

    def _appends(self, spark: SparkSession) -> list[str]:
        from reviewpulse.sources.store import subfolders
        return subfolders(spark, self.path, "batch=")

    def _next_offset(self, spark: SparkSession, names: list[str]) -> int:
        from reviewpulse.sources.store import is_complete
        if not names:
            return 0
        start = max(_first_offset(n) for n in names)
        newest = [f"{self.path}/{n}" for n in names if _first_offset(n) == start]
        if not all(is_complete(spark, path) for path in newest):
            return start + _UNFINISHED_OFFSETS
        last = spark.read.schema(ENVELOPE).parquet(*newest).agg(F.max("offset")).first()[0]
        return start if last is None else last + 1

    def envelopes(self, messages: DataFrame, first_offset: int) -> DataFrame:
        """Wrap ``key`` and ``value`` (text or binary) into envelopes from ``first_offset`` on."""
        key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
        value = F.col("value").cast("binary")
        part = F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(self.partitions)).cast("int")
        ts = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
        return messages.select(
            key.alias("key"), value.alias("value"), F.lit(self.name).alias("topic"),
            part.alias("partition"), (F.lit(first_offset) + F.monotonically_increasing_id()).alias("offset"),
            ts.cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))

    def append(self, messages: DataFrame, batch: int | None = None, producer: str = "") -> int:
        """Append messages as one batch of ``producer``; one already written is kept, not doubled.

        Batches are told apart by producer and number. Without a number, the batch is a new one.
        """
        from reviewpulse.sources.store import write_once
        spark = messages.sparkSession
        names = self._appends(spark)
        own = {int(n.rsplit("-", 1)[1]): n for n in names if n.split("-", 1)[1].rsplit("-", 1)[0] == producer}
        if batch is None:
            batch = max(own, default=-1) + 1
        name = own.get(batch) or f"batch={self._next_offset(spark, names):019d}-{producer}-{batch}"
        write_once(self.envelopes(messages, _first_offset(name)), f"{self.path}/{name}")
        return batch


def _first_offset(name: str) -> int:
    return int(name.removeprefix("batch=").split("-", 1)[0])
