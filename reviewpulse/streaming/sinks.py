"""Sinks and run helpers shared by the streaming jobs.

``foreachBatch`` sinks write each micro-batch to a folder named by its batch
id, once: a batch retried after a failure keeps the finished output of the
earlier attempt, or replaces an unfinished one, and never doubles it.  Complete-mode jobs re-emit
every window each batch; the newest batch folder is then the whole result.

Batch ids count from zero for every new checkpoint, so an output folder belongs to the stream that
first wrote to it, and a stream with another checkpoint is refused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewpulse.sources.store import write_once

BatchFn = Callable[[DataFrame, int], None]

#: The default trigger: stop when the input that is there now has been read.
CAUGHT_UP = {"availableNow": True}


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def stream_id(spark: SparkSession) -> str:
    """The id of the stream whose batch is running; it stays the same as long as the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def claim_folder(spark: SparkSession, root: str) -> None:
    """Mark ``root`` as the output of the running stream; an error if it is another one's."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{root}/_stream-{stream_id(spark)}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        return
    folder = marker.getParent()
    if fs.exists(folder) and any(s.getPath().getName().startswith("_stream-") for s in fs.listStatus(folder)):
        raise ValueError(f"{root} holds the output of a stream with another checkpoint")
    fs.mkdirs(folder)
    fs.createNewFile(marker)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch of the running stream to its own folder under ``root``, once."""
    claim_folder(df.sparkSession, root)
    write_once(df, batch_folder(root, batch_id))


def folder_per_batch(root: str) -> BatchFn:
    """A foreachBatch function writing each batch to its own folder under ``root``."""
    return lambda df, batch_id: write_batch(df, root, batch_id)


def _list_batches(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("batch="))


def latest_batch(spark: SparkSession, root: str, schema) -> DataFrame:
    """The output of the newest finished batch under ``root`` (empty with ``schema`` if none)."""
    from reviewpulse.sources.store import is_complete
    batches = [b for b in _list_batches(spark, root) if is_complete(spark, f"{root}/{b}")]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/{batches[-1]}")


def all_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """The union of every batch folder under ``root``."""
    if not _list_batches(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.names)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
