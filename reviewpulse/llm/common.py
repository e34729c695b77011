"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.storage import ensure_checkpoint_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"

#: Rows of two numbers that a broadcast may hold: about 30 MB in each executor.
BROADCAST_ROWS = 1_000_000

#: What this worker process keeps from one task to the next: by use, the digest of what it was made from and the object.
_KEPT: dict[str, tuple[str, object]] = {}


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of ``docs``; a null text becomes empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    parts = F.size(F.split(F.concat(F.lit("."), F.coalesce(text, F.lit("")), F.lit(" .")), SPACES))
    starts_in_word = F.coalesce(text, F.lit("")).rlike(r"^[^\x20\x09-\x0D]")
    return (parts - F.when(starts_in_word, 1).otherwise(2)).cast("long")


def reliable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A hint to broadcast ``df`` if it has at most ``max_rows`` narrow rows; else ``df``, for a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def chosen_rows(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (``key``, ``kept``) drops, and with one row for each key that it keeps.

    Rows whose ``key`` isn't in ``decisions`` all stay. Which of several rows stays depends only on their content.
    """
    name = fresh_name(docs, "row_key")
    decided = reliable(decisions.select(F.col("key").alias("decided_key"), "kept"))
    keyed = docs.withColumn(name, key)
    rest = keyed.join(checked_broadcast(decided), keyed[name] == decided["decided_key"], "left_anti").select(docs.columns)
    single = decided.where("kept")
    if single.isEmpty():
        return rest
    row = F.struct(*[keyed[c] for c in docs.columns])
    one = (keyed.join(checked_broadcast(single), keyed[name] == single["decided_key"], "left_semi")
           .groupBy(name).agg(F.min_by(row, F.to_json(row)).alias("row")))
    return rest.union(one.select("row.*"))


def kept(use: str, digest: str, make: Callable[[], object]) -> object:
    """The object that an earlier task of this process made from the same input, or else a new one."""
    if _KEPT.get(use, ("",))[0] != digest:
        _KEPT[use] = digest, make()
    return _KEPT[use][1]


def drop_kept() -> None:
    """Drop what tasks of another operator have kept in this process, as Spark hands its processes on from job to job."""
    if _KEPT:
        _KEPT.clear()
        release_memory()


def release_memory() -> None:
    """Give the system back what a task has used, as its process stays and the next one may need the memory elsewhere."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
