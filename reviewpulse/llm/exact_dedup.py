"""Exact deduplication with counting quotient filters.

Every partition counts the 64-bit fingerprints of its texts in a counting quotient filter: the high
bits (the quotient) name a run, and the run holds the low bits (the remainders) in order, each with a
count. Runs of the same quotient merge without loss, like sorted lists. Only texts whose fingerprint
has a merged count above one go on to verification, where their bytes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import SPACES, checked_broadcast, chosen_rows, drop_kept, id_and_text, reliable

#: Remainders that one merged run holds on average.
RUN_LENGTH = 1 << 14

_RUNS = "quotient long, remainders array<long>, counts array<long>"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(text, SPACES, " ")


def quotient_bits(n_texts: int) -> int:
    """High bits that name a run, so that merged runs keep their length at any corpus size."""
    return max(4, min(40, (max(1, n_texts) // RUN_LENGTH).bit_length()))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])


def partition_filters(prints: DataFrame, bits: int) -> DataFrame:
    """One counting quotient filter for each partition of ``prints`` (``fingerprint``), a row for each run."""
    low = np.uint64(64 - bits)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_kept()
        parts = [b["fingerprint"].to_numpy(np.int64) for b in batches]
        if not sum(map(len, parts)):
            return
        values, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
        quotients, remainders = values >> low, (values & ((np.uint64(1) << low) - np.uint64(1))).view(np.int64)
        starts = _run_starts(quotients)
        yield pd.DataFrame({"quotient": quotients[starts].view(np.int64),
                            "remainders": np.split(remainders, starts[1:]),
                            "counts": np.split(counts.astype(np.int64), starts[1:])})

    return prints.select("fingerprint").mapInPandas(build, _RUNS)


def repeated_fingerprints(filters: DataFrame, bits: int) -> DataFrame:
    """Merge the filters of all partitions; fingerprints that were counted more than once."""
    low = np.uint64(64 - bits)

    def merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = np.concatenate(list(runs["remainders"])), np.concatenate(list(runs["counts"]))
        order = np.argsort(remainders, kind="stable")
        remainders, counts = remainders[order], counts[order]
        starts = _run_starts(remainders)
        merged = np.add.reduceat(counts, starts)
        found = remainders[starts][merged > 1].view(np.uint64) | (np.uint64(key[0]) << low)
        return pd.DataFrame({"fingerprint": found.view(np.int64)})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    Texts are equal if they are identical once each run of ASCII white space is one space; null
    counts as empty. Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id with that text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``. Rows
    that repeat both id and text are one document and share its decision. A null id never wins
    against another. Other columns of ``docs`` are not read.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", normalised(F.col("text")))
    digests = reliable(texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("fingerprint")))
    bits = quotient_bits(digests.count())
    repeated = reliable(repeated_fingerprints(partition_filters(digests, bits), bits))
    # The grouping key is the text itself, so equal means equal bytes. Each task first combines its own copies.
    groups = (texts.withColumn("fingerprint", F.xxhash64("text"))
              .join(checked_broadcast(repeated), "fingerprint", "left_semi")
              .groupBy("text").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
              .select(F.sha2("text", 256).alias("text_sha256"), "least_id", "copies"))
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    return (digests.join(groups, "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, also if ids are null or repeat; all columns stay."""
    key = lambda doc_id, digest: F.xxhash64(doc_id, digest)
    decisions = (exact_duplicates(docs, id_col, text_col).where("group_size > 1")
                 .groupBy(key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
                 .agg(F.first("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1"))
    text = normalised(F.coalesce(docs[text_col], F.lit("")))
    return chosen_rows(docs, key(docs[id_col], F.sha2(text, 256)), decisions)
