"""Mixing sources to target weights.

Each source is a stream of its documents in a hashed order, read again from the start if its target
is above its size, and cut into blocks of equal word count. A splitting tree deals the exact number
of blocks of every source to the output shards: each node draws, from a multivariate hypergeometric
distribution, how many blocks of each source go to its left half. A shard then takes its disjoint
range of each source's blocks and shuffles them by a hashed key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable, word_count

#: Source weights in code point order of the source names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: Blocks of one output shard: about 32 million words.
SHARD_BLOCKS = 1 << 15
#: Parts that the whole documents of a shard are shuffled in.
SHARD_PARTS = 32
#: Rows that one bucket of a source's hashed order holds on average at most.
BUCKET_ROWS = 1 << 15


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    The total of all sizes is shared by weight. A target stops at ``max_repeats`` times its source's
    size; what is over is shared among the others by weight, until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, open_, targets = float(sum(sizes.values())), list(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * share > max_repeats * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in open_}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def shard_quotas(shard: int, n_shards: int, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source in ``shard``.

    Walks from the root of the splitting tree to the shard's leaf. The draws of a node depend only
    on the seed and the node, so all shards see the same tree and their ranges never overlap.
    """
    total, low, high = int(blocks.sum()), 0, n_shards
    first, count = np.zeros_like(blocks), blocks.copy()
    while high - low > 1:
        middle = (low + high) // 2
        size = total * middle // n_shards - total * low // n_shards
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(count, size, method="marginals")
        if shard < middle:
            count, high = left, middle
        else:
            first, count, low = first + left, count - left, middle
    return first, count


def _order_key(docs: DataFrame, seed: int, id_col: str, text_col: str) -> Column:
    """A row's place in the hashed order of its source, from 0; only rows of equal id and text share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), 1)


def _small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """``rows`` as part of the plan. As a list, they would start a second set of Python processes on the executors."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], pa.schema(columns)))


def _placed(docs: DataFrame, weights: tuple[float, ...], max_repeats: float, seed: int, id_col: str, text_col: str,
            source_col: str) -> tuple[DataFrame, DataFrame, list[tuple]]:
    """All rows with their sizes and targets; those that can be taken, with the word of their source's stream
    at which they ``start``; and for each source its number, name, size, target and words to take."""
    rows = reliable(docs.select(
        F.monotonically_increasing_id().alias("row_id"), docs[id_col].alias("doc_id"),
        docs[source_col].cast("string").alias("of"), word_count(docs[text_col]).alias("size"),
        _order_key(docs, seed, id_col, text_col).alias("key")))
    found = rows.groupBy("of").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["of"]: int(r["size"]) for r in found}
    targets = target_sizes(sizes, weights, max_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    sources = [(i, s, sizes[s], float(targets[s]), round(targets[s])) for i, s in enumerate(names)]
    listed = F.broadcast(_small_table(docs.sparkSession, sources, source_no=pa.int32(), source=pa.string(),
                                      source_size=pa.int64(), target=pa.float64(), words=pa.int64()))
    sized = rows.join(listed, F.col("of").eqNullSafe(F.col("source"))).drop("of")

    # A document's place in its source's stream: the words of earlier buckets and of earlier rows in its own.
    bits = max(1, (max([r["n"] for r in found], default=0) // BUCKET_ROWS).bit_length())
    placed = (sized.where((F.col("size") > 0) & (F.col("words") > 0))
              .withColumn("bucket", F.shiftright("key", 63 - bits)))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("filled"))
               .select("source_no", "bucket", F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size", "row_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (placed.withColumn("start", F.sum("size").over(inside) - F.col("size"))
              .join(buckets, ["source_no", "bucket"])
              .withColumn("start", F.col("start") + F.col("offset")))
    return sized, placed, sources


def _dealt_blocks(spark: SparkSession, words: list[int], block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """``source_no``, ``block`` and the ``shard`` that the splitting tree gives it to, for the words to take from each source."""
    blocks = np.array([-(-w // block_words) for w in words] or [0], dtype=np.int64)
    n_shards = max(1, -(-int(blocks.sum()) // shard_blocks))

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quotas(int(shard), n_shards, blocks, seed)
                yield pd.DataFrame({"source_no": np.arange(len(blocks), dtype=np.int32), "shard": int(shard),
                                    "first": first, "count": count})[count > 0]

    return (spark.range(n_shards).mapInPandas(quotas, "source_no int, shard long, first long, count long")
            .select("source_no", "shard",
                    F.explode(F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)).alias("block")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
             block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes.

    First table, a row for each row of ``docs``: ``row_id``, ``doc_id``, ``size`` in words, ``source_size``
    and ``target``. Second table, a row for each run of words: ``shard``, ``order_key`` (sort by it
    within a shard), ``row_id``, ``doc_id``, ``pass`` (from 0: how often the source has been read),
    ``first_word`` and ``n_words``. The words taken from a source are its target, rounded to a whole
    word. Documents without words are never taken. Null is a source of its own, the last. One row per
    source reaches the driver.
    """
    spark = docs.sparkSession
    sized, placed, sources = _placed(docs, weights, max_repeats, seed, id_col, text_col, source_col)
    table = sized.select("row_id", "doc_id", "size", "source_size", "target")
    words = [s[-1] for s in sources]
    block = lambda at: F.floor(at / F.lit(block_words)).cast("long")
    pieces = (placed
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / F.col("source_size")).cast("int"))))
              .withColumn("low", F.col("pass") * F.col("source_size") + F.col("start"))
              .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("words")))
              .where(F.col("low") < F.col("high"))
              .withColumn("block", F.explode(F.sequence(block(F.col("low")), block(F.col("high") - 1))))
              .withColumn("from", F.greatest("low", F.col("block") * block_words))
              .select("source_no", "block", "row_id", "doc_id", "pass",
                      (F.col("from") - F.col("low")).alias("first_word"),
                      (F.least("high", (F.col("block") + 1) * block_words) - F.col("from")).alias("n_words")))

    dealt = _dealt_blocks(spark, words, block_words, shard_blocks, seed)
    mixed = pieces.join(dealt, ["source_no", "block"]).select(
        "shard", F.xxhash64(F.lit(seed + 1), "source_no", "block").alias("order_key"),
        "row_id", "doc_id", "pass", "first_word", "n_words")
    return table, mixed


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the
    words that the mix takes from it, repeats counted. See :func:`mix_plan` for the options."""
    table, mixed = mix_plan(docs, **options)
    taken = mixed.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (table.join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that a document is taken.

    Takes the documents of :func:`mix_plan`, all of them whole: one that a source's last pass only
    begins is taken to its end, so a source can be above its target by less than that document.
    A document goes to the shard that the splitting tree gives the block to in which it begins.
    Partitions hold parts of one shard or several, each in shuffled order.
    """
    spark = docs.sparkSession
    _, placed, sources = _placed(docs, weights, max_repeats, seed, id_col, text_col, source_col)
    # The last pass takes the rows up to a key. Rows of equal id and text share a key, so it can end among them.
    begun = placed.where(F.col("start") < F.col("words") % F.col("source_size"))
    last = begun.groupBy("source_no").agg(F.max("key").alias("last_key"))
    ends = {r["source_no"]: r for r in placed.join(F.broadcast(last), "source_no").where("key = last_key")
            .groupBy("source_no", "last_key")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("start") < F.col("words") % F.col("source_size")).alias("taken"))
            .collect()}
    plan = [(i, name, words // size, ends[i]["last_key"] if i in ends else -1, ends[i]["taken"] if i in ends else 0,
             i in ends and ends[i]["taken"] < ends[i]["rows"]) for i, name, size, _, words in sources if size]
    listed = F.broadcast(_small_table(spark, plan, source_no=pa.int32(), source=pa.string(), passes=pa.int64(),
                                      last_key=pa.int64(), taken=pa.int64(), split=pa.bool_()))
    row = F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("row")
    rows = (docs.where(word_count(docs[text_col]) > 0)
            .select(row, docs[source_col].cast("string").alias("of"), _order_key(docs, seed, id_col, text_col).alias("key"))
            .join(listed, F.col("of").eqNullSafe(F.col("source"))))
    again = (F.col("key") < F.col("last_key")) | ((F.col("key") == F.col("last_key")) & ~F.col("split"))
    times = F.sequence(F.lit(1).cast("long"), F.col("passes") + again.cast("long"))
    taken = rows.where((F.col("passes") > 0) | again).select("source_no", "key", "row", F.explode(times).alias("pass"))
    if any(p[-1] for p in plan):
        copies = Window.partitionBy("source_no").orderBy(F.to_json("row"))
        taken = taken.union(rows.where(F.col("split") & (F.col("key") == F.col("last_key")))
                            .withColumn("copy", F.row_number().over(copies)).where("copy <= taken")
                            .select("source_no", "key", "row", F.col("passes") + 1))

    begins = (placed.groupBy("source_no", "key", "source_size", "words").agg(F.min("start").alias("start"))
              .withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), F.floor((F.col("words") - 1 - F.col("start"))
                                                                                     / F.col("source_size")) + 1)))
              .withColumn("block", F.floor(((F.col("pass") - 1) * F.col("source_size") + F.col("start")) / block_words)))
    shards = (begins.where("start < words").join(_dealt_blocks(spark, [s[-1] for s in sources], block_words, shard_blocks, seed),
                                                 ["source_no", "block"]).select("source_no", "key", "pass", "shard"))
    order = F.xxhash64(F.lit(seed + 1), "source_no", "key", "pass")
    return (taken.join(shards, ["source_no", "key", "pass"]).withColumn("order_key", order)
            .repartition("shard", F.pmod("order_key", F.lit(SHARD_PARTS))).sortWithinPartitions("shard", "order_key")
            .select("row.*"))
