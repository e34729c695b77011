"""Order-dependent helpers that stay distributed when one key holds most rows.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
Keys here (a topic partition, a metric series) can be arbitrarily hot, so the
neighbour lookups below split each key into fixed-width buckets of the order
column, work inside each bucket, and stitch bucket edges through a per-bucket
summary whose size grows with the covered range, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def with_neighbours(df: DataFrame, keys: Sequence[str], order_col: str, width: int,
                    carry: Sequence[str] = (), prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``order_col`` and ``carry`` columns.

    Rows must be unique in ``(keys, order_col)``.  ``order_col`` is numeric (for
    example epoch microseconds or an offset) and ``width`` is the bucket width
    in its units.
    """
    keys = list(keys)
    cols = [order_col, *carry]
    b = "_nb_bucket"
    d = df.withColumn(b, _bucket(order_col, width))
    w = Window.partitionBy(*keys, b).orderBy(order_col)
    for c in cols:
        if prev:
            d = d.withColumn(f"_loc_prev_{c}", F.lag(c).over(w))
        if nxt:
            d = d.withColumn(f"_loc_next_{c}", F.lead(c).over(w))
    # One summary row per non-empty bucket: its first and last row.
    firsts = F.min(F.struct(*[F.col(c) for c in cols])).alias("_first")
    lasts = F.max(F.struct(*[F.col(c) for c in cols])).alias("_last")
    summary = d.groupBy(*keys, b).agg(firsts, lasts)
    ws = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys, b,
        F.lag("_last").over(ws).alias("_prev_bucket_last"),
        F.lead("_first").over(ws).alias("_next_bucket_first"),
    )
    d = d.join(summary, on=[*keys, b], how="inner")
    out = []
    for c in cols:
        if prev:
            out.append(F.coalesce(F.col(f"_loc_prev_{c}"),
                                  F.when(F.col(f"_loc_prev_{order_col}").isNull(),
                                         F.col(f"_prev_bucket_last.{c}"))).alias(f"prev_{c}"))
        if nxt:
            out.append(F.coalesce(F.col(f"_loc_next_{c}"),
                                  F.when(F.col(f"_loc_next_{order_col}").isNull(),
                                         F.col(f"_next_bucket_first.{c}"))).alias(f"next_{c}"))
    return d.select(*df.columns, *out)


def with_running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                     width: int, out_col: str) -> DataFrame:
    """Add the running sum of ``value_col`` within ``keys`` in ``order_col`` order.

    Sums inside each bucket, then adds the total of all earlier buckets of the
    key, taken from a small per-bucket summary.
    """
    keys = list(keys)
    b = "_rs_bucket"
    d = df.withColumn(b, _bucket(order_col, width))
    w = (Window.partitionBy(*keys, b).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_rs_local", F.sum(value_col).over(w))
    summary = d.groupBy(*keys, b).agg(F.sum(value_col).alias("_rs_total"))
    ws = (Window.partitionBy(*keys).orderBy(b)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, b, F.coalesce(F.sum("_rs_total").over(ws), F.lit(0))
                             .alias("_rs_before"))
    d = d.join(summary, on=[*keys, b], how="inner")
    return d.withColumn(out_col, F.col("_rs_before") + F.col("_rs_local")).drop(
        b, "_rs_local", "_rs_before")


def with_global_rank(df: DataFrame, order_cols: Sequence[str | Column], out_col: str,
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order_cols`` order over the whole table.

    Range-partitions by the order, sorts inside partitions and cuts lineage with
    a reliable checkpoint so that partition contents are fixed; then each row's
    position is its index within its partition plus the sizes of all earlier
    partitions.  No step holds more than one partition of rows.
    """
    spark = df.sparkSession
    from reviewpulse.storage import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols)
               .sortWithinPartitions(*order_cols)
               .checkpoint(eager=True))
    ided = ordered.withColumn("_gr_id", F.monotonically_increasing_id())
    ided = ided.withColumn("_gr_part", F.shiftright("_gr_id", 33)).withColumn(
        "_gr_local", F.col("_gr_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ided.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_size"))
    wp = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded, driver-independent prefix sum.
    offsets = sizes.select("_gr_part", F.coalesce(F.sum("_gr_size").over(wp), F.lit(0))
                           .alias("_gr_before"))
    out = ided.join(F.broadcast(offsets), "_gr_part")
    return out.withColumn(out_col, F.col("_gr_before") + F.col("_gr_local") + F.lit(1)).drop(
        "_gr_id", "_gr_part", "_gr_local", "_gr_before")
