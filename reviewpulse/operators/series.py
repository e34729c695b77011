"""Metric time-series operators over the sample table ``metric, labels, ts, value``.

A series is one metric with one label set; map entry order does not matter, so
series are keyed by their sorted label entries.  Grid operators (resample,
rate) expand each sample only to the grid instants it can serve, which is at
most lookback / step instants, so a long gap in a series never explodes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.columns import trunc_div
from reviewpulse.functions.udfs import value_label_column
from reviewpulse.functions.ordering import with_global_rank, with_neighbours
from reviewpulse.storage import small_side

STEP_S = 15
LOOKBACK_S = 300
# Width of the time buckets that split one series for neighbour lookups.
BUCKET_S = 3600
_US = 1_000_000


def series_key(labels: str | Column = "labels") -> Column:
    """Canonical, groupable identity of a label map: its entries sorted by name."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(c))


def label_text(sid: str | Column = "sid") -> Column:
    """The label set as sorted ``name=value`` pairs joined by commas."""
    c = F.col(sid) if isinstance(sid, str) else sid
    return F.array_join(F.transform(c, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def label(name: str, labels: str = "labels") -> Column:
    """A label's value, or null when the series does not carry it."""
    return F.try_element_at(F.col(labels), F.lit(name))


def add_static_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each scrape job's static labels to its samples; static labels win on clashes."""
    t = small_side(targets.select(F.col("job").alias("_job"),
                                  F.col("static_labels").alias("_static")))
    j = samples.join(t, label("job") == F.col("_job"), "left")
    kept = F.map_filter("labels", lambda k, v: ~F.array_contains(F.map_keys("_static"), k))
    merged = F.when(F.col("_static").isNull(), F.col("labels")).otherwise(
        F.map_concat(kept, F.col("_static")))
    return j.select("metric", merged.alias("labels"), "ts", "value")


def select_series(samples: DataFrame, metric: str, matchers: Mapping[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples of ``metric`` whose labels equal ``matchers`` within [start, end].

    An empty matcher value matches a missing label.
    """
    cond = F.col("metric") == F.lit(metric)
    for k, v in (matchers or {}).items():
        cond &= F.coalesce(label(k), F.lit("")) == F.lit(v)
    if start is not None:
        cond &= F.col("ts") >= F.lit(start).cast("timestamp")
    if end is not None:
        cond &= F.col("ts") <= F.lit(end).cast("timestamp")
    return samples.where(cond)


def default_end(samples: DataFrame, step_s: int = STEP_S) -> int:
    """The largest sample time, floored to the step, in epoch microseconds."""
    m = samples.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    if m is None:
        return 0
    step = step_s * _US
    return m - m % step


def _keyed(samples: DataFrame) -> DataFrame:
    return samples.select("metric", series_key().alias("sid"),
                          F.unix_micros("ts").alias("ts_us"), "value")


def _grid(start_us: Column, stop_excl_us: Column, end_us: int, step_us: int) -> Column:
    """Grid instants t with start <= t < stop and t <= end, as an array."""
    first = trunc_div(start_us + F.lit(step_us - 1), step_us) * F.lit(step_us)
    last = F.least(trunc_div(stop_excl_us - F.lit(1), step_us) * F.lit(step_us), F.lit(end_us))
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us)))


def resample(samples: DataFrame, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S,
             end_us: int | None = None, bucket_s: int = BUCKET_S) -> DataFrame:
    """Each series on the step grid: the newest value within the lookback.

    A row at instant t exists when the series has a sample with
    t - lookback < ts <= t; several samples at the newest ts give the largest
    value, NaN above numbers.  Instants run from the first at or after the
    series' earliest sample up to ``end_us`` (default: the table's last sample,
    floored to the step).
    """
    if end_us is None:
        end_us = default_end(samples, step_s)
    step_us, look_us = step_s * _US, lookback_s * _US
    d = _keyed(samples).groupBy("metric", "sid", "ts_us").agg(F.max("value").alias("value"))
    d = with_neighbours(d, ["metric", "sid"], "ts_us", bucket_s * _US, prev=False)
    stop = F.least(F.coalesce(F.col("next_ts_us"), F.lit(2 ** 62)), F.col("ts_us") + F.lit(look_us))
    g = d.select("metric", "sid", "value",
                 F.explode(_grid(F.col("ts_us"), stop, end_us, step_us)).alias("t"))
    return g.select("metric", F.map_from_entries("sid").alias("labels"),
                    F.timestamp_micros("t").alias("ts"), "value")


def _group_map(names: Sequence[str], cols: Sequence[str]) -> Column:
    if not names:
        return F.create_map().cast("map<string,string>")
    entries = F.array(*[F.struct(F.lit(n).alias("key"), F.col(c).alias("value"))
                        for n, c in zip(names, cols)])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"] != F.lit("")))


def sum_by(resampled: DataFrame, by: Sequence[str] = ("topic",), agg: str = "sum") -> DataFrame:
    """Per instant and group of ``by`` label values: ``group, ts, series, value``.

    A missing label counts as the empty string; the group map holds the
    non-empty values.  ``agg`` is ``sum`` or ``avg``.
    """
    by = list(by)
    gcols = [f"_g{i}" for i in range(len(by))]
    d = resampled.select("ts", "value", *[F.coalesce(label(n), F.lit("")).alias(c)
                                          for n, c in zip(by, gcols)])
    fn = F.sum if agg == "sum" else F.avg
    g = d.groupBy("ts", *gcols).agg(F.count(F.lit(1)).alias("series"), fn("value").alias("value"))
    return g.select(_group_map(by, gcols).alias("group"), "ts", "series", "value", *gcols)


def scale(series: DataFrame, divisor: float) -> DataFrame:
    """Every value divided by ``divisor`` (for example milliseconds to seconds)."""
    return series.withColumn("value", F.col("value") / F.lit(float(divisor)))


def ratio(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Divide two series sets matched one-to-one on ``ts`` and the ``on`` labels.

    Rows without a partner, and divisions by zero or NaN, give nothing.  Output
    ``ts``, one column per ``on`` label and ``value``.
    """
    on = list(on)

    def keyed(df, name):
        return df.select("ts", *[F.coalesce(label(n), F.lit("")).alias(n) for n in on],
                         F.col("value").alias(name))

    j = keyed(left, "_num").join(keyed(right, "_den"), ["ts", *on], "inner")
    j = j.where((F.col("_den") != 0) & ~F.isnan("_den"))
    return j.select("ts", *on, (F.col("_num") / F.col("_den")).alias("value"))


def size_per_replica_by_topic(sizes: DataFrame, replicas: DataFrame) -> DataFrame:
    """Per topic and instant, the sum over partitions of size sum / replica-count sum."""
    s = sum_by(sizes, ["topic", "partition"]).select(
        "ts", F.col("_g0").alias("topic"), F.col("_g1").alias("partition"),
        F.col("value").alias("size"))
    r = sum_by(replicas, ["topic", "partition"]).select(
        "ts", F.col("_g0").alias("topic"), F.col("_g1").alias("partition"),
        F.col("value").alias("copies"))
    pairs = s.join(r, ["ts", "topic", "partition"], "inner").where(
        (F.col("copies") != 0) & ~F.isnan("copies"))
    return pairs.groupBy("topic", "ts").agg(
        F.sum(F.col("size") / F.col("copies")).alias("value"))


def value_label(values: Column) -> Column:
    """Shortest plain decimal that reads back as the same double; NaN is 'NaN'."""
    return value_label_column(values)


def count_values(resampled: DataFrame) -> DataFrame:
    """Per instant and distinct value, the number of series holding it.

    Grouping happens on the double first, so the formatter sees one row per
    (instant, value) instead of one per sample.
    """
    g = resampled.groupBy("ts", "value").agg(F.count(F.lit(1)).alias("series"))
    return g.select("ts", value_label(F.col("value")).alias("value_label"), "series")


def rate(samples: DataFrame, range_s: int = LOOKBACK_S, step_s: int = STEP_S,
         end_us: int | None = None, bucket_s: int = BUCKET_S) -> DataFrame:
    """Per-second increase of each counter series over a trailing range, on the grid.

    At instant t the samples in (t - range, t] are taken (NaN ignored, one per
    ts, the largest).  Each sample after the first adds v - previous, or v when
    the counter fell; the sum is divided by the seconds between first and last
    sample.  Increases are summed per cell, the step between two instants, and
    every window folds its own cells, at most range / step of them.  So a huge or
    infinite sample only reaches the windows that hold it.
    """
    if end_us is None:
        end_us = default_end(samples, step_s)
    step_us, range_us = step_s * _US, range_s * _US
    # Cells end on the grid, and windows start between two cells also where the range is no multiple of the step.
    cell_us = math.gcd(step_us, range_us)
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    d = _keyed(clean).groupBy("metric", "sid", "ts_us").agg(F.max("value").alias("value"))
    d = with_neighbours(d, ["metric", "sid"], "ts_us", bucket_s * _US, carry=["value"])
    inc = (F.when(F.col("prev_value").isNull(), F.lit(0.0))
           .when(F.col("value") < F.col("prev_value"), F.col("value"))
           .otherwise(F.col("value") - F.col("prev_value")))
    cell = F.ceil(F.col("ts_us") / F.lit(cell_us)).cast("long") * F.lit(cell_us)
    # The first sample of a cell adds to a window only if the window has an earlier cell.
    opens = F.coalesce(F.col("prev_ts_us") <= cell - F.lit(cell_us), F.lit(True))
    cells = d.select("metric", "sid", "ts_us", inc.alias("inc"), cell.alias("cell"), opens.alias("opens")).groupBy(
        "metric", "sid", "cell").agg(
        F.min("ts_us").alias("first"), F.max("ts_us").alias("last"),
        F.sum(F.when(F.col("opens"), F.col("inc")).otherwise(0.0)).alias("entry"),
        F.sum(F.when(F.col("opens"), 0.0).otherwise(F.col("inc"))).alias("rest"))
    e = cells.select("metric", "sid", F.struct("cell", "first", "last", "entry", "rest").alias("c"), F.explode(
        _grid(F.col("cell"), F.col("cell") + F.lit(range_us), end_us, step_us)).alias("t"))
    g = e.groupBy("metric", "sid", "t").agg(F.array_sort(F.collect_list("c")).alias("cells"))
    first, last = F.col("cells")[0], F.element_at("cells", -1)
    total = F.aggregate(F.slice("cells", 2, F.size("cells")), first["rest"],
                        lambda s, c: s + c["entry"] + c["rest"])
    seconds = (last["last"] - first["first"]) / F.lit(_US)
    return g.where(last["last"] > first["first"]).select(
        "metric", F.map_from_entries("sid").alias("labels"), F.timestamp_micros("t").alias("ts"),
        (total / seconds).alias("value"))


def record(series: DataFrame, name: str, by: Sequence[str], agg: str = "avg") -> DataFrame:
    """Aggregate series by ``by`` labels per instant and store them under metric ``name``."""
    g = sum_by(series, by, agg)
    return g.select(F.lit(name).alias("metric"), F.col("group").alias("labels"), "ts", "value")


def label_values(samples: DataFrame, metric: str, name: str) -> DataFrame:
    """Sorted distinct values of label ``name`` among samples of ``metric`` that carry it."""
    vals = (samples.where((F.col("metric") == metric) & label(name).isNotNull())
            .select(label(name).alias("value")).distinct())
    return with_global_rank(vals, ["value"], "position").withColumn("position", F.col("position").cast("int"))


def current(samples: DataFrame, metric: str, at_us: int | None = None,
            lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Newest value of each series of ``metric`` in (at - lookback, at], ranked by value.

    Rank is by value descending with NaN last, ties by the sorted label text.
    """
    m = samples.where(F.col("metric") == metric)
    if at_us is None:
        at_us = m.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
        if at_us is None:
            return m.select("labels", "ts", "value", F.lit(1).alias("rank")).limit(0)
    lo = at_us - lookback_s * _US
    d = _keyed(m).where((F.col("ts_us") > lo) & (F.col("ts_us") <= at_us))
    newest = d.groupBy("sid").agg(F.max(F.struct("ts_us", "value")).alias("_n"))
    newest = newest.select("sid", F.col("_n.ts_us").alias("ts_us"), F.col("_n.value").alias("value"))
    order = [F.isnan("value").asc(), F.col("value").desc(), label_text("sid").asc()]
    return with_global_rank(newest, order, "rank").select(F.map_from_entries("sid").alias("labels"),
                         F.timestamp_micros("ts_us").alias("ts"), "value",
                         F.col("rank").cast("int").alias("rank"))
