"""Stored tables that jobs append to or merge into, safely re-runnable.

``SampleStore`` keeps metric samples in one folder per ingested batch.  Samples
that are stored already are left out of a new batch, so a job can run again over
the same input, or over the input and what has come since.

``WindowTable`` keeps the newest version of each statistics window.  Every
merge writes a new snapshot folder and records, per topic partition, the
highest offset merged, so re-running over the same messages changes nothing
and an older message never replaces a newer version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ("metric", "labels", "ts", "value")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its success marker exists)."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there.

    Only an unfinished attempt of the same write (no success marker) is
    replaced, so a repeated batch never doubles and finished output is kept.
    ``df`` is computed even then: a stream commits the state of a batch only if
    the batch runs, also when it is repeated after a stop.
    """
    if is_complete(df.sparkSession, path):
        df.write.format("noop").mode("overwrite").save()
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def content_key(df: DataFrame) -> str:
    """A key that depends only on the rows of ``df`` (order-independent)."""
    from pyspark.sql import types as T
    cols = [F.array_sort(F.map_entries(c.name)) if isinstance(c.dataType, T.MapType) else F.col(c.name)
            for c in df.schema.fields]
    row_hash = F.xxhash64(*cols)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("s")).first()
    return f"{r['n']:x}-{int(r['s'] or 0) % (1 << 64):016x}"


@dataclass(frozen=True)
class SampleStore:
    path: str

    def append(self, samples: DataFrame, batch_key: str | None = None) -> str:
        """Write the samples that aren't stored yet as one batch; the same key (or content) never doubles."""
        spark = samples.sparkSession
        samples = samples.select(*SAMPLE_COLUMNS)
        key = batch_key or content_key(samples)
        path = f"{self.path}/batch={key}"
        if is_complete(spark, path):
            return key
        done = [f"{self.path}/{n}" for n in subfolders(spark, self.path, "batch=")
                if is_complete(spark, f"{self.path}/{n}")]
        if done:
            first, last = samples.agg(F.min("ts"), F.max("ts")).first()
            stored = spark.read.parquet(*done).where(F.col("ts").between(F.lit(first), F.lit(last)))
            same = F.lit(True)
            for c in SAMPLE_COLUMNS:
                new, old = (F.array_sort(F.map_entries(f"{side}.{c}")) if c == "labels" else F.col(f"{side}.{c}")
                            for side in ("new", "old"))
                same &= new.eqNullSafe(old)
            samples = samples.alias("new").join(stored.alias("old"), same, "left_anti")
        write_once(samples, path)
        return key

    def read(self, spark: SparkSession) -> DataFrame:
        if not subfolders(spark, self.path, "batch="):
            return spark.createDataFrame(
                [], "metric string, labels map<string,string>, ts timestamp, value double")
        return spark.read.parquet(self.path).select(*SAMPLE_COLUMNS)


@dataclass(frozen=True)
class SummaryHistory:
    """Summaries of series by time bucket.  Each merge adds a folder with what is new or has changed; the newest counts."""

    path: str

    def _versions(self, spark: SparkSession) -> list[str]:
        return [n for n in subfolders(spark, self.path, "version=") if is_complete(spark, f"{self.path}/{n}")]

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One summary for each series and bucket; None before the first merge."""
        names = self._versions(spark)
        if not names:
            return None
        stored = spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{n}" for n in names])
        columns = [c for c in stored.columns if c != "version"]
        return (stored.groupBy("metric", F.array_sort(F.map_entries("labels")).alias("series"), "bucket_start")
                .agg(F.max_by(F.struct(*columns), "version").alias("newest")).select("newest.*"))

    def merge(self, summaries: DataFrame) -> None:
        spark = summaries.sparkSession
        stored = self.read(spark)
        if stored is not None:
            same = F.lit(True)
            for c in summaries.columns:
                new, old = (F.array_sort(F.map_entries(f"{side}.{c}")) if c == "labels" else F.col(f"{side}.{c}")
                            for side in ("new", "old"))
                same &= new.eqNullSafe(old)
            summaries = summaries.alias("new").join(stored.alias("old"), same, "left_anti")
            if summaries.isEmpty():
                return
        last = max((int(n.split("=")[1]) for n in self._versions(spark)), default=-1)
        write_once(summaries, f"{self.path}/version={last + 1:08d}")


@dataclass(frozen=True)
class WindowTable:
    """The newest version of each statistics window, stored per UTC day of window_start.

    Layout: ``day=<yyyy-mm-dd>/version=<n>/`` holds one version of a day's
    windows and ``_offsets/version=<n>/`` the highest merged offset per topic
    partition.  A merge writes new versions only for the days its messages
    touch, reading just those days' current versions, so its cost follows the
    new messages rather than the table.  Readers take the newest version of
    each day; nothing is deleted.
    """

    path: str

    def _versions(self, spark: SparkSession, folder: str) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in subfolders(spark, folder, "version=")]

    def _latest_offsets(self, spark: SparkSession) -> tuple[int, str | None]:
        root = f"{self.path}/_offsets"
        v = [x for x in self._versions(spark, root) if is_complete(spark, f"{root}/version={x:08d}")]
        if not v:
            return -1, None
        return max(v), f"{self.path}/_offsets/version={max(v):08d}"

    def _day_paths(self, spark: SparkSession, committed: int,
                   days: list[str] | None = None) -> list[str]:
        out = []
        for d in subfolders(spark, self.path, "day="):
            if days is not None and d.split("=", 1)[1] not in days:
                continue
            v = [x for x in self._versions(spark, f"{self.path}/{d}") if x <= committed]
            if v:
                out.append(f"{self.path}/{d}/version={max(v):08d}")
        return out

    def _read_days(self, spark: SparkSession, committed: int,
                   days: list[str] | None = None) -> DataFrame | None:
        paths = self._day_paths(spark, committed, days)
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The newest committed version of each window, without merge bookkeeping columns.

        A merge commits by writing its offsets last; day versions of a merge that
        stopped before that are ignored and replaced by the next attempt.
        """
        d = self._read_days(spark, self._latest_offsets(spark)[0])
        return None if d is None else d.drop("version_partition", "version_offset")

    def merge(self, typed: DataFrame) -> int:
        """Merge typed statistics messages; returns the number of new messages merged."""
        from reviewpulse.operators.gauges import latest_window_versions, merge_window_versions
        spark = typed.sparkSession
        version, marks_path = self._latest_offsets(spark)
        new = typed
        if marks_path:
            marks = spark.read.parquet(marks_path)
            new = (typed.join(F.broadcast(marks), "partition", "left")
                   .where(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset")))
                   .drop("max_offset"))
        new = new.persist()
        try:
            n = new.count()
            if n == 0:
                return 0
            nxt = version + 1
            fresh = latest_window_versions(new, keep_position=True)
            day = F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "yyyy-MM-dd")
            fresh = fresh.withColumn("_day", day)
            # One row per touched day: bounded by the covered time span.
            days = [r["_day"] for r in fresh.select("_day").distinct().collect()]
            old = self._read_days(spark, version, days)
            merged = fresh.drop("_day")
            if old is not None:
                merged = merge_window_versions(old, merged)
            merged = merged.withColumn("_day", day).persist()
            try:
                for d in days:
                    # Only an uncommitted attempt of this same merge can be there.
                    merged.where(F.col("_day") == d).drop("_day").write.mode("overwrite") \
                        .parquet(f"{self.path}/day={d}/version={nxt:08d}")
            finally:
                merged.unpersist()
            marks_new = new.groupBy("partition").agg(F.max("offset").alias("max_offset"))
            if marks_path:
                marks_new = spark.read.parquet(marks_path).unionByName(marks_new)
            write_once(marks_new.groupBy("partition").agg(F.max("max_offset").alias("max_offset")),
                       f"{self.path}/_offsets/version={nxt:08d}")
            return n
        finally:
            new.unpersist()
