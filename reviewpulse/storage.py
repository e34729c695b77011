"""Where jobs keep checkpoints, models, sinks and other written state.

On a cluster the shared folder comes from ``spark.checkpoint.dir``.  Only when
the session has none (a local session, as in tests) is a private folder made
under the system temporary directory; on a non-local master a missing setting
is an error, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job state, read from the session."""
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="reviewpulse-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd-checkpoints")
    return _LOCAL_ROOTS[app]


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared root; ``fresh`` adds a unique run folder."""
    segs = [shared_root(spark), "reviewpulse", *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Used for configuration tables (scrape targets, rules) joined to large data.
    Beyond the bound the plain DataFrame is returned and Spark picks a shuffle
    join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_config(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a configuration table whose rows compile into expressions.

    Rule and filter tables are compiled into column expressions on the driver;
    they are configuration, not data, and the bound is enforced here.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"configuration table holds more than {max_rows} rows")
    return rows
