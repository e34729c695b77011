"""Comparing the members of groups pairwise, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable

#: Members that a task compares with as many others at a time.
TILE_MEMBERS = 2000


def tiled(members: DataFrame, group: str, member: str, tile_members: int = TILE_MEMBERS,
          rows_per_task: int = 20_000) -> DataFrame:
    """``members`` with ``part``, ``row_tile``, ``column_tile`` and ``task``, so that each pair of a group meets once.

    A group of more than ``tile_members`` is cut into parts by a hash of the member; its parts meet
    two by two in tiles, for which its rows are repeated once per part. Rows of a tile have the same
    ``task``; group by that column to compare them.
    """
    members = reliable(members)
    sizes = members.groupBy(group).count().where(F.col("count") > tile_members)
    parts = sizes.select(F.col(group).alias("large"), F.ceil(F.col("count") / tile_members).cast("int").alias("parts"))
    n_tasks = max(1, members.count() // rows_per_task)
    n = F.coalesce("parts", F.lit(1))
    return (members.join(parts, F.col(group) == F.col("large"), "left")
            .withColumn("part", F.pmod(F.xxhash64(F.col(member)), n).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("row_tile", F.least("part", "other")).withColumn("column_tile", F.greatest("part", "other"))
            .withColumn("task", F.pmod(F.xxhash64(group, "row_tile", "column_tile"), F.lit(n_tasks)))
            .drop("large", "parts", "other"))
