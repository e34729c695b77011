"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node that isn't the smallest.

    ``edges`` has two columns of one type, without nulls. Large-star and small-star steps take turns
    until every node points to its component's smallest one; a step only ever moves one row per edge.
    """
    one, other = edges.columns
    least, most = F.least(F.col(one), F.col(other)), F.greatest(F.col(one), F.col(other))
    links = reliable(edges.where(F.col(one) != F.col(other)).select(most.alias("u"), least.alias("v")).distinct())
    seen = None
    while (now := _state(links)) != seen:
        seen = now
        both = links.union(links.select(F.col("v"), F.col("u")))
        centre = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(centre, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = reliable(small.union(lowest).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
