"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction on the sphere; it takes every vector whose inner product with it exceeds a
threshold. The directions form a product code: each is one code vector for the first half of the
coordinates and one for the second. So all directions that a vector exceeds can be listed from two
short lists of half scores. Vectors that share a filter are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable
from reviewpulse.llm.components import connected_components
from reviewpulse.llm.tiles import tiled

COSINE = 0.9
#: Filters that take a vector on average. Of these, vectors at cosine 0.9 share about half.
FILTERS_PER_VECTOR = 20
#: A vector that exceeds fewer filters takes its best ones, down to this number, by a lower threshold of its own.
LEAST_FILTERS = 16
#: Vectors that a filter takes on average, at any number of vectors.
FILTER_MEMBERS = 64


def cap_threshold(share: float, size: int) -> float:
    """The inner product with a direction that this share of all unit vectors exceeds."""
    grid = np.linspace(-1, 1, 200_001)
    density = np.maximum(1 - grid ** 2, 0) ** ((size - 3) / 2) if size > 3 else np.ones_like(grid)
    above = density[::-1].cumsum()[::-1] / density.sum()
    return float(grid[np.searchsorted(-above, -share)])


def half_codes(size: int, n_codes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Code vectors for both halves of the coordinates; any two of them make one unit vector."""
    rng = np.random.default_rng((seed, size))
    halves = []
    for width in (size - size // 2, size // 2):
        codes = rng.standard_normal((n_codes, width))
        halves.append(codes / np.maximum(np.linalg.norm(codes, axis=1, keepdims=True), 1e-12) * np.sqrt(width / size))
    return halves[0], halves[1]


def exceeded(unit: np.ndarray, codes: tuple[np.ndarray, np.ndarray], threshold: float) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters that it exceeds, in order."""
    width = codes[0].shape[1]
    first, second, out = unit[:, :width] @ codes[0].T, unit[:, width:] @ codes[1].T, []
    for one, two in zip(first, second):
        own, found = threshold, np.empty(0, np.int64)
        while len(found) < min(LEAST_FILTERS, len(one) * len(two)):
            i, j = np.flatnonzero(one >= own - two.max()), np.flatnonzero(two >= own - one.max())
            at, other = np.nonzero(one[i, None] + two[j] >= own)
            found, own = np.sort(i[at] * len(two) + j[other]), own - 0.02
        out.append(found)
    return out


def _distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = vectors[vector_col]
    norm = F.aggregate(vector.cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    return vectors.select(vectors[id_col].alias("vec_id"), F.when(usable, vector).alias("vector")).select(
        "vec_id", "vector", F.when(F.col("vector").isNotNull(), F.struct(
            F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), "vector").alias("two"))).alias("digest"))


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, filters_per_vector: int = FILTERS_PER_VECTOR,
                   seed: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """How many others each vector links with, and its group.

    Vectors of the same length link when their cosine is at least ``cosine``. Returns a row for each
    row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links lead to,
    its own included) and ``kept`` (whether that is its own id). Null and zero vectors, and those with
    null or non-finite components, link with nothing. Equal vectors are compared once, as one; rows
    that repeat an id count as vectors of their own. Other columns are not read.
    """
    rows = reliable(_distinct_vectors(vectors, id_col, vector_col))
    distinct = reliable(rows.where("digest is not null").groupBy("digest")
                        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    share = min(0.01, FILTER_MEMBERS / max(1, distinct.count()))
    n_codes = int(np.ceil(np.sqrt(filters_per_vector / share)))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, tuple] = {}
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].map(len)):
                if size not in codes:
                    codes[size] = half_codes(size, n_codes, seed), cap_threshold(share, size)
                yield some.assign(size=size, filters=exceeded(_unit(some["vector"]), *codes[size]))

    kind = rows.schema["vec_id"].dataType.simpleString()
    component = rows.schema["vector"].dataType.simpleString()
    decoded = distinct.drop("digest").mapInPandas(
        decode, f"rep {kind}, copies long, vector {component}, size int, filters array<long>")
    decoded = reliable(decoded)
    members = decoded.select("rep", F.explode("filters").alias("filter"), "size").select(
        F.struct("size", "filter").alias("cap"), "rep")
    tiles = tiled(members, "cap", "rep").join(decoded.drop("size"), "rep").select(
        "task", F.xxhash64("cap").alias("cap_id"), F.col("cap.filter").alias("filter"), "part", "row_tile", "column_tile",
        "rep", "copies", "vector", "filters")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_linked_in_tile(rows.iloc[i], row, column, cosine)
                 for (_, row, column), i in rows.groupby(["cap_id", "row_tile", "column_tile"]).indices.items() if len(i) > 1]
        return pd.concat(found or [pd.DataFrame({"rep": [], "links": [], "least": []})])

    found = reliable(tiles.groupBy("task").applyInPandas(compare, f"rep {kind}, links long, least {kind}"))
    groups = connected_components(found.select("rep", "least"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (distinct.select("digest", "rep", "copies").join(links, "rep", "left")
               .join(groups, F.col("rep") == F.col("node"), "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                       F.coalesce("component", F.col("rep")).alias("component")))
    own = F.coalesce("component", F.col("vec_id"))
    return rows.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"))


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors at length one, in double precision."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _linked_in_tile(tile: pd.DataFrame, row: int, column: int, cosine: float) -> pd.DataFrame:
    """For each member with links: those that no smaller filter shows too, and the smallest id in reach."""
    part = tile["part"].to_numpy()
    one, two = np.flatnonzero(part == row), np.flatnonzero(part == column)
    if not len(one) or not len(two):
        return pd.DataFrame({"rep": [], "links": [], "least": []})
    unit = _unit(tile["vector"])
    near = unit[one] @ unit[two].T >= cosine
    if row == column:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    if not len(i):
        return pd.DataFrame({"rep": [], "links": [], "least": []})
    # A pair counts only in the smallest filter that both exceed.
    at = tile["filter"].iloc[0]
    linked = np.union1d(one[i], two[j])
    smaller = [f[f < at] for f in tile["filters"].iloc[linked]]
    names, place = np.unique(np.concatenate(smaller), return_inverse=True)
    has = np.zeros((len(tile), len(names)), np.float32)
    has[np.repeat(linked, [len(f) for f in smaller]), place] = 1
    first = near & (has[one] @ has[two].T == 0)
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    links[one] += first @ copies[two]
    if row != column:
        links[two] += first.T @ copies[one]
    ids = tile["rep"].to_numpy()
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, one[i], before[two[j]])
        np.minimum.at(least, two[j], before[one[i]])
    return pd.DataFrame({"rep": ids[linked], "links": links[linked], "least": least[linked]})
