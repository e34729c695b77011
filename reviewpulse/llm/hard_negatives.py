"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors lie in columns, one for each dimension. A scan reads the columns in the order of the anchor's
largest components. What the columns not yet read can still add lies between the sums of their smallest
and largest contributions; rows that these bounds rule out leave the candidates before the next column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.llm.common import reliable

POSITIVES, NEGATIVES = 5, 3
#: A hard negative's score is between these percentages of the positive's.
SHARES = (50, 95)
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256

#: Vectors and anchors that a task compares at a time, and dimensions that it reads between two cuts.
TILE_ROWS, TILE_ANCHORS, STEP = 5_000, 2_000, 8
_ANY = (-(1 << 62), 1 << 62)


def whole_vectors(vectors: DataFrame, anchors: Column, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``row``, ``id``, ``label``, ``anchor`` and ``parts``, the components as whole numbers, of all usable rows."""
    vector = vectors[vector_col]
    most = F.lit(2.0 ** 28) / F.sqrt(F.greatest(F.size(vector), F.lit(1)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < most, F.lit(False)))
    return vectors.where(vectors[label_col].isNotNull() & vector.isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), vectors[id_col].alias("id"), vectors[label_col].alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), whole.alias("parts"))


def _in_reach(low: np.ndarray, high: np.ndarray, first: int, last: int, k: int) -> np.ndarray:
    """Which rows can still be among the ``k`` highest scores from ``first`` to ``last``."""
    may = (high >= first) & (low <= last)
    sure = low[may & (low >= first) & (high <= last)]
    return may & (high >= np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) >= k else may


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, rows: np.ndarray,
                  windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` of ``rows`` with the highest scores in it, and these scores.

    ``least`` and ``most`` are the columns' smallest and largest values. Of equal scores, earlier rows come first.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor[order] * least[order], anchor[order] * most[order]], axis=0)
    low_rest, high_rest = np.c_[np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [0, 0]]
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        read = order[start:start + STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, rows)]
        at = start + len(read)
        needed = np.zeros(len(rows), bool)
        for first, last in windows:
            needed |= _in_reach(scores + low_rest[at], scores + high_rest[at], first, last, k)
        rows, scores = rows[needed], scores[needed]
    out = []
    for first, last in windows:
        inside = np.flatnonzero((scores >= first) & (scores <= last))
        best = inside[np.argsort(-scores[inside], kind="stable")[:k]]
        out.append((rows[best], scores[best]))
    return out


def _scan_tiles(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Best rows of each tile for each anchor and window: ``anchor_row``, ``place`` of the window, ``row``, ``id``, ``score``.

    ``anchors`` has ``windows``, an array of lowest and highest scores. Each tile of rows meets each tile of anchors once.
    """
    n_rows = max(1, -(-rows.count() // TILE_ROWS))
    n_anchors = max(1, -(-anchors.count() // TILE_ANCHORS))
    tile = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", tile(n_rows).alias("row_tile"), every(n_anchors).alias("anchor_tile"))
    right = anchors.select("*", tile(n_anchors).alias("anchor_tile"), every(n_rows).alias("row_tile"))

    def scan(some: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        some = some.sort_values(["id", "row"], ignore_index=True)
        own_by_size = dict(list(own.groupby(own["parts"].map(len))))
        for size, part in some.groupby(some["parts"].map(len)):
            columns = np.stack(list(part["parts"])).astype(np.int64).T.copy()
            numbers, labels, ids = part["row"].to_numpy(), part["label"].to_numpy(), part["id"].to_numpy()
            least, most = columns.min(axis=1), columns.max(axis=1)
            for one in own_by_size.get(size, own[:0]).itertuples():
                rows = np.flatnonzero(((labels == one.label) == same_label) & (numbers != one.row))
                windows = [(w["first"], w["last"]) for w in one.windows]
                best = vertical_scan(np.asarray(one.parts, np.int64), columns, least, most, rows, windows, k)
                for place, (at, scores) in enumerate(best):
                    found += zip([one.row] * k, [place] * k, numbers[at], ids[at], scores)
        return pd.DataFrame(found, columns=["anchor_row", "place", "row", "id", "score"], dtype=object)

    kind = rows.schema["id"].dataType.simpleString()
    best = left.groupBy("row_tile", "anchor_tile").cogroup(right.groupBy("row_tile", "anchor_tile")).applyInPandas(
        scan, f"anchor_row long, place int, row long, id {kind}, score long")
    order = Window.partitionBy("anchor_row", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES, scale: int = SCALE, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest ``negatives`` for each anchor and each of its ``positives``.

    ``anchors`` is a condition on ``vectors``. A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down; higher scores come first, of equal ones the smaller id. Positives are an
    anchor's first other rows of its label. Negatives are the first rows of other labels whose score is within ``shares``
    percent of the positive's. Fewer are returned if there are no more. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label or vector take no part, nor do those with a null or non-finite component, or one so large that
    scores could exceed a long. Only vectors of equal length are compared. Rows that repeat an id are rows of their own.
    Other columns are not read.
    """
    rows = reliable(whole_vectors(vectors, anchors, scale, id_col, vector_col, label_col))
    chosen = rows.where("anchor")
    window = "struct(cast({} as long) as first, cast({} as long) as last)"
    near = reliable(_scan_tiles(rows, chosen.withColumn("windows", F.expr(f"array({window.format(*_ANY)})")), True, positives))
    # From the lower share, rounded up, to the higher one; no score is between the shares of a negative one.
    bounds = F.expr(window.format(f"if(score < 0, 1, (score * {shares[0]} + 99) div 100)",
                                  f"if(score < 0, 0, score * {shares[1]} div 100)"))
    places = near.groupBy("anchor_row").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), bounds.alias("bounds")))).alias("near"))
    asked = reliable(chosen.join(places, F.col("row") == F.col("anchor_row")).drop("anchor_row")
                     .withColumn("windows", F.col("near.bounds")))
    hard = _scan_tiles(rows, asked.drop("near"), False, negatives)
    return hard.join(asked.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"), "near"), "anchor_row").select(
        "anchor_id", F.col("near")[F.col("place")]["positive_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("near")[F.col("place")]["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
