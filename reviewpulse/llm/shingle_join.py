"""Jaccard similarity join of documents on word n-grams.

Documents with equal sets of n-grams form a class, and only classes are compared. Two sets can reach
the threshold only if they share one of their rarest n-grams, the prefix, so the join is on these.
Links are searched in two rounds that together test every pair that could be linked:

1. In each list of classes that share a prefix n-gram, the class that shares most n-grams with others
   is the hub. All members are verified against it. This joins most of a large group of copies.
2. Of the other pairs, only those that are not yet in one component can matter.

Before a pair is verified, it passes filters that no linked pair fails: on the lengths, on the places
of a shared n-gram in both sets, on the number of shared prefix n-grams, and on the profiles, which
count the n-grams of a set by hash range and so bound what two suffixes can share. Each pair that is left is verified once, on whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import (WORDS, checked_broadcast, chosen_rows, drop_kept, id_and_text, release_memory,
                                    reliable)
from reviewpulse.llm.components import connected_components
from reviewpulse.llm.tiles import tiled

SHINGLE_WORDS = 5
#: The least similarity of linked documents, as a fraction.
SIMILARITY = (75, 100)
#: Counters of the frequency sketch, as a power of two. It only orders n-grams, so it never changes a result.
SKETCH_BITS = 18
_SLICES = 64
#: Texts, and classes with their prefixes, that a task unpacks at a time.
TEXTS, CLASSES = 500, 2_000
#: Hash ranges of a set's profile.
PROFILE_BINS = 128

_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # an odd number with mixed bits, to spread hashes


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of ``text``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of
    fewer words is one n-gram; a text without words has none.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTOR + hashes[i:len(hashes) - width + 1 + i]
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * _FACTOR)


def least_overlap(n: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """N-grams that a set of ``n`` shares at least with any set that is similar enough."""
    return -(-n * similarity[0] // similarity[1])


def profile(found: np.ndarray) -> bytes:
    """Number of n-grams in each hash range, as compressed 32-bit integers."""
    counts = np.bincount((found % np.uint64(PROFILE_BINS)).astype(np.int64), minlength=PROFILE_BINS)
    return zlib.compress(counts.astype(np.int32).tobytes(), 1)


def most_common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The most n-grams that sets with these profiles can share."""
    return np.minimum(one, two).sum(axis=-1)


def as_profiles(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, column)), np.int32).reshape(-1, PROFILE_BINS)


def ngram_frequencies(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = SKETCH_BITS) -> np.ndarray:
    """Documents that hold an n-gram of each hash range, counted over all of ``docs``. Its size is fixed."""
    shift, width = np.uint64(64 - bits), (1 << bits) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                found = [shingles(t, words) for t in batch.slice(start, TEXTS)["text"].to_pylist()]
                total += np.bincount((np.concatenate(found) >> shift).astype(np.int64), minlength=1 << bits)
        yield pa.record_batch({"part": pa.array(range(_SLICES), pa.int32()),
                               "counts": pa.array(list(total.reshape(_SLICES, width)), pa.list_(pa.int64()))})
        release_memory()

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "counts": [np.sum(list(parts["counts"]), axis=0)]})

    schema = "part int, counts array<long>"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    out = np.zeros((_SLICES, width), np.int64)
    for row in rows:
        out[row["part"]] = row["counts"]
    return out.ravel()


def shingle_sets(docs: DataFrame, frequencies: np.ndarray, words: int, similarity: tuple[int, int]) -> DataFrame:
    """``doc_id``, ``class`` (a hash of the whole set), ``n_shingles``, ``prefix`` (its rarest n-grams), ``profile``."""
    shift = np.uint64(64 - (len(frequencies) - 1).bit_length())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part, rows = batch.slice(start, TEXTS), []
                for text in part["text"].to_pylist():
                    found = shingles(text, words)
                    n = len(found)
                    order = np.lexsort((found, frequencies[(found >> shift).astype(np.int64)]))
                    rows.append((xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), n,
                                 found[order[:n - least_overlap(n, similarity) + 1 if n else 0]].view(np.int64),
                                 profile(found)))
                kinds = {"class": pa.int64(), "n_shingles": pa.int64(), "prefix": pa.list_(pa.int64()), "profile": pa.binary()}
                yield pa.record_batch({"doc_id": part["doc_id"]}
                                      | {name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*rows))})
        release_memory()

    return docs.mapInArrow(run, f"doc_id {kind}, class long, n_shingles long, prefix array<long>, profile binary")


def _row_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of each class in a batch, a few at a time, as every n-gram of a slice takes several numbers in memory."""
    for batch in batches:
        batch = batch.drop_duplicates("class")
        for start in range(0, len(batch), CLASSES):
            yield batch.iloc[start:start + CLASSES]


def shared_prefixes(sets: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """``token``, ``class``, ``n`` and ``place``: the prefix n-grams that more than one class has, with the
    size of each such class and the n-gram's place in its order.

    Tasks exchange arrays, not a row for each n-gram; each first drops its own copies.
    """
    entries = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0
    n_tasks = max(8, entries // rows_per_task)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _row_slices(batches):
            sizes = batch["prefix"].map(len).to_numpy()
            if not sizes.sum():
                continue
            tokens = np.concatenate(list(batch["prefix"]))
            task = tokens.view(np.uint64) % np.uint64(n_tasks)
            order = np.argsort(task, kind="stable")
            cuts = np.flatnonzero(np.diff(task[order])) + 1
            columns = {"token": tokens, "class": np.repeat(batch["class"].to_numpy(), sizes),
                       "n": np.repeat(batch["n_shingles"].to_numpy(), sizes),
                       "place": np.concatenate([np.arange(k) for k in sizes])}
            yield pd.DataFrame({"task": task[order][np.r_[0, cuts]].astype(np.int64)}
                               | {k: np.split(v[order], cuts) for k, v in columns.items()})

    def match(parts: pd.DataFrame) -> pd.DataFrame:
        whole = lambda column: np.concatenate(list(parts[column]))
        token, owner = whole("token"), whole("class")
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        first = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])]
        order, token, owner = order[first], token[first], owner[first]
        same = np.r_[False, token[1:] == token[:-1], False]
        shared = same[1:] | same[:-1]
        found = pd.DataFrame({"token": token[shared], "class": owner[shared]}
                             | {k: whole(k)[order[shared]] for k in ("n", "place")})
        del token, owner, order
        release_memory()
        return found

    dealt = sets.select("class", "n_shingles", "prefix").mapInPandas(
        deal, "task long, token array<long>, class array<long>, n array<long>, place array<long>")
    return dealt.groupBy("task").applyInPandas(match, "token long, class long, n long, place long")


def verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """The pairs of classes (``a``, ``b``) whose whole texts are similar enough."""
    needed = pairs.select("a").union(pairs.select("b")).distinct().join(owners, F.col("a") == F.col("class"))
    needed = reliable(needed.select("class", F.col("owner_id")))
    texts = docs.join(checked_broadcast(needed), F.col("doc_id") == F.col("owner_id")).select("class", "text")
    side = lambda k: texts.select(F.col("class").alias(k), F.col("text").alias(f"text_{k}"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, one = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, one = a, shingles(text_a, words)
                two = shingles(text_b, words)
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(common * similarity[1] >= (len(one) + len(two) - common) * similarity[0])
            yield batch.loc[keep, ["a", "b"]]
        release_memory()

    return reliable(pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(check, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams.

    Two documents link when their sets have a Jaccard similarity of at least ``similarity``. Returns a
    row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    it reaches by links, itself included. Null and blank texts link with nothing. Equal sets always
    link, so repeated rows and texts share a component. Other columns of ``docs`` are not read.
    """
    texts = id_and_text(docs, id_col, text_col)
    sets = reliable(shingle_sets(texts, ngram_frequencies(texts, words), words, similarity))
    owners = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("owner_id"))
    shared = reliable(shared_prefixes(sets))

    # Round 1: each class against the hubs of its lists.
    low, high = similarity
    shares = reliable(shared.groupBy("class").agg(F.count("*").alias("shares"), F.collect_list("token").alias("tokens")))
    hubs = (shared.join(shares.drop("tokens"), "class").groupBy("token")
            .agg(F.max(F.struct("shares", "class", "n", "place")).alias("hub")))
    # A shared n-gram leaves only what stands before it in both sets, and what stands behind it in both.
    most = (1 + F.least("place", "hub.place")
            + F.least(F.col("n") - F.col("place"), F.col("hub.n") - F.col("hub.place")) - 1)
    cells = reliable(shared.join(hubs, "token")
                     .groupBy(F.col("hub.class").alias("hub"), "class")
                     .agg(F.min(most * (low + high) >= (F.col("n") + F.col("hub.n")) * low).alias("possible")))
    profiles = reliable(sets.select("class", "profile").join(checked_broadcast(shares.select("class")), "class", "left_semi")
                        .groupBy("class").agg(F.first("profile").alias("profile")).join(shares.drop("shares"), "class"))

    @F.pandas_udf("boolean")
    def allowed(a: pd.Series, b: pd.Series, common: pd.Series) -> pd.Series:
        one, two = as_profiles(a), as_profiles(b)
        n, m = one.sum(axis=1), two.sum(axis=1)
        behind = np.maximum(least_overlap(n, similarity), least_overlap(m, similarity)) - 1
        return pd.Series(np.minimum(most_common(one, two), common + behind) * (low + high) >= (n + m) * low)

    stars = reliable(cells.where(F.col("possible") & (F.col("hub") != F.col("class")))
                     .select(F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct()
                     .join(profiles.toDF("a", "profile_a", "tokens_a"), "a").join(profiles.toDF("b", "profile_b", "tokens_b"), "b")
                     .where(allowed("profile_a", "profile_b", F.size(F.array_intersect("tokens_a", "tokens_b"))))
                     .select("a", "b"))
    links = verified(stars, texts, owners, words, similarity)
    joined = connected_components(links)

    # Round 2: pairs of a cell that are still in different components.
    labelled = (cells.select("hub", "class").join(joined, F.col("class") == F.col("node"), "left")
                .select("hub", "class", F.coalesce("component", F.col("class")).alias("label")))
    mixed = labelled.groupBy("hub").agg(F.min("label").alias("l"), F.max("label").alias("m")).where("l < m")
    open_cells = labelled.join(mixed.select("hub"), "hub").join(profiles, "class")

    def cross(rows: pd.DataFrame) -> pd.DataFrame:
        found = _open_pairs(rows, similarity)
        release_memory()
        return found

    rest = tiled(open_cells, "hub", "class").groupBy("task").applyInPandas(cross, "a long, b long").distinct()
    more = verified(reliable(rest.join(stars, ["a", "b"], "left_anti")), texts, owners, words, similarity)
    final = connected_components(links.union(more))

    placed = (sets.select("doc_id", "class", "n_shingles").join(final, F.col("class") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("component", F.col("class")).alias("label")))
    least = placed.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("members"))
    found = least.where("members > 1").drop("members")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("least_id", F.col("doc_id"))).otherwise(F.col("doc_id"))
    return placed.join(found, "label", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def _open_pairs(rows: pd.DataFrame, similarity: tuple[int, int]) -> pd.DataFrame:
    """Pairs within each tile that are in different components and could still be similar enough."""
    low, high = similarity
    ids, labels, part = (rows[c].to_numpy() for c in ("class", "label", "part"))
    profiles = as_profiles(rows["profile"])
    sizes = profiles.sum(axis=1)
    tokens = rows["tokens"].to_numpy()
    behind = least_overlap(sizes, similarity) - 1  # n-grams behind the prefix
    one, two = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for (_, row, column), tile in rows.groupby(["hub", "row_tile", "column_tile"]).indices.items():
        mates = tile[part[tile] == column]
        prefixes = {i: set(tokens[i]) for i in tile}  # of one tile at a time: a set takes many times the room of its array
        for i in tile[part[tile] == row]:
            others = mates[(labels[mates] != labels[i]) & ((ids[mates] > ids[i]) | (row != column))]
            if len(others):
                needed = (sizes[others] + sizes[i]) * low
                could = most_common(profiles[others], profiles[i]) * (low + high) >= needed
                others, needed = others[could], needed[could]
                common = np.fromiter((len(prefixes[i] & prefixes[j]) for j in others), np.int64, len(others))
                could = (common + np.maximum(behind[others], behind[i])) * (low + high) >= needed
                two.append(ids[others[could]])
                one.append(np.full(len(two[-1]), ids[i]))
    a, b = np.concatenate(one), np.concatenate(two)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, also if ids are null or repeat; all columns stay.

    The row with the smallest id stays; a null id never wins against another.
    """
    key = lambda df: F.xxhash64(df[id_col], F.coalesce(df[text_col], F.lit("")))
    # Rows that repeat both id and text first become one, so that the key names a row.
    repeated = (docs.where(docs[text_col].rlike(WORDS)).groupBy(key(docs).alias("key")).agg(F.count("*").alias("copies"))
                .where("copies > 1").select("key", F.lit(True).alias("kept")))
    docs = chosen_rows(docs, key(docs), repeated)
    keyed = docs.select(key(docs).alias("doc_id"), docs[text_col].alias("text"))
    found = reliable(near_duplicates(keyed, **options).where("n_shingles > 0").select(F.col("doc_id").alias("key"), "component_id"))
    groups = reliable(found.where("key != component_id").select("component_id").distinct())
    members = reliable(found.join(checked_broadcast(groups), "component_id", "left_semi"))
    named = reliable(docs.select(key(docs).alias("key"), docs[id_col].alias("id")).join(checked_broadcast(members), "key"))
    least = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("least"))
    stays = reliable(least.select(F.col("least.key").alias("key")))
    gone = named.join(checked_broadcast(stays), "key", "left_anti").select("key", F.lit(False).alias("kept"))
    return chosen_rows(docs, key(docs), gone)
