"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A task keeps the words of its texts as rows (word, position, token), starting with one token per
byte. A recursive query joins neighbouring tokens with the merge table and contracts each word's
leftmost pair of least rank, until no pair is left. Decoding joins token ids with their bytes and
aggregates them in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import id_and_text, kept, release_memory

#: Words are split by this pattern and encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that a task encodes at a time, tokens that it decodes at a time, and words that it remembers.
SLICE_CHARS, SLICE_TOKENS, KEPT_WORDS = 700_000, 400_000, 200_000
#: From this length on, a word is first cut where no token could reach across. In parts that are still as
#: long, all equal pairs are contracted at once where the order can't matter.
LONG_WORD = 64

_STEP = """
with recursive state as (
  select word, pos, token, true as open from pieces
  union all
  select * from (
    with pair as (
      select *, lead(token) over (order by pos) as next_token, lead(word) over (order by pos) as next_word
      from state where open),
    best as (
      select p.word, min((m.merged << 32) | p.pos) as choice
      from pair p join merges m on m.pair = (p.token << 32) | p.next_token and p.next_word = p.word
      group by p.word),
    {hits}
    select word, pos, case when hit then choice >> 32 else token end, choice is not null
    from (select *, lag(hit, 1, false) over (order by pos) as gone from chosen)
    where not gone))
select word, token from state where not open order by pos"""

_LEFTMOST = """chosen as (
      select p.word, p.pos, p.token, b.choice, coalesce((b.choice & 4294967295) = p.pos, false) as hit
      from pair p left join best b using (word))"""

# Equal pairs can overlap only in a run of one token; there, every second pair counts.
_ALL_EQUAL = """same as (
      select p.word, p.pos, p.token, b.choice, row_number() over (order by p.pos) as row_no, coalesce(m.alone, true) as alone,
             coalesce(m.merged = b.choice >> 32 and p.next_word = p.word, false) as equal
      from pair p left join best b using (word) left join merges m on m.pair = (p.token << 32) | p.next_token),
    chosen as (
      select word, pos, token, choice,
             case when alone then equal and (row_no - max(case when equal then 0 else row_no end) over (order by pos)) % 2 = 1
                  else equal and (choice & 4294967295) = pos end as hit
      from same)"""

_DECODE = """
select t.doc, string_agg(v.piece, '' order by t.pos) as text
from tokens t join vocabulary v on v.token = t.token group by t.doc"""


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that makes a token: ``pair``, ``merged`` and ``alone``.

    ``alone`` tells that no merge of the new token has a lower rank than the token itself, so equal
    pairs of a word can be contracted in any order.
    """
    found = [(left, right, rank) for token, rank in ranks.items() for i in range(1, len(token))
             if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
    least: dict[int, int] = {}
    for left, right, rank in found:
        least[left], least[right] = min(least.get(left, rank), rank), min(least.get(right, rank), rank)
    return pa.table({"pair": pa.array([(left << 32) | right for left, right, _ in found], pa.int64()),
                     "merged": pa.array([rank for *_, rank in found], pa.int64()),
                     "alone": pa.array([least.get(rank, rank + 1) > rank for *_, rank in found], pa.bool_())})


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
    for name, table in tables.items():
        con.register("given", table)
        con.execute(f"create table {name} as select * from given")
        con.unregister("given")
    return con


class WordEncoder:
    """Encodes texts; each distinct word of a slice goes through DuckDB once."""

    _gap = re.compile(r"\s ")
    _cut = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._con = _database(merges=merge_table(ranks))
        self._ranks = ranks
        self._words = regex.compile(SPLIT_PATTERN).findall
        # Ids of " " + word by word, as int32 bytes; the older half goes when the newer one is full.
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    @cached_property
    def _beginnings(self) -> set[bytes]:
        """Beginnings of all tokens. Only long words need them."""
        return {token[:i] for token in self._ranks for i in range(2, len(token) + 1)}

    def _merge(self, words: list[str]) -> dict[str, bytes]:
        cut = {w: self._independent(w.encode()) for w in words if len(w) >= LONG_WORD}
        out = self._contract(_LEFTMOST, [w for w in words if w not in cut] if cut else words)
        if cut:
            parts = {p for found in cut.values() for p in found}
            ids = self._contract(_LEFTMOST, [p for p in parts if len(p) < LONG_WORD])
            ids |= self._contract(_ALL_EQUAL, [p for p in parts if len(p) >= LONG_WORD])
            out |= {w: b"".join([ids[p] for p in found]) for w, found in cut.items()}
        return out

    def _independent(self, word: bytes) -> list[bytes]:
        """A word cut wherever no token could reach across, so that its parts merge on their own."""
        found, start, reach = [], 0, 0
        for at in range(len(word)):
            if at >= reach and at > start:
                found.append(word[start:at])
                start = at
            end = at + 2
            while end <= len(word) and (part := word[at:end]) in self._beginnings:
                if end > reach and part in self._ranks:
                    reach = end
                end += 1
        return [*found, word[start:]]

    def _contract(self, hits: str, words: list[str] | list[bytes]) -> dict[str | bytes, bytes]:
        if not words:
            return {}
        coded = [w.encode() for w in words] if isinstance(words[0], str) else words
        lengths = np.array([len(c) for c in coded])
        tokens = self._bytes[np.frombuffer(b"".join(coded), dtype=np.uint8)]
        self._con.register("pieces", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
        done = self._con.sql(_STEP.format(hits=hits)).to_arrow_table()
        ends = np.cumsum(np.bincount(done["word"].to_numpy(), minlength=len(words))) * 4
        ids, start, out = done["token"].to_numpy().astype(np.int32).tobytes(), 0, {}
        for word, end in zip(words, ends.tolist()):
            out[word], start = ids[start:end], end
        return out

    def _parts(self, text: str) -> list[str]:
        """The text cut at single spaces that the split pattern always starts a word with."""
        return self._cut.split(text) if self._gap.search(text) else text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as int32 bytes."""
        cut = [self._parts(t) for t in texts]
        known = self._new
        missing = {p for parts in cut for p in parts[1:]}.difference(known)
        for part in [p for p in missing if p in self._old]:
            known[part] = self._old[part]
            missing.discard(part)
        split = {p: self._words(" " + p) for p in missing}
        heads = [self._words(parts[0]) for parts in cut]
        new = {w for words in (*split.values(), *heads) for w in words}
        ids = {w: known[w[1:]] for w in new if w[0] == " " and w[1:] in known}
        ids |= self._merge([w for w in new if w not in ids])
        for part, words in split.items():
            known[part] = b"".join([ids[w] for w in words])
        out = [b"".join([ids[w] for w in head]) + b"".join(map(known.__getitem__, parts[1:]))
               for head, parts in zip(heads, cut)]
        if len(known) > KEPT_WORDS:
            self._old, self._new = known, {}
        return out


def _digest(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


def _vocabulary(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    # One character for each byte, as DuckDB joins strings but not byte strings.
    return _database(vocabulary=pa.table({
        "token": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]}))


def _slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to about ``limit``; a larger item has its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _encoding(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of ``doc_id`` and ``text`` to batches of ``doc_id`` and ``ids``."""
    digest = _digest(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept("encode", digest, lambda: WordEncoder(ranks))
        for batch in batches:
            sizes = pa.compute.utf8_length(batch["text"]).to_pylist()
            for part in _slices(sizes, SLICE_CHARS):
                rows = batch.slice(part.start, part.stop - part.start)
                ids = encoder.encode(rows["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], _lists(ids)], names=["doc_id", "ids"])
        release_memory()

    return run


def _decoding(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of ``doc_id`` and ``ids`` to batches that also hold ``decoded``."""
    digest = _digest(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = kept("decode", digest, lambda: _vocabulary(ranks))
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch["ids"]), 0).to_pylist()
            for part in _slices(sizes, SLICE_TOKENS):
                rows = batch.slice(part.start, part.stop - part.start)
                ids = rows["ids"].flatten()
                con.register("tokens", pa.table({
                    "doc": np.repeat(np.arange(len(rows), dtype=np.int32), sizes[part]),
                    "pos": np.arange(len(ids), dtype=np.int64), "token": ids}))
                texts = dict(con.sql(_DECODE).fetchall())
                out = pa.array([texts.get(i, "").encode("latin-1") for i in range(len(rows))], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], out], names=["doc_id", "ids", "decoded"])

    return run


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text; an empty array for null and empty texts.

    No special tokens: their strings are ordinary text. A row for each row of ``docs``.
    """
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(_encoding(ranks), f"doc_id {_id_type(texts)}, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for; empty for a null or empty array."""
    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(_decoding(ranks), f"doc_id {_id_type(rows)}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``decode`` returns for the rows of ``encode``, with both in one Python process per task."""
    texts = id_and_text(docs, id_col, text_col)
    encoding, decoding = _encoding(ranks), _decoding(ranks)
    return texts.mapInArrow(lambda batches: decoding(encoding(batches)),
                            f"doc_id {_id_type(texts)}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and digests of the token ids of each text, and of the bytes decoded from them."""
    return round_trip(docs, ranks, id_col, text_col).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
