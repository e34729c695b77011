"""Packing tokenised documents into training sequences of one length.

Documents are cut into whole windows and a rest. A task collects rests and fills windows with them by
minimum bin slack: a subset-sum search over the lengths at hand, with sums as the bits of one number,
finds the choice that comes closest to the window's length. Everything happens where the documents are
read: nothing is shuffled, and a lost task repeats only its own documents.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import id_and_text

WINDOW, END_ID = 2048, 1
#: Words are split by this pattern where no two spaces meet.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""

#: Tokens of rests that a task collects before it fills windows.
ROUND_TOKENS = 4_000_000
#: At the end of a task a sequence may lack this many tokens; a shorter one is cut to powers of two.
SPARE = 32

#: Unicode white space.
_SPACE = re.escape("".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 0x1C <= ord(c) <= 0x1F))


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file, by default the English one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TextEncoder:
    """Token ids of texts, as the usual split pattern of byte-level vocabularies gives them.

    That pattern looks ahead only to leave the last of several spaces to the next word. Such spaces are cut out
    first, so that the rest can be split without looking ahead, which is far faster. Control strings in a text are
    ordinary text.
    """

    _gaps = re.compile(rf"[{_SPACE}]{{2,}}").finditer

    def __init__(self, ranks: dict[bytes, int]):
        self._words, self._spaces = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (WORD_PATTERN, r"\s+"))

    def ids(self, text: str) -> list[int]:
        out, start = [], 0
        for gap in self._gaps(text):
            end = gap.end() - (gap.end() < len(text))
            out += self._words(text[start:gap.start()]) + self._spaces(text[gap.start():end])
            start = end
        return out + self._words(text[start:])


def closest_fill(counts: Sequence[int], present: int, room: int) -> Counter:
    """Which lengths, and how many of each, add up to the most that fits into ``room``.

    ``counts`` tells how many there are of each length; the bits of ``present`` are the lengths to choose from. Bit s of
    ``sums`` is set when a choice of the lengths seen so far adds up to s; walking back through the steps tells which.
    """
    sums, steps = 1, []
    within = (1 << room + 1) - 1
    lengths = present & within
    while lengths and not sums >> room:
        length = lengths.bit_length() - 1
        lengths ^= 1 << length
        left, many = min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            steps.append((length, many, sums))
            sums |= sums << length * many & within
            left, many = left - many, many * 2
    total, chosen = sums.bit_length() - 1, Counter()
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            total -= length * many
            chosen[length] += many
    return chosen


def fillings(counts: Sequence[int], window: int) -> Iterator[tuple[Counter, int]]:
    """Choices of lengths that fill windows, each with the number of windows that it fills, until no length is left.

    ``counts`` has the number of rests of each length below ``window``, from 0. A window takes the longest rest and
    then what fits best beside it.
    """
    left = list(counts)
    present = sum(1 << k for k, n in enumerate(left) if n and k)
    while present:
        longest = present.bit_length() - 1
        left[longest] -= 1
        choice = closest_fill(left, present if left[longest] else present ^ 1 << longest, window - longest)
        left[longest] += 1
        choice[longest] += 1
        times = min(left[k] // n for k, n in choice.items())
        for k, n in choice.items():
            left[k] -= n * times
            if not left[k]:
                present ^= 1 << k
        yield choice, times


def power_cuts(length: int, window: int, spare: int) -> list[int]:
    """Lengths of the sequences that tokens too few for a window make: powers of two need no padding."""
    out = []
    while length:
        out.append(length if window - length <= spare else 1 << length.bit_length() - 1)
        length -= out[-1]
    return out


class _Packer:
    """Pieces of the documents of one task: ``(doc_id, start, ids, doc_tokens)`` by length, until they fill windows."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id, self.held = window, first_id, 0
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.out: list[tuple] = []

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.out.append((doc_id, start, ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.window):
            piece = doc_id, start, ids[start:start + self.window], len(ids)
            if len(piece[2]) == self.window:
                self._sequence([piece])
            else:
                self.rests[len(piece[2])].append(piece)
                self.held += len(piece[2])

    def fill(self, spare: int = 0) -> None:
        """Pack all rests that fill windows but for ``spare`` tokens; the others stay."""
        short = []
        for choice, times in fillings([len(self.rests.get(k, ())) for k in range(self.window)], self.window):
            full = self.window - sum(k * n for k, n in choice.items()) <= spare
            for _ in range(times):
                pieces = [self.rests[k].pop() for k, n in sorted(choice.items(), reverse=True) for _ in range(n)]
                if full:
                    self._sequence(pieces)
                else:
                    short += pieces
        self.held = 0
        for piece in short:
            self.rests[len(piece[2])].append(piece)
            self.held += len(piece[2])

    def finish(self) -> None:
        """Pack everything: what fills no window is laid end to end and cut."""
        self.fill(SPARE)
        rest = [piece for length in sorted(self.rests, reverse=True) for piece in self.rests[length]]
        whole, part = divmod(self.held, self.window)
        for room in [self.window] * whole + power_cuts(part, self.window, SPARE):
            pieces = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                pieces.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._sequence(pieces)

    def rows(self) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"], dtype=object)


def packed_sequences(docs: DataFrame, ranks: dict[bytes, int], window: int = WINDOW, end_id: int = END_ID,
                     round_tokens: int = ROUND_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training sequences of at most ``window`` tokens from all documents, one row for each piece of a document.

    A document is the tokens of its whole text and then ``end_id``; a null or empty text is ``end_id`` alone. Rows that
    repeat an id or a text are packed one by one. Returns ``doc_id``, ``start`` (the document's tokens before the piece),
    ``ids`` (unsigned little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` (unique, with gaps) and ``offset`` in
    the sequence. Most documents shorter than a window stay whole; at the end of a task some are cut. Sequences are full, but
    for the last ones of a task: these lack at most ``SPARE`` tokens, or are as long as a power of two. Other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = TextEncoder(ranks), _Packer(window, TaskContext.get().partitionId() << 40)
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encoder.ids(text) + [end_id], "<u4")
                packer.add(doc_id, ids)
                size += len(ids)
                if packer.held > round_tokens:
                    packer.fill()
                if size > round_tokens:
                    yield packer.rows()
                    size = 0
        packer.finish()
        yield packer.rows()

    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        run, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces of ``packed_sequences`` with the length and CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
