"""Spelling variants: words that differ from a far more frequent word by one letter.

Letters are hashed to a few symbols, which makes short reduced words. Each word generates the reduced
words one edit away from its own; those that occur in the reduced vocabulary lead to candidates, and
the original strings decide. A few symbols keep the neighbourhoods small, and the join on reduced
words keeps words apart that share too little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewpulse.llm.common import id_and_text, reliable

#: Letters of a word: the Latin alphabet and its accented letters.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as frequent as a variant its usual form is.
FORM_RATIO = 10
#: Symbols that letters are hashed to. More symbols make more neighbours and fewer false candidates.
SYMBOLS = 8

#: Characters of a text and rows of a result that a task holds at a time.
_SLICE_CHARS, _SLICE_ROWS = 1_000_000, 200_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15


def letter_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``word`` and ``n``: how often each maximal run of letters occurs in a document.

    Only A to Z are lower-cased. Runs of fewer than ``least_letters`` are left out; a null or empty text has
    none. Rows that repeat an id are counted one by one. Other columns are not read.
    """
    found = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall
    gap = re.compile(f"[^{LETTERS}]")

    def slices(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = gap.search(text, start + _SLICE_CHARS)
            end = cut.start() if cut else len(text)
            yield text[start:end].encode().translate(_LOWER).decode()
            start = end

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, words, counts = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = Counter()
                for part in slices(text):
                    own.update(found(part))
                ids += [doc_id] * len(own)
                words += own.keys()
                counts += own.values()
                if len(words) > _SLICE_ROWS:
                    yield pd.DataFrame({"doc_id": ids, "word": words, "n": counts}, dtype=object)
                    ids, words, counts = [], [], []
        yield pd.DataFrame({"doc_id": ids, "word": words, "n": counts}, dtype=object)

    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, word string, n long")


def reduced_keys(words: list[str], symbols: int = SYMBOLS) -> list[np.ndarray]:
    """For words of one length: the key of each one's reduced word, then the keys of the neighbours that it generates.

    Neighbours have one symbol less, or a greater symbol in one place. The rest of the neighbourhood would
    lead to the same pairs again, from their other word.
    """
    size = len(words[0])
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size) % symbols
    symbol = code.astype(np.uint64) + np.uint64(1)
    power = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
    here, moved = symbol * power[:size], np.zeros_like(symbol)
    moved[:, 1:] = symbol[:, 1:] * power[:size - 1]
    own = here.sum(axis=1, keepdims=True)
    # Taking any symbol out of a run of equal ones gives the same word.
    shorter = own * 0 + np.cumsum(here, axis=1) - here + moved.sum(axis=1, keepdims=True) - np.cumsum(moved, axis=1)
    first = np.c_[np.ones(len(words), bool), code[:, 1:] != code[:, :-1]]
    greater = np.arange(1, symbols, dtype=np.uint64)
    changed = own[:, :, None] + greater * power[:size, None]
    allowed = code[:, :, None] + greater < symbols
    keys = np.c_[own, shorter, changed.reshape(len(words), -1)].view(np.int64)
    chosen = np.c_[np.ones(len(words), bool), first, allowed.reshape(len(words), -1)]
    ends = np.cumsum(chosen.sum(axis=1))
    return np.split(keys[chosen], ends[:-1])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys_of(words: pd.Series) -> pd.Series:
    out = pd.Series(index=words.index, dtype=object)
    for size, some in words.groupby(words.str.len()):
        step = max(1, _SLICE_ROWS // max(1, size))
        keys = [k for i in range(0, len(some), step) for k in reduced_keys(some.iloc[i:i + step].tolist())] if size else [
            np.zeros(1, np.int64)] * len(some)
        out.loc[some.index] = pd.Series(keys, index=some.index, dtype=object)
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of different words that one inserted, deleted or replaced letter tells apart.

    ``words`` has distinct strings in ``word`` and their counts in ``n``. Returns ``word``, ``near`` and ``near_n``, with
    a row for both directions of each pair.
    """
    keyed = words.select("word", "n", _keys_of("word").alias("keys"))
    generated = keyed.select("word", "n", F.posexplode("keys").alias("place", "key"))
    reduced = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("keys")[0].alias("key"))
    # Words with the same reduced word generate each other; the smaller one counts.
    pairs = generated.join(reduced.hint("shuffle_hash"), "key").where(
        ((F.col("place") > 0) | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word of ``forms`` (``word``, ``form``).

    Each step doubles the part of a chain that is behind; counts grow along a chain, so it is short and has an end.
    """
    reached = reliable(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = reliable(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(runs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every word with its usual form.

    ``runs`` has words in ``word`` and how often each row counts in ``n``, as ``letter_runs`` returns them. Words of
    fewer than ``least_letters`` or ``least_count`` occurrences are left out, as are nulls. A word's form is its most
    frequent near word (of equal ones the first in code-point order), if that has at least ``form_ratio`` times its
    occurrences. Returns ``word``, ``form``, ``root`` (where following forms ends; the word itself without a form),
    ``n``, ``n_near`` and ``form_n``.
    """
    words = reliable(runs.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= least_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    has_form = -F.col("best.rank") >= form_ratio * F.col("n")
    formed = reliable(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
