"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs, digits, address schemes and
words that announce an identifier. A small parser for each kind of anchor then looks to both sides for
the borders of the value and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.common import id_and_text

#: Kinds that have a fixed pattern, in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that only an anchor announces.
CUED_KINDS = ("url", "account")
KINDS = BASE_KINDS + CUED_KINDS

SCHEMES = ("http://", "https://", "ftp://")
CUES = ("iban", "account", "acct", "passport", "ssn", "konto", "cuenta", "compte")
#: The most digits of an account number, and the most characters from the start of a cue to its number.
ACCOUNT_DIGITS, CUE_GAP = 34, 24

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"'\x60|{}\\^]+")
_ACCOUNT = re.compile(r"[\s:#.=-]{0,3}(?:(?:no|nr|number)[\s:#.=-]{1,3})?([A-Z]{0,2}[0-9][A-Z0-9]*(?:[\x20-][A-Z0-9]*[0-9][A-Z0-9]*)*)", re.I)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _count_digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def anchor_automaton() -> ahocorasick.Automaton:
    """Anchors by their last character's place: the kind of parser and the anchor's length."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("@", 1))
    found.add_word("+", ("+", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in ``text``, by kind and start; ends are exclusive.

    Matches of a kind never overlap, the leftmost wins, and a match that fails its check still uses
    up its characters.
    """
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    used = dict.fromkeys((*KINDS, "phone"), 0)
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= used["ip"] and (m := _IP.match(text, at)):
                used["ip"] = m.end()
                if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split(".")):
                    spans["ip"].append(m.span())
            elif at >= used["ip"]:
                # No address starts in this run of digits, so none starts at its other digits either.
                used["ip"] = _digits_end(text, at)
            if at >= used["card"] and (m := _DIGIT_GROUPS.match(text, at)):
                used["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "@":
            start = at
            while start > used["email"] and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                used["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= used["phone"] and (m := _PHONE.match(text, at)):
                used["phone"] = m.end()
                if 9 <= _count_digits(m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "scheme":
            if at >= used["url"] and (m := _URL.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)]"))
                if end > last + 1:
                    used["url"] = end
                    spans["url"].append((at, end))
        elif at >= used["account"] and not text[at - 1:at].isalnum() and (m := _ACCOUNT.match(text, last + 1)):
            n = _count_digits(m[1])
            if 6 <= n <= ACCOUNT_DIGITS:
                used["account"] = m.end(1)
                spans["account"].append(m.span(1))
            elif n > ACCOUNT_DIGITS:
                # A cue inside has the same end, so its number is short enough only near that end.
                used["account"] = _last_digits(text, m.end(1), ACCOUNT_DIGITS) - CUE_GAP
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


_NUMBER = re.compile(r"[0-9]+")


def _last_digits(text: str, end: int, count: int) -> int:
    """Where the last ``count`` digits before ``end`` begin."""
    while count:
        end -= 1
        count -= "0" <= text[end] <= "9"
    return end


def _digits_end(text: str, at: int) -> int:
    return _NUMBER.match(text, at).end()


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    A row for each row of ``docs``; the array is empty for null and empty texts and where nothing is
    found. Other columns are not read.
    """
    texts = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = anchor_automaton()
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, anchors)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def span_report(spans: DataFrame) -> DataFrame:
    """Number of spans of each fixed kind, a digest of those spans, and all spans as ``kind:start:end``."""
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long").alias(f"n_{k}")
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return spans.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
