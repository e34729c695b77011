"""Scalar column expressions: time arithmetic, text length, message keys, JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants with an optional fraction and a zone ('Z' or '+00:00').
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(num: Column, den: int) -> Column:
    """Integer quotient truncated toward zero, computed exactly on longs."""
    num = num.cast("long")
    return ((num - num % F.lit(den)) / F.lit(den)).cast("long")


def latency_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero; may be negative."""
    return trunc_div(F.unix_micros(col_of(end)) - F.unix_micros(col_of(start)), 1000)


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points, trailing spaces included."""
    return F.length(col_of(c))


def message_key(cols: list[str] | None = None) -> Column:
    """A message key: a random UUID text, or with ``cols`` a stable key hashed from them.

    Stable keys let a consumer drop at-least-once duplicates; both forms are JVM-side.
    """
    if not cols:
        return F.expr("uuid()")
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def stable_uuid(*cols: str | Column) -> Column:
    """A UUID text derived from ``cols``: the same inputs always give the same key.

    Built from a SHA-256 of the values with the version and variant digits set,
    so a recomputed or retried row keeps its key and consumers can drop
    redelivered copies by key.
    """
    h = F.sha2(F.concat_ws("\u0001", *[col_of(c).cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def iso_utc(c: str | Column) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds (``...T..:..:..mmmZ``), in any session zone."""
    shifted = F.to_utc_timestamp(col_of(c), F.current_timezone())
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def parse_instant(c: str | Column) -> Column:
    """An ISO-8601 text with zone as a timestamp, cut to microseconds; anything else gives null."""
    return F.try_to_timestamp(F.regexp_replace(col_of(c), r"(\.\d{6})\d+", "$1"), F.lit(ISO_INSTANT))


def payload_text(value: str | Column) -> Column:
    """A binary payload as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(col_of(value).cast("string"))


def is_json(text: str | Column) -> Column:
    """True when ``text`` is one well-formed JSON value of any kind.

    The text becomes the first element of an array with a known last one, so text that closes the
    array itself, trailing junk and broken text all fail. NaN and Infinity are not JSON.
    """
    wrapped = F.from_json(F.concat(F.lit("["), col_of(text), F.lit(',"end"]')), "array<string>",
                          {"allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(wrapped) == 2) & F.get(wrapped, F.lit(1)).eqNullSafe(F.lit("end")), F.lit(False))


def to_number(text: Column) -> Column:
    """A decimal number, as in JSON, as a double; other text, such as ``NaN`` or ``4d``, gives null."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def to_whole(text: Column) -> Column:
    """A JSON number or numeric string as a whole number, else null."""
    as_double = to_number(text)
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")),
    )


def floor_time(c: str | Column, seconds: int) -> Column:
    """The instant floored to a multiple of ``seconds`` since the epoch, in any session time zone."""
    step = seconds * 1_000_000
    us = F.unix_micros(col_of(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))
