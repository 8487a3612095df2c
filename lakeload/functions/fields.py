"""Tolerant field extraction and typing.

Every expression here is a built-in Spark expression, so it runs inside whole-stage code
generation. Nothing throws on bad input: empty, missing and unparseable values become NULL
(``try_cast`` / ``try_to_timestamp`` / ``get``), which keeps ANSI mode safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
COMPACT_DATE_FORMAT = "yyyyMMdd"


def split_trimmed(raw: Column | str, sep: str = "|") -> Column:
    """Split a delimited line once into an array of trimmed fields (empty trailing kept)."""
    pattern = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return F.transform(F.split(F.col(raw) if isinstance(raw, str) else raw, pattern, -1), lambda x: F.trim(x))


def field(arr: Column, index: Column | int) -> Column:
    """The field at 0-based ``index``; NULL past the end of the line or when empty."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.nullif(F.get(arr, idx), F.lit(""))


def blank_to_null(c: Column) -> Column:
    """Trim a text value; an empty result is NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def typed(text: Column, kind: str) -> Column:
    """Convert trimmed text to ``kind``; anything unparseable is NULL.

    Kinds: string, int, bigint, double, timestamp (yyyy-MM-dd HH:mm:ss), date (yyyy-MM-dd),
    date8 (yyyyMMdd), ts15 (yyyyMMdd-HHmmss), flag ('1' true, else false),
    bool ('true' true, else false).
    """
    if kind == "string":
        return text
    if kind in ("int", "bigint", "double"):
        return text.try_cast(kind)
    if kind == "timestamp":
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    if kind == "date":
        return F.try_to_date(text, DATE_FORMAT)
    if kind == "date8":
        return F.try_to_date(text, COMPACT_DATE_FORMAT)
    if kind == "ts15":
        return F.try_to_timestamp(text, F.lit("yyyyMMdd-HHmmss"))
    if kind == "flag":
        return F.coalesce(text == F.lit("1"), F.lit(False))
    if kind == "bool":
        return F.coalesce(text == F.lit("true"), F.lit(False))
    raise ValueError(f"unknown field kind {kind!r}")


def parses(text: Column, kind: str) -> Column:
    """True when ``text`` is present and converts to ``kind`` without loss to NULL."""
    if kind in ("string", "flag", "bool"):
        return text.isNotNull()
    return typed(text, kind).isNotNull()


def gender_code(g: Column) -> Column:
    """'M' / 'F' in any case, anything else (including missing) 'U'."""
    up = F.upper(F.trim(g))
    return F.when(up.isin("M", "F"), up).otherwise(F.lit("U"))


def phone(country: Column, area: Column, local: Column, ext: Column) -> Column:
    """'+c (area) local xext' with absent parts left out; NULL without a local number."""
    text = F.concat(
        F.coalesce(F.concat(F.lit("+"), country, F.lit(" ")), F.lit("")),
        F.coalesce(F.concat(F.lit("("), area, F.lit(") ")), F.lit("")),
        local,
        F.coalesce(F.concat(F.lit(" x"), ext), F.lit("")),
    )
    return F.when(local.isNotNull(), text)


def utf8_bytes(c: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(c)
