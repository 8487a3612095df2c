"""Fixed-width and comma-separated record parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.fields import blank_to_null, typed


def fixed_width(raw: Column, layout: Sequence[tuple[str, int | None, str]], start: int = 1) -> list[Column]:
    """Cut ``raw`` into typed, trimmed fields by width, starting at 1-based ``start``.

    A width of ``None`` takes the rest of the line. Characters beyond the end of a short
    line are empty, so missing fields are NULL.
    """
    cols = []
    pos = start
    for name, width, kind in layout:
        length = F.char_length(raw) if width is None else F.lit(width)
        text = blank_to_null(F.substring(raw, F.lit(pos), length))
        cols.append(typed(text, kind).alias(name))
        if width is not None:
            pos += width
    return cols


CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}


def csv_fields(raw: Column, layout: Sequence[tuple[str, str]]) -> list[Column]:
    """Parse one comma-separated record with double-quote quoting into typed fields.

    ``""`` inside quotes is a quote and quoted commas belong to the field. Fields are
    trimmed; empty gives NULL; numbers that do not parse give NULL.
    """
    schema = ", ".join(f"`{name}` string" for name, _ in layout)
    rec = F.from_csv(raw, schema, CSV_OPTIONS)
    return [typed(blank_to_null(rec[name]), kind).alias(name) for name, kind in layout]
