"""Delimited files whose separator differs from file to file, some with broken quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import blank_to_null, typed
from lakeload.functions.records import CSV_OPTIONS

SEPARATORS = (",", "|", "\t")


def occurrences(text: Column, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def file_delimiters(rows: DataFrame, fields: int, separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """The separator of each file: the one that gives most of its lines the expected number
    of fields, or else the most frequent one. Separators within quotes don't count.

    ``rows``: file_name, record. Columns: file_name, delimiter.
    """
    bare = F.regexp_replace("record", '"[^"]*"', "")
    found = rows.select("file_name", *(occurrences(bare, s).alias(f"_{i}") for i, s in enumerate(separators)))
    votes = [F.struct(F.count_if(F.col(f"_{i}") == fields - 1), F.sum(f"_{i}"), F.lit(-i), F.lit(s).alias("delimiter")) for i, s in enumerate(separators)]
    return found.groupBy("file_name").agg(F.greatest(*votes)["delimiter"].alias("delimiter"))


def parse_delimited(rows: DataFrame, layout: Sequence[tuple[str, str]], separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """Typed fields of each line, by the separator of its file.

    ``rows``: file_name, line_no, record. A quoted field may hold separators and doubled
    quotes. In a line with a quote that is never closed, every separator separates and quotes
    are plain text. Missing fields are null, further ones are ignored.
    """
    names = [name for name, _ in layout]
    kinds = ", ".join(f"`{name}` string" for name in names)
    rows = rows.join(file_delimiters(rows, len(names), separators), "file_name")
    broken = occurrences(F.col("record"), '"') % 2 == 1
    record, plain = F.col("record"), None
    for s in separators:
        here = F.col("delimiter") == s
        parts = F.split(record, F.lit(rf"\Q{s}\E"), -1)
        split = F.struct(*(F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(names)))
        fields = F.when(broken, split).otherwise(F.from_csv(record, kinds, CSV_OPTIONS | {"sep": s}))
        plain = F.when(here, fields) if plain is None else plain.when(here, fields)
    parsed = rows.select("file_name", "line_no", "delimiter", plain.alias("_fields"))
    return parsed.select("file_name", "line_no", "delimiter", *(typed(blank_to_null(F.col("_fields")[n]), kind).alias(n) for n, kind in layout))
