"""Typed change rows from raw pipe-delimited lines (split, trim, type, decode change flags).

A raw line of an incremental batch starts with two change fields, the record type
(I, U, D) and the change sequence number; lines of the historical batch have none and count
as inserts. Each line is split once into an array of trimmed fields; every typed column is a
tolerant conversion of one array element, so short lines give NULLs and bad values give
NULLs instead of errors. Lines with more fields than the layout are rejected (and kept apart
by ``quarantine``). Lines that are equal after trimming within one batch are one change; the
first of them in file order (smallest ``rec_id``) represents them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import field, parses, split_trimmed, typed
from lakeload.functions.layouts import PipeLayout

CHANGE_FLAGS = ("I", "U", "D")


def _offset(batch_id: Column, first_change_batch: int) -> Column:
    """Number of leading change fields of a line: 2 in incremental batches, else 0."""
    return F.when(batch_id >= F.lit(first_change_batch), F.lit(2)).otherwise(F.lit(0))


def _typed_columns(arr: Column, off: Column, layout: PipeLayout) -> list[Column]:
    """Typed layout fields, each a tolerant conversion of one array element."""
    return [typed(field(arr, off + F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(layout.fields)]


def typed_changes(
    lines: DataFrame,
    layout: PipeLayout,
    *,
    first_change_batch: int = 2,
    keep_line: bool = False,
) -> DataFrame:
    """Kept, deduplicated, typed change rows of one pipe file kind.

    Output: ``rec_id, batch_id, record_type, cdc_seq`` and the layout's fields.
    ``rec_id`` is the first line in file order among lines equal after trimming. With
    ``keep_line`` the trimmed line (``_norm``) is kept as the line's identity, so later
    arrivals of the same line can be recognised.

    Repeated lines are collapsed by an aggregate whose partial step runs before its shuffle,
    so a line repeated many times (even a third of a table) is combined inside each map task
    and never reaches a single reducer whole. Per-key windows downstream shuffle the
    already deduplicated rows by their business key.
    """
    arr = split_trimmed("raw_line")
    off = _offset(F.col("batch_id"), first_change_batch)
    parts = lines.select(
        "rec_id",
        "batch_id",
        arr.alias("_f"),
    ).withColumn("_off", off)
    parts = parts.filter(F.size("_f") <= F.col("_off") + F.lit(layout.width))
    norm = F.array_join("_f", "|")
    deduped = parts.groupBy(F.col("batch_id"), norm.alias("_norm")).agg(F.min("rec_id").alias("rec_id"))
    arr2 = F.split(F.col("_norm"), r"\|", -1)
    off2 = _offset(F.col("batch_id"), first_change_batch)
    return deduped.select(
        "rec_id",
        "batch_id",
        F.when(off2 > 0, field(arr2, 0)).otherwise(F.lit("I")).alias("record_type"),
        F.when(off2 > 0, field(arr2, 1).try_cast("bigint")).alias("cdc_seq"),
        *_typed_columns(arr2, off2, layout),
        *([F.col("_norm")] if keep_line else []),
    )


def quarantine(lines: DataFrame, layout: PipeLayout, *, first_change_batch: int = 2) -> DataFrame:
    """Every raw line a typed load cannot use, with the first reason that applies.

    Reasons in order: ``long`` (more fields than the layout), ``bad_flag`` (change flag not
    I, U or D), ``no_key`` (business key missing or unparseable), ``bad_time`` (the line's own
    time missing or unparseable). Repeated lines are each reported (by ``rec_id``).
    """
    arr = split_trimmed("raw_line")
    off = _offset(F.col("batch_id"), first_change_batch)
    base = lines.select("rec_id", "batch_id", "raw_line", arr.alias("_f")).withColumn("_off", off)
    kinds = dict(layout.fields)

    def at(name: str) -> Column:
        return field(F.col("_f"), F.col("_off") + F.lit(layout.names.index(name)))

    key_fields = layout.key if layout.source == "market" else layout.key[:1]
    no_key = F.lit(False)
    for name in key_fields:
        no_key = no_key | ~parses(at(name), kinds[name])
    bad_time = ~parses(at(layout.time_field), kinds[layout.time_field]) if layout.time_field else F.lit(False)
    reason = (
        F.when(F.size("_f") > F.col("_off") + F.lit(layout.width), F.lit("long"))
        .when((F.col("_off") > 0) & ~F.coalesce(field(F.col("_f"), 0).isin(*CHANGE_FLAGS), F.lit(False)), F.lit("bad_flag"))
        .when(no_key, F.lit("no_key"))
        .when(bad_time, F.lit("bad_time"))
    )
    return base.select(
        "rec_id", F.lit(layout.source).alias("source"), "batch_id", reason.alias("reason"), "raw_line"
    ).filter(F.col("reason").isNotNull())
