"""Version history (slowly changing dimension type 2), keyed upsert and latest-per-key.

All operators are pure functions of DataFrames. History chaining is one window per key:
each event's version ends where the next event of the same key begins (``lead``), so a
backdated change falls into place by its own time, and a delete event ends the chain
without making a version. Keys are near-unique business ids, so the per-key window never
concentrates a hot value in one task; where a key can be hot (one account with many cash
lines) the key includes the event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import run_dir


# Largest number of rows of a batch-sized join side (touched keys, a batch's changes)
# that is shipped to every task; a few million keys make a hash relation of about a hundred
# megabytes. Larger sides are joined by a sort-merge join instead.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def batch_side(df: DataFrame, max_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Used for the batch-sized side of a join with a large stored table, so that the stored
    table is only scanned and filtered, never shuffled. Beyond the bound (or with
    ``max_rows=None``) the frame is returned as is and adaptive execution picks the join
    from the side's measured size, a sort-merge join with skew splitting at worst. The
    count computes the side once more, so it pays where the side is read from a stored,
    batch-partitioned table or a micro-batch; where the side is derived from all raw lines
    the operators below leave the choice to adaptive execution (``None``, their default).
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def lead_by_key(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    next_value: Column,
    out_col: str,
    *,
    hot_key_rows: int | None = None,
    hot_ranges: int | None = None,
) -> DataFrame:
    """``out_col`` = ``next_value`` of the following row of the same key in ``order``.

    Ordinary keys take one window per key. Keys with more than ``hot_key_rows`` rows are
    found by an aggregate (combined map-side) and handled apart: their rows are range
    partitioned by (key, order) into ``hot_ranges`` ranges (default: the shuffle
    partitions), the following row is found inside each (key, range) group, and the last
    row of a group takes the first value of the key's next range. The result is exactly
    that of the single window, but a hot key is spread over many tasks. The split reads
    ``events`` more than once, so it suits inputs that are cheap to re-read (stored
    tables, one batch); ``None`` (the default) keeps the single window.
    """
    ordered = [c.asc_nulls_first() for c in _cols(order)]
    key_list = list(keys)
    w = Window.partitionBy(*key_list).orderBy(*ordered)
    if hot_key_rows is None:
        return events.withColumn(out_col, F.lead(next_value).over(w))
    # The key count reads every column (through a hash) and both branches filter one
    # tagged frame, so all three see the same plan of ``events`` and Spark computes it once
    # and reuses its shuffle output instead of rebuilding it per branch.
    hot = (
        events.groupBy(*key_list)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.xxhash64(*[F.col(c) for c in events.columns])).alias("_h"))
        .filter(F.col("_rows") > F.lit(hot_key_rows))
        .select(*key_list, F.lit(True).alias("_hot"))
    )
    tagged = events.join(hot, key_list, "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    cold = tagged.filter(~is_hot).drop("_hot").withColumn(out_col, F.lead(next_value).over(w))
    ranges = hot_ranges or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        tagged.filter(is_hot)
        .drop("_hot")
        .repartitionByRange(ranges, *[F.col(k).asc_nulls_first() for k in key_list], *ordered)
        .withColumn("_range", F.spark_partition_id())
    )
    # Ranges are drawn from a sample, so both branches below must see the same drawing.
    path = run_dir(events.sparkSession, "ranges")
    ranged.write.parquet(path)
    ranged = events.sparkSession.read.schema(ranged.schema).parquet(path)
    wr = Window.partitionBy(*key_list, "_range").orderBy(*ordered)
    local = ranged.select(
        "*",
        F.lead(next_value).over(wr).alias("_lead"),
        F.lead(F.lit(1)).over(wr).isNull().alias("_last"),
        F.lag(F.lit(1)).over(wr).isNull().alias("_first"),
        next_value.alias("_value"),
    )
    starts = local.filter("_first").select(*key_list, "_range", "_value")
    carry = starts.select(
        *key_list, "_range", F.lead("_value").over(Window.partitionBy(*key_list).orderBy("_range")).alias("_carry")
    )
    joined = local.join(carry, [*key_list, "_range"], "left")
    split = joined.select(
        *[F.col(c) for c in events.columns],
        F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_lead")).alias(out_col),
    )
    return cold.unionByName(split)


def chain_versions(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    next_of: str | Column,
    is_version: Column,
    end_col: str = "end_ts",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Give every event the ``next_of`` value of the following event of its key.

    Returns only the events for which ``is_version`` holds, with ``end_col`` and
    ``is_current`` (true when there is no following event). ``order`` must be a total order
    within a key; NULLs sort first. Hot keys are split as in ``lead_by_key``.
    """
    nxt = F.col(next_of) if isinstance(next_of, str) else next_of
    return (
        lead_by_key(events, keys, order, nxt, end_col, hot_key_rows=hot_key_rows)
        .filter(is_version)
        .withColumn("is_current", F.col(end_col).isNull())
    )


def chain_events(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    next_of: str | Column,
    end_col: str = "end_ts",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Like ``chain_versions`` but keeps every event (deletes included) for later re-chaining."""
    nxt = F.col(next_of) if isinstance(next_of, str) else next_of
    return lead_by_key(events, keys, order, nxt, end_col, hot_key_rows=hot_key_rows)


def rechain_touched(
    state: DataFrame,
    batch_events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    next_of: str,
    replace_batch: int | None = None,
    end_col: str = "end_ts",
    max_broadcast_rows: int | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Apply one batch of events to a chained event table, re-chaining only touched keys.

    ``state`` holds every earlier event with its ``end_col``. Keys of the batch (and, when
    ``replace_batch`` is given, keys that had events of that batch before, which are
    dropped first so a re-run replaces the batch) are re-chained; all other rows pass
    through unchanged. The touched-key set is the size of one batch; it is broadcast when
    its count is within ``max_broadcast_rows`` (or, without a bound, when adaptive
    execution measures it small), so the large state is neither shuffled nor sorted, only
    the touched keys' rows are. With ``hot_key_rows``, a touched key with more rows is
    re-chained split into ranges (``lead_by_key``); like the count, that pays where the
    batch is read from a stored, batch-partitioned table.
    """
    key_cols = list(keys)
    if replace_batch is not None:
        old = state.filter(F.col("batch_id") == F.lit(replace_batch))
        state = state.filter(F.col("batch_id") != F.lit(replace_batch))
        touched = batch_events.select(*key_cols).unionByName(old.select(*key_cols)).distinct()
    else:
        touched = batch_events.select(*key_cols).distinct()
    touched = batch_side(touched, max_broadcast_rows)
    untouched = state.join(touched, key_cols, "left_anti")
    redo = state.join(touched, key_cols, "left_semi").drop(end_col).unionByName(batch_events)
    redo = chain_events(redo, keys, order, next_of=next_of, end_col=end_col, hot_key_rows=hot_key_rows)
    return untouched.unionByName(redo)


def batch_rule_apply(
    state: DataFrame,
    batch_rows: DataFrame,
    keys: Sequence[str],
    *,
    time_col: str,
    effective_col: str = "effective",
    end_col: str = "end_ts",
    delete_flag: str = "D",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Literal batch rule: close a key's current rows at the batch's earliest change time.

    For every key with rows in the batch, m = min(``time_col``) over them (deletes
    included); each current row of that key gets ``end = m`` and becomes closed. Then every
    non-delete row of the batch is appended as current with ``effective = time_col``.
    Closed rows and keys outside the batch are untouched. ``state`` has the output columns;
    ``batch_rows`` has ``record_type`` and ``time_col`` plus the state's other columns.
    """
    key_cols = list(keys)
    firsts = batch_rows.groupBy(*key_cols).agg(F.min(time_col).alias("_m"), F.lit(True).alias("_hit"))
    closed = state.join(batch_side(firsts, max_broadcast_rows), key_cols, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("is_current")
    closed = closed.select(
        *[
            (F.when(hit, F.col("_m")).otherwise(F.col(end_col)).alias(end_col) if c == end_col
             else F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current"
             else F.col(c))
            for c in state.columns
        ]
    )
    appended = batch_rows.filter(F.col("record_type") != F.lit(delete_flag)).select(
        *[
            (F.col(time_col).alias(effective_col) if c == effective_col
             else F.lit(None).cast(state.schema[end_col].dataType).alias(end_col) if c == end_col
             else F.lit(True).alias("is_current") if c == "is_current"
             else F.col(c))
            for c in state.columns
        ]
    )
    return closed.unionByName(appended)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the last row of each key by ``order`` (ascending; the greatest row wins)."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key by ``order`` (ascending; the smallest row wins)."""
    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_first() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Type-1 upsert replacing whole rows: keys in ``changes`` take the change row.

    ``changes`` must hold at most one row per key. The change keys are broadcast when their
    count is within ``max_broadcast_rows`` (without a bound: when adaptive execution
    measures them small), so the existing table is only scanned, never shuffled.
    """
    kept = existing.join(batch_side(changes.select(*keys), max_broadcast_rows), list(keys), "left_anti")
    return kept.unionByName(changes.select(*existing.columns))


def upsert_columns(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    merge: dict[str, Column],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Type-1 upsert where each column of a matched key is computed by ``merge``.

    ``merge`` maps every non-key output column to an expression over the existing row
    (columns prefixed ``old_``) and the change row (prefixed ``new_``); for inserted keys
    the ``old_`` columns are NULL. Only existing rows of touched keys take part in the
    join; untouched rows pass through.
    """
    key_list = list(keys)
    change_keys = batch_side(changes.select(*key_list), max_broadcast_rows)
    untouched = existing.join(change_keys, key_list, "left_anti")
    touched = existing.join(change_keys, key_list, "left_semi")
    old = touched.select(*key_list, *[F.col(c).alias(f"old_{c}") for c in existing.columns if c not in key_list])
    new = changes.select(*key_list, *[F.col(c).alias(f"new_{c}") for c in changes.columns if c not in key_list])
    merged = new.join(old, key_list, "left").select(*key_list, *[e.alias(c) for c, e in merge.items()])
    return untouched.unionByName(merged.select(*existing.columns))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str],
    resets: Column,
) -> DataFrame:
    """Carry the last non-NULL value of ``columns`` forward within a key.

    A row where ``resets`` holds starts a new segment: its own values (NULLs included)
    are taken as given and earlier values are not carried past it.
    """
    ordered = [c.asc_nulls_first() for c in _cols(order)]
    w = Window.partitionBy(*keys).orderBy(*ordered)
    seg = df.withColumn("_seg", F.sum(F.when(resets, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(*keys, "_seg").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    return seg.select(
        *[F.last(c, ignorenulls=True).over(ws).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
