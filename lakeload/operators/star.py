"""Star-schema helpers: unknown members and surrogate-key resolution with defaults.

Facts are joined to dimensions with left outer joins on the natural key. Dimension sides are
never forced into a broadcast: adaptive execution broadcasts them when their measured size
is under the broadcast threshold and otherwise keeps a sort-merge join, splitting skewed
fact keys (one hot account) across tasks.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_unknown_member(dim: DataFrame, values: dict[str, Any]) -> DataFrame:
    """Add one placeholder row to ``dim``: the given ``values``, NULL elsewhere.

    Facts whose member is missing point to it (key -1 or 'UNKNOWN').
    """
    one = dim.sparkSession.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(one)


def resolve_key(fact: DataFrame, dim: DataFrame, on: Column, key: str, default: Any = None) -> DataFrame:
    """Left-join ``dim`` and keep its ``key`` column, ``default`` where nothing matched.

    ``dim`` must hold at most one row per join value (dimension members), so the fact is
    never multiplied. Only the fact's columns and ``key`` are kept.
    """
    j = fact.join(dim, on, "left")
    val = dim[key] if default is None else F.coalesce(dim[key], F.lit(default).cast(dim.schema[key].dataType))
    return j.select(*[fact[c] for c in fact.columns if c != key], val.alias(key))


def orphans(child: DataFrame, parent_keys: DataFrame, on: list[str], null_is_orphan: bool = True) -> DataFrame:
    """Child rows without a parent; NULL references count as orphans unless told otherwise."""
    missing = child.join(parent_keys.select(*on).distinct(), on, "left_anti")
    if not null_is_orphan:
        cond = F.lit(True)
        for c in on:
            cond = cond & F.col(c).isNotNull()
        missing = missing.filter(cond)
    return missing
