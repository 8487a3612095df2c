"""Sums and counts by key that follow a changing table without reading all of it.

The totals note which version of the source they cover. To catch up they read only the
buckets that the source has written since then: the rows as they were are taken off, the rows
as they are now are added. Rows that a bucket keeps cancel out, so only keys with a changed
row change. As the noted version is part of the commit, a run that stops in between, or is
repeated, neither loses nor doubles a change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.part_tables import BUCKETS, KeyedTable

# amount: exact sum; amounts: how many rows have one; rows: how many there are.
SUMS = ("amount", "amounts", "rows")


def totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``amount`` (0 if no row has one), ``amounts`` and ``rows`` of each key."""
    return _summed(_signed(rows, keys, 1), keys)


def _signed(rows: DataFrame, keys: Sequence[str], sign: int) -> DataFrame:
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)")
    return rows.select(*keys, (amount * sign).cast("decimal(38,2)").alias("amount"), (F.col("amount").isNotNull().cast("long") * sign).alias("amounts"), F.lit(sign).cast("long").alias("rows"))


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), *(F.sum(c).alias(c) for c in SUMS[1:]))


class RunningTotals:
    """Totals by ``keys``, stored in buckets under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.keys = list(keys)
        self.table = KeyedTable(spark, path, keys, buckets)

    def changes(self, source: KeyedTable, amounts: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What to add to the totals of each key that the source has changed since they were
        last brought up to date. ``amounts`` gives the keys and amounts of source rows."""
        covered = self.table.contents()["source"]
        parts = source.changed_since(covered)
        now = _signed(amounts(source.read(parts)), self.keys, 1)
        before = _signed(amounts(source.read(parts, covered)), self.keys, -1)
        return _summed(now.unionByName(before), self.keys).filter(" or ".join(f"{c} != 0" for c in SUMS))

    def next_state(self, source: KeyedTable, amounts: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, Callable[[DataFrame], int]]:
        """The rows of the buckets that change, and the function that makes them current."""
        version, changes = source.contents()["version"], self.changes(source, amounts)
        if self.table.exists():
            buckets = self.table.touched(changes)
            changes = changes.unionByName(self.table.read(buckets))
        else:
            buckets = list(range(self.table.buckets))
        rows = _summed(changes, self.keys).filter("rows != 0")

        def commit(rows: DataFrame) -> int:
            folder, found = self.table.write_parts(rows, self.table.bucket())
            return self.table.switch(folder, found, buckets, rows.schema, source=version)

        return rows, commit

    def catch_up(self, source: KeyedTable, amounts: Callable[[DataFrame], DataFrame]) -> int:
        rows, commit = self.next_state(source, amounts)
        return commit(rows)

    def read(self) -> DataFrame:
        return self.table.read()
