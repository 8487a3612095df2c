"""Declared quality rules checked in one pass per table, reported as message rows.

A ``Rule`` is a named row predicate (the row violates the rule when the predicate holds).
``check`` evaluates every rule of one table in a single aggregate (``count_if`` per rule,
grouped by batch) and unpivots the counts into one row per (batch, rule): one scan and one
small shuffle per table, however many rules it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["batch_id", "component_name", "source_table", "severity", "violations", "message_text"]


@dataclass(frozen=True)
class Rule:
    name: str
    violation: Column
    severity: str = "Alert"


def check(df: DataFrame, rules: Sequence[Rule], source_table: str, by: str = "batch_id") -> DataFrame:
    """One row per (``by``, rule) with its violation count, zero counts included."""
    agg = df.groupBy(by).agg(*[F.count_if(r.violation).alias(f"_r{i}") for i, r in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"), F.col(f"_r{i}").alias("violations"))
                for i, r in enumerate(rules)
            ]
        )
    )
    return agg.select(F.col(by), F.lit(source_table).alias("source_table"), stacked.alias("_m")).select(
        by, "source_table", "_m.rule", "_m.severity", "_m.violations"
    )


def to_messages(counts: DataFrame) -> DataFrame:
    """Message rows for rules that failed (violations > 0)."""
    return counts.filter(F.col("violations") > 0).select(
        "batch_id",
        F.col("rule").alias("component_name"),
        "source_table",
        "severity",
        F.col("violations").cast("bigint").alias("violations"),
        F.concat(F.col("rule"), F.lit(": "), F.col("violations").cast("string"), F.lit(" rows")).alias("message_text"),
    )
