"""How fast a whole load runs: rows, bytes and seconds of every table that it writes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.pipeline import GOLD_TABLES, Load
from lakeload.session import run_dir
from lakeload.sources import tables as T

SCHEMA = "table_name string, layer string, rows bigint, bytes bigint, seconds double"
# Typed tables by the name of the job that gives their rows, with the name they are stored under.
KEYED = {"trade_history": "trade_history", "cash_history": "cash_history", "watch_history": "watch_history", "daily_market_upsert": "daily_market"}
BY_BATCH = {"holding_history": "holding_history", "prospects": "prospect"}
WHOLE = {
    "customer_history": "customers", "account_history": "accounts",
    "finwire_companies": "companies", "finwire_securities": "securities", "finwire_financials": "financials",
}


def stored_tables(load: Load) -> Iterator[tuple[str, str, float, int, DataFrame]]:
    """Name, layer, seconds, bytes and rows of each stored table as it stands now.

    Keyed tables also hold the deletes and replaced rows that later batches need; these are
    part of the bytes but not of the rows.
    """
    def entry(layer, name, stored, table, rows=None):
        return name, layer, load.seconds[layer, stored], table.bytes_stored(), table.read() if rows is None else rows

    for name in T.ALL_INPUTS:
        yield entry("bronze", name, name, load.bronze_table(name))
    for name, stored in KEYED.items():
        table = load.keyed_table(stored)
        kept = F.col("superseded_batch").isNull() if name == "daily_market_upsert" else F.col("record_type").isin("I", "U")
        yield entry("silver", name, stored, table, table.read().filter(kept))
    for name, stored in BY_BATCH.items():
        yield entry("silver", name, stored, load.batch_table(stored))
    for name, stored in WHOLE.items():
        yield entry("silver", name, stored, load.table(stored))
    for name in GOLD_TABLES:
        yield entry("gold", name, name, load.gold_table(name))


def throughput(load: Load) -> DataFrame:
    """One row per stored table and a total: rows, bytes, seconds over all batches, and rates."""
    counts = None
    for name, layer, seconds, size, rows in stored_tables(load):
        constants = [F.lit(value).cast(kind).alias(c) for c, value, kind in (("bytes", size, "long"), ("seconds", seconds, "double"))]
        one = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "rows", *constants)
        counts = one if counts is None else counts.unionByName(one)
    # A row for each table; counted once for the rows and their total.
    counts = load.spark.createDataFrame(counts.collect(), SCHEMA)
    total = counts.agg(*(F.sum(c).alias(c) for c in ("rows", "bytes", "seconds")))
    both = counts.unionByName(total.select(F.lit("total").alias("table_name"), F.lit("total").alias("layer"), "rows", "bytes", "seconds"))
    rate = lambda amount: F.when(F.col("seconds") > 0, amount / F.col("seconds")).otherwise(F.lit(0.0))
    return both.withColumns({"rows_per_second": rate(F.col("rows")), "mb_per_second": rate(F.col("bytes") / 1048576)})


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Run all batches through the raw, typed and star tables and report what each table took.

    A table that cannot be loaded ends the run with its error.
    """
    load = Load(spark, root, run_dir(spark, "run_throughput"))
    for batch_id in load.raw.batches:
        load.run_batch(batch_id)
    return throughput(load)
