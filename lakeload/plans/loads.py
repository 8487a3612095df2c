"""Whole-load jobs: each runs batches through ``pipeline.Load`` and returns its ledger
(layer, table_name, batch_id, rows written), or the stored result it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.schema import align_to
from lakeload.pipeline import Load
from lakeload.plans.model import Warehouse
from lakeload.session import run_dir
from lakeload.sources import tables as T


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all batches, re-ingest batch 2, and report stored lines and characters per file."""
    load = Load(spark, root, run_dir(spark, "bronze_ingest"))
    batches = load.raw.batches
    for b in batches:
        load.bronze(b)
    for b in batches[1:2]:
        load.bronze(b)
    out = None
    for name in T.ALL_INPUTS:
        stored = load.bronze_table(name).read()
        text = F.col("action_xml") if name == T.ACTION_TABLE else F.col("raw_line")
        g = stored.groupBy("file_name", "batch_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.length(text)).alias("chars"))
        g = g.select(F.lit(name).alias("source"), "file_name", "batch_id", "lines", F.col("chars").cast("bigint").alias("chars"))
        out = g if out is None else out.unionByName(g)
    return out


def historical_load(spark: SparkSession, root: str) -> DataFrame:
    """Batch 1 from raw lines to the star schema and quality messages."""
    load = Load(spark, root, run_dir(spark, "historical_load"))
    load.run_batch(1)
    return load.ledger_frame()


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The change batches applied to the tables left by the historical load, and their ledger."""
    load = Load(spark, root, run_dir(spark, "incremental_load"))
    batches = load.raw.batches
    for b in batches:
        load.run_batch(b)
    return load.ledger_frame().filter(F.col("batch_id") > 1)


def silver_load_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bronze and silver of batch 1: the typed and versioned tables and the quality messages."""
    load = Load(spark, root, run_dir(spark, "silver_load_batch"))
    load.bronze(1)
    load.silver(1)
    return load.ledger_frame().filter(F.col("layer") == "silver")


def gold_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Load all batches into silver, then rebuild every dimension and fact from it."""
    load = Load(spark, root, run_dir(spark, "gold_rebuild"))
    batches = load.raw.batches
    for b in batches:
        load.bronze(b)
        load.silver(b)
    load.gold(batches[-1])
    return load.ledger_frame().filter(F.col("layer") == "gold")


STORED_TRADE_TYPES = (
    "trade_id bigint, trade_dts timestamp, status_id string, trade_type_id string, is_cash boolean, symbol string, "
    "quantity bigint, bid_price decimal(12,2), account_id bigint, exec_name string, trade_price decimal(12,2), "
    "charge decimal(12,2), commission decimal(12,2), tax decimal(12,2), batch_id int"
)


def schema_align_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the change batches to a stored trade table whose types differ.

    The stored table holds batch 1 with warehouse types (money as decimal, quantity as
    bigint); each change batch arrives typed as parsed (double, int) with two columns the
    table does not have (record_type, cdc_seq). Each batch is cast to the stored types,
    the unknown columns are kept, and the table is read back with merged schemas.
    """
    from pyspark.sql.types import StructType

    w = Warehouse(spark, root)
    path = run_dir(spark, "schema_align_append") + "/trades"
    stored = StructType.fromDDL(STORED_TRADE_TYPES)
    changes = w.changes("trade")
    base = align_to(changes.filter(F.col("batch_id") == 1).drop("record_type", "cdc_seq", "rec_id"), stored, keep_unknown=False)
    base.write.mode("overwrite").parquet(path)
    for b in w.change_batches:
        incoming = changes.filter(F.col("batch_id") == F.lit(b)).drop("rec_id")
        current = spark.read.option("mergeSchema", "true").parquet(path).schema
        align_to(incoming, current).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
