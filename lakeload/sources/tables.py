"""Reading the raw line tables of a load.

Each input table holds the lines of one kind of source file as received, for all batches:
``rec_id`` (line id, file order), ``batch_id``, ``file_name`` and ``raw_line``; customer
management actions come as ``rec_id, batch_id, action_xml`` (one XML element per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PIPE_TABLES = (
    "trade_lines",
    "cash_lines",
    "holding_lines",
    "watch_lines",
    "market_lines",
    "customer_lines",
    "account_lines",
)
LINE_TABLES = PIPE_TABLES + ("finwire_lines", "prospect_lines", "ref_lines")
ACTION_TABLE = "customer_actions"
ALL_INPUTS = LINE_TABLES + (ACTION_TABLE,)
ACTION_FILE = "Batch1/CustomerMgmt.xml"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw input table as a DataFrame (a lazy Parquet scan)."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The lines of one raw input table, see ``as_lines``."""
    return as_lines(read_input(spark, root, name), name)


def as_lines(df: DataFrame, name: str) -> DataFrame:
    """A raw table in the common shape ``rec_id, batch_id, file_name, raw_line``.

    The action table is presented the same way, with its XML as the line and the
    customer-management file as its file name.
    """
    if name == ACTION_TABLE:
        from pyspark.sql import functions as F

        return df.select("rec_id", "batch_id", F.lit(ACTION_FILE).alias("file_name"), F.col("action_xml").alias("raw_line"))
    return df.select("rec_id", "batch_id", "file_name", "raw_line")
