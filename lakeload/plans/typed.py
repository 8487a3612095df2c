"""Typed change tables: one row per kept raw line, fields typed, change flags decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import layouts as L
from lakeload.plans.model import Warehouse

_HEAD = ["batch_id", "record_type", "cdc_seq"]


def _typed(spark: SparkSession, root: str, source: str) -> DataFrame:
    w = Warehouse(spark, root)
    return w.changes(source).select(*_HEAD, *L.PIPE_LAYOUTS[source].names)


def trade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade change rows of all batches."""
    return _typed(spark, root, "trade")


def cash_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed cash transaction change rows of all batches."""
    return _typed(spark, root, "cash")


def holding_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed holding change rows of all batches."""
    return _typed(spark, root, "holding")


def watch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed watch list change rows of all batches."""
    return _typed(spark, root, "watch")


def market_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily market rows of all batches (high below low kept as given)."""
    return _typed(spark, root, "market")


def account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed account change rows of the account change files."""
    return _typed(spark, root, "account")


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer change rows with formatted phones and a normalised gender code."""
    w = Warehouse(spark, root)
    names = [n for n in L.CUSTOMER.names if not n.startswith("phone")]
    cols = names[: names.index("email1")] + ["phone1", "phone2", "phone3"] + names[names.index("email1") :]
    return w.customer_changes.select(*_HEAD, *cols)


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw pipe line the typed loads cannot use, with its reason."""
    w = Warehouse(spark, root)
    out = None
    for source in L.PIPE_LAYOUTS:
        q = w.rejected(source)
        out = q if out is None else out.unionByName(q)
    return out


def prospects(spark: SparkSession, root: str) -> DataFrame:
    """Typed prospect records of every batch snapshot (later batches append)."""
    w = Warehouse(spark, root)
    return w.prospects.select("batch_id", *[n for n, _ in L.PROSPECT_FIELDS])


def customer_actions_flat(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per distinct customer-management action."""
    from lakeload.sources.xml_actions import FLAT_COLUMNS

    return Warehouse(spark, root).actions_flat.select(*FLAT_COLUMNS)


def latest_line_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest typed row per business key of trades, cash, watches and market data."""
    from lakeload.operators.history import latest_per_key

    w = Warehouse(spark, root)
    out = None
    for source, key in (
        ("trade", ["trade_id"]),
        ("cash", ["account_id", "ct_dts"]),
        ("watch", ["customer_id", "symbol"]),
        ("market", ["dm_date", "symbol"]),
    ):
        c = w.changes(source)
        for k in key:
            c = c.filter(F.col(k).isNotNull())
        c = c.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        last = latest_per_key(c, key, ["batch_id", "cdc_seq", "rec_id"])
        parts = []
        for k in key:
            dtype = dict(c.dtypes)[k]
            if dtype == "timestamp":
                parts.append(F.date_format(k, "yyyy-MM-dd HH:mm:ss"))
            else:
                parts.append(F.col(k).cast("string"))
        sel = last.select(
            F.lit(source).alias("source"),
            F.concat_ws("|", *parts).alias("key_text"),
            "rec_id",
            "record_type",
            F.col("_versions").alias("versions"),
        )
        out = sel if out is None else out.unionByName(sel)
    return out
