"""Reference dimensions, the financial wire, the star-schema dimensions and the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.model import Warehouse


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension from the date reference file (unparseable dates left out)."""
    return Warehouse(spark, root).dim_date


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time-of-day dimension, one row per second."""
    return Warehouse(spark, root).dim_time


def dim_status_type(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_status_type


def dim_trade_type(spark: SparkSession, root: str) -> DataFrame:
    """Trade types plus the 'UNKNOWN' member."""
    return Warehouse(spark, root).dim_trade_type


def dim_industry(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_industry


def dim_tax_rate(spark: SparkSession, root: str) -> DataFrame:
    """Tax rates (the rate is the third field, a number)."""
    return Warehouse(spark, root).dim_tax_rate


def dim_broker(spark: SparkSession, root: str) -> DataFrame:
    """Employees with the broker job code from the staff file."""
    return Warehouse(spark, root).dim_broker


def finwire_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per wire file and record type, with their posting-time range."""
    f = Warehouse(spark, root).finwire
    return f.groupBy("file_name", "rec_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("pts_text").alias("min_pts"), F.max("pts_text").alias("max_pts")
    )


def finwire_companies(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).finwire_companies


def finwire_securities(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).finwire_securities


def finwire_financials(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).finwire_financials


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_company


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_security


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current customers plus the unknown member (-1)."""
    return Warehouse(spark, root).dim_customer


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts plus the unknown member (-1)."""
    return Warehouse(spark, root).dim_account


def fact_trade(spark: SparkSession, root: str) -> DataFrame:
    """Current trades keyed to date, account, customer, security and type members."""
    return Warehouse(spark, root).fact_trade


def fact_market_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_market_history


def fact_cash_balances(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_cash_balances


def fact_holdings(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_holdings


def fact_watches(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_watches


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trade facts pointing to missing members, by batch and kind."""
    f = Warehouse(spark, root).fact_trade
    return f.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("late_arriving_flag")).alias("late"),
        F.count_if(F.col("sk_account_id") == -1).alias("unknown_account"),
        F.count_if(F.col("sk_customer_id") == -1).alias("unknown_customer"),
        F.count_if(F.col("sk_security_id") == "UNKNOWN").alias("unknown_security"),
        F.count_if(F.col("sk_date_id") == -1).alias("unknown_date"),
    )
