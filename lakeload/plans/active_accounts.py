"""Active accounts over the last week, month and year, from stored daily sketches.

Each batch stores one sketch of its accounts per trading day. Sketches can be united in any
order and overlap freely, so a period of any length is the union of two shorter ones whose
length is a power of two, and those are doubled up from single days. The trades are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.part_tables import PartTable
from lakeload.plans.model import Warehouse
from lakeload.session import run_dir

PERIODS = {"accounts_7d": 7, "accounts_30d": 30, "accounts_365d": 365}
# 2^14 registers: a standard error of 0.8 percent; small numbers are exact.
SKETCH_BITS = 14


def daily_sketches(trades: DataFrame) -> DataFrame:
    """A sketch of the accounts of each batch and day: batch_id, trade_date, accounts."""
    trades = trades.filter(F.col("trade_dts").isNotNull())
    return trades.groupBy("batch_id", F.to_date("trade_dts").alias("trade_date")).agg(F.hll_sketch_agg("account_id", F.lit(SKETCH_BITS)).alias("accounts"))


def _with_earlier(sketches: DataFrame, days: int) -> DataFrame:
    """Each day's sketch united with the one of so many days before."""
    both = F.explode(F.array("trade_date", F.date_add("trade_date", days))).alias("trade_date")
    return sketches.select(both, "accounts").groupBy("trade_date").agg(F.hll_union_agg("accounts").alias("accounts"))


def active_accounts(sketches: DataFrame, periods: dict[str, int] = PERIODS) -> DataFrame:
    """For every day with a sketch, the distinct accounts of the periods that end with it."""
    days = sketches.groupBy("trade_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    result, length = days.select("trade_date"), 1
    for name, period in sorted(periods.items(), key=lambda item: item[1]):
        while 2 * length <= period:
            days, length = _with_earlier(days, length), 2 * length
        whole = _with_earlier(days, period - length) if period > length else days
        result = result.join(whole.select("trade_date", F.hll_sketch_estimate("accounts").cast("double").alias(name)), "trade_date")
    return result.select("trade_date", *periods)


def active_accounts_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that traded in the 7, 30 and 365 days up to each trading day, within 5 percent."""
    w = Warehouse(spark, root)
    table = PartTable(spark, run_dir(spark, "active_accounts"))
    for batch_id in [w.calendar.first_change_batch - 1, *w.change_batches_of("trade_lines")]:
        table.replace(daily_sketches(w.changes("trade").filter(F.col("batch_id") == batch_id)), F.lit(batch_id), [batch_id])
    return active_accounts(table.read())
