"""Version histories, keyed tables and the questions asked of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import history as H
from lakeload.operators import temporal as TP
from lakeload.part_tables import KeyedTable
from lakeload.plans.model import TRADE_EVENT_ORDER, TRADE_VERSION_COLS, Warehouse
from lakeload.session import run_dir

TRADE_HISTORY_COLS = ["trade_id", "effective", "end_ts", "is_current", *TRADE_VERSION_COLS]


# ---------------------------------------------------------------------- trade history store
class TradeHistoryStore:
    """Trade history kept as a table of chained change events, in buckets of trades.

    The stored table holds every placed change event (deletes included, so a later batch
    can re-chain a key correctly) with its ``end_ts``. Applying a batch reads and writes only
    the buckets with trades that it touches, and re-chains only those trades; re-applying a
    batch first drops that batch's events, so a re-run after a stop (or a second run) gives
    the same table.
    """

    def __init__(self, warehouse: Warehouse, path: str):
        self.w = warehouse
        self.table = KeyedTable(warehouse.spark, path, ["trade_id"])

    def batch_events(self, batch_id: int) -> DataFrame:
        return self.w.trade_events.filter(F.col("batch_id") == F.lit(batch_id))

    def next_state(self, batch_id: int) -> tuple[DataFrame, list[int]]:
        """The rows of all buckets that the batch touches, with it applied, and those buckets."""
        events = self.batch_events(batch_id)
        if not self.table.exists():
            first = H.chain_events(events, ["trade_id"], TRADE_EVENT_ORDER, next_of="trade_dts")
            return first, list(range(self.table.buckets))
        # Several steps read the batch, so its lines are parsed once.
        path = run_dir(self.w.spark, "trade_batch")
        events.write.parquet(path)
        events = self.w.spark.read.schema(events.schema).parquet(path)
        buckets = self.table.touched(events, batch_id)
        state = self.table.read(buckets)
        return H.rechain_touched(state, events, ["trade_id"], TRADE_EVENT_ORDER, next_of="trade_dts", replace_batch=batch_id), buckets

    def apply(self, batch_id: int) -> int:
        """Apply one batch and commit the new version; returns the version number."""
        state, buckets = self.next_state(batch_id)
        return self.table.put(state, buckets, batch_id)

    def stop_after_write(self, batch_id: int) -> None:
        """Write a batch's buckets but stop before committing them (a crashed run)."""
        self.table.write_parts(self.next_state(batch_id)[0], self.table.bucket())

    def history(self) -> DataFrame:
        s = self.table.read()
        return (
            s.filter(F.col("record_type").isin("I", "U"))
            .withColumn("is_current", F.col("end_ts").isNull())
            .select("trade_id", F.col("trade_dts").alias("effective"), "end_ts", "is_current", *TRADE_VERSION_COLS)
        )


def _trade_batches(w: Warehouse) -> list[int]:
    """The historical batch and the later ones with trade lines."""
    return [w.calendar.first_change_batch - 1, *w.change_batches_of("trade_lines")]


def trade_history(spark: SparkSession, root: str) -> DataFrame:
    """Trade history after all batches, built batch by batch through the versioned store."""
    w = Warehouse(spark, root)
    store = TradeHistoryStore(w, run_dir(spark, "trade_history"))
    for b in _trade_batches(w):
        store.apply(b)
    return store.history()


def batch_rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Trade history after batches 1, 2 (stopped after its write), 2 again, 2 once more, 3."""
    w = Warehouse(spark, root)
    store = TradeHistoryStore(w, run_dir(spark, "trade_history_rerun"))
    first, *changes = _trade_batches(w)
    store.apply(first)
    if changes:
        store.stop_after_write(changes[0])
        store.apply(changes[0])
        store.apply(changes[0])
    for b in changes[1:]:
        store.apply(b)
    return store.history().select("trade_id", "effective", "end_ts", "is_current", "status_id", "batch_id")


def trade_history_batch_rule(spark: SparkSession, root: str) -> DataFrame:
    """Trade versions under the literal close-at-earliest-change batch rule."""
    return Warehouse(spark, root).trade_history_batch_rule


def cash_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).cash_history


def watch_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).watch_history


def holding_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).holding_history


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).customer_history


def account_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).account_history


def daily_market_upsert(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).market_upserted


def account_upsert(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).account_upserted


# ---------------------------------------------------------------------- point in time
CUSTOMER_AS_OF = "2017-06-30 00:00:00"


def customer_as_of(spark: SparkSession, root: str, t: str = CUSTOMER_AS_OF) -> DataFrame:
    """Each customer's version valid at ``t``."""
    h = Warehouse(spark, root).customer_history
    return TP.as_of(h, F.to_timestamp(F.lit(t))).select("customer_id", "effective", "status", "tier", "last_name", "city")


def trade_account_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each current trade with the account version valid at the trade's time."""
    w = Warehouse(spark, root)
    trades = w.trades_current.select("trade_id", F.col("effective").alias("trade_dts"), "account_id")
    acc = w.account_history.select(
        F.col("account_id").alias("_a"),
        "customer_id",
        "broker_id",
        "status",
        F.col("effective").alias("account_effective"),
        F.col("end_ts").alias("_end"),
    )
    j = TP.as_of_join(trades, acc, [("account_id", "_a")], "trade_dts", effective="account_effective", end="_end")
    return j.select("trade_id", "trade_dts", "account_id", "customer_id", "broker_id", "status", "account_effective")


MONTHLY_FROM = "2015-02-01 00:00:00"
MONTHLY_TO = "2019-02-01 00:00:00"


def trade_status_as_of_daily(spark: SparkSession, root: str) -> DataFrame:
    """Trades per status valid at each month start in the reporting range."""
    h = Warehouse(spark, root).trade_history
    c = TP.counts_valid_at_month_starts(h, "status_id", MONTHLY_FROM, MONTHLY_TO)
    return c.select("as_of", "status_id", F.col("n").alias("trades"))


def backdated_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the incremental batches dated before the version they would replace.

    For each incremental batch b, the current version of a trade in the history of the
    batches before b is the last of its earlier events if that is an insert or update. All
    batches' "last earlier event" are found in one aggregate per trade.
    """
    w = Warehouse(spark, root)
    ev = w.trade_events
    order = F.struct(*[F.col(c) for c in TRADE_EVENT_ORDER], F.col("record_type"))
    batches = w.change_batches
    last = ev.groupBy("trade_id").agg(
        *[F.max(F.when(F.col("batch_id") < F.lit(b), order)).alias(f"_last{b}") for b in batches]
    )
    out = None
    for b in batches:
        prev = last.select(
            F.col("trade_id").alias("_t"),
            F.when(F.col(f"_last{b}.record_type").isin("I", "U"), F.col(f"_last{b}.trade_dts")).alias("current_effective"),
        )
        rows = ev.filter(F.col("batch_id") == F.lit(b)).join(prev, F.col("trade_id") == F.col("_t"))
        rows = rows.filter(F.col("trade_dts") < F.col("current_effective")).select(
            "batch_id", "cdc_seq", "trade_id", "trade_dts", "current_effective", "record_type"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------------- history integrity
def _histories(w: Warehouse) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "trade_history": (w.trade_history, ["trade_id"]),
        "customer_history": (w.customer_history, ["customer_id"]),
        "account_history": (w.account_history, ["account_id"]),
        "watch_history": (w.watch_history, ["customer_id", "symbol"]),
    }


def version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Versions, current and closed rows, keys and keys without a current row per history."""
    w = Warehouse(spark, root)
    out = None
    for name, (h, keys) in _histories(w).items():
        per_key = h.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_v"),
            F.count_if(F.col("is_current")).alias("_c"),
        )
        row = per_key.agg(
            F.lit(name).alias("history_table"),
            F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("versions"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("current"),
            F.coalesce(F.sum(F.col("_v") - F.col("_c")), F.lit(0)).cast("bigint").alias("closed"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("_c") == 0).alias("keys_without_current"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def version_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the most versions (ties to the smaller id)."""
    h = Warehouse(spark, root).customer_history
    per = h.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective").alias("first_effective"),
        F.max(F.when(F.col("is_current"), F.col("effective"))).alias("current_effective"),
    )
    top = per.orderBy(F.col("versions").desc(), F.col("customer_id").asc()).limit(10)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col("customer_id").asc())).alias("rank"),
        "customer_id",
        "versions",
        "first_effective",
        "current_effective",
    )


def version_durations(spark: SparkSession, root: str) -> DataFrame:
    """Days each account version was in force; per account total, average and longest."""
    w = Warehouse(spark, root)
    last = w.batches[-1]
    ref_end = F.to_timestamp(F.date_add(w.calendar.as_of_date(F.lit(last)), 1))
    h = w.account_history
    days = F.datediff(F.to_date(F.coalesce(F.col("end_ts"), ref_end)), F.to_date("effective")).cast("bigint")
    return h.withColumn("_d", days).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_d").alias("days_total"),
        (F.sum("_d") / F.count(F.lit(1))).alias("days_avg"),
        F.max("_d").alias("longest_days"),
    )


def version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Closed batch-rule trade versions whose end is not the start of another version."""
    h = Warehouse(spark, root).trade_history_batch_rule.select("trade_id", "effective", "end_ts")
    return TP.gaps(h, ["trade_id"])


def multi_current_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trades with more than one current row under the batch rule."""
    h = Warehouse(spark, root).trade_history_batch_rule.filter(F.col("is_current"))
    g = h.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("current_rows"), F.min("effective").alias("min_effective"), F.max("effective").alias("max_effective")
    )
    return g.filter(F.col("current_rows") > 1)


MISMATCH_KINDS = ("current_with_end", "closed_without_end", "end_before_effective")


def open_closed_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose current flag disagrees with their end, per history table and kind."""
    w = Warehouse(spark, root)
    tables = {
        "trade_history_batch_rule": w.trade_history_batch_rule,
        "trade_history": w.trade_history,
        "customer_history": w.customer_history,
        "account_history": w.account_history,
    }
    out = None
    for name, h in tables.items():
        agg = h.agg(
            F.count_if(F.col("is_current") & F.col("end_ts").isNotNull()).alias("current_with_end"),
            F.count_if(~F.col("is_current") & F.col("end_ts").isNull()).alias("closed_without_end"),
            F.count_if(F.col("end_ts") < F.col("effective")).alias("end_before_effective"),
        )
        rows = agg.select(
            F.lit(name).alias("history_table"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k in MISMATCH_KINDS])).alias("_r"),
        ).select("history_table", "_r.kind", "_r.rows")
        out = rows if out is None else out.unionByName(rows)
    return out
