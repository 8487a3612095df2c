"""Whole-batch loads: raw (bronze) -> typed and versioned (silver) -> star schema (gold).

``Load`` writes every table of a load under one target folder and records a ledger row
(layer, table, batch, rows) per write; row counts are taken with ``observe`` while the
table is written, never by a second scan.

* Bronze: every raw line of a batch stored unchanged with lineage columns (batch id, file
  name, load time), one table per source with one part per batch. Re-ingesting a batch
  replaces its part, also by nothing.
* Silver: typed tables and histories. Changes of keyed tables (trades, cash, watches, market
  prices) are re-chained only for the keys a batch touches, and only the buckets with such
  keys are written; the cash totals of accounts and days follow from those buckets; holding changes and prospects are stored by batch, and the current
  trades are looked up when the facts are built;
  customer and account histories (dimension-sized) are rebuilt from all batches so far.
  Quality messages of the batch replace those of an earlier run of it.
* Gold: dimensions with unknown members, then facts, rebuilt in full from the current
  silver tables.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import history as H
from lakeload.operators.running_totals import RunningTotals
from lakeload.part_tables import KeyedTable, PartTable
from lakeload.plans.model import CASH_TOTALS, TRADE_EVENT_ORDER, TRADE_VERSION_COLS, Warehouse, cash_amounts
from lakeload.sources import tables as T
from lakeload.tables import VersionedTable

LEDGER_SCHEMA = "layer string, table_name string, batch_id int, rows bigint"


@dataclass(frozen=True)
class EventHistory:
    """How an event table is chained: source, key, order and the column that ends a version.

    A history that does not ``take_deletes`` ignores those of later batches.
    """

    source: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    next_of: str
    end_col: str
    take_deletes: bool = True


EVENT_HISTORIES = {
    "trade_history": EventHistory("trade", ("trade_id",), TRADE_EVENT_ORDER, "trade_dts", "end_ts"),
    "cash_history": EventHistory("cash", ("account_id", "ct_dts"), ("batch_id", "cdc_seq", "rec_id"), "batch_id", "superseded_batch"),
    "watch_history": EventHistory("watch", ("customer_id", "symbol"), ("w_dts", "batch_id", "cdc_seq", "rec_id"), "w_dts", "end_ts"),
    "daily_market": EventHistory("market", ("dm_date", "symbol"), ("batch_id", "cdc_seq", "rec_id"), "batch_id", "superseded_batch", False),
}

GOLD_TABLES = (
    "dim_date", "dim_time", "dim_status_type", "dim_trade_type", "dim_industry", "dim_tax_rate", "dim_broker",
    "dim_customer", "dim_account", "dim_company", "dim_security",
    "fact_trade", "fact_market_history", "fact_cash_balances", "fact_holdings", "fact_watches",
)


class Load:
    """A warehouse load from the raw tables under ``raw_root`` into ``target``."""

    def __init__(self, spark: SparkSession, raw_root: str, target: str, inputs: dict[str, DataFrame] | None = None):
        """``inputs``: raw tables that do not lie under ``raw_root``, by name."""
        self.spark = spark
        self.raw = Warehouse(spark, raw_root, inputs=inputs)
        self.target = target.rstrip("/")
        self.ledger: list[tuple[str, str, int, int]] = []
        self.seconds: dict[tuple[str, str], float] = {}

    # ------------------------------------------------------------------ helpers
    def _write(self, layer: str, name: str, batch_id: int, df: DataFrame, write) -> None:
        obs = Observation(f"{layer}.{name}.{batch_id}.{len(self.ledger)}")
        began = time.perf_counter()
        write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
        self.seconds[layer, name] = self.seconds.get((layer, name), 0.0) + time.perf_counter() - began
        self.ledger.append((layer, name, batch_id, int(obs.get["rows"])))

    def ledger_frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.ledger, LEDGER_SCHEMA)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.target}/silver/{name}")

    def gold_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.target}/gold/{name}")

    def keyed_table(self, name: str) -> KeyedTable:
        """A silver table of chained changes, in buckets of its key."""
        return KeyedTable(self.spark, f"{self.target}/silver/{name}", EVENT_HISTORIES[name].keys)

    def batch_table(self, name: str) -> PartTable:
        """A silver table with one part per batch."""
        return PartTable(self.spark, f"{self.target}/silver/{name}")

    def bronze_table(self, name: str) -> PartTable:
        return PartTable(self.spark, f"{self.target}/bronze/{name}")

    def _bronze_model(self) -> Warehouse:
        inputs = {name: self.bronze_table(name).read() for name in T.ALL_INPUTS}
        return Warehouse(self.spark, self.raw.root, self.raw.calendar, inputs)

    def _write_batch(self, layer: str, name: str, batch_id: int, df: DataFrame, table: PartTable) -> None:
        """Make ``df`` the whole content of a batch's part."""
        self._write(layer, name, batch_id, df, lambda d: table.replace(d, F.lit(batch_id), [batch_id]))

    # ------------------------------------------------------------------ bronze
    def bronze(self, batch_id: int) -> None:
        """Store every raw line of ``batch_id`` for all sources (re-running replaces the batch)."""
        for name in T.ALL_INPUTS:
            src = self.raw.input(name).filter(F.col("batch_id") == F.lit(batch_id))
            if "file_name" not in src.columns:
                src = src.withColumn("file_name", F.lit(T.ACTION_FILE))
            self._write_batch("bronze", name, batch_id, src.withColumn("load_ts", F.current_timestamp()), self.bronze_table(name))

    # ------------------------------------------------------------------ silver
    def silver(self, batch_id: int) -> None:
        """Typed and versioned tables for ``batch_id`` from the bronze tables, then quality messages.

        The flattened XML actions are written once per run (``Warehouse.stage``) and shared
        by the customer and account histories and the rules; the rules then read the
        histories just committed instead of rebuilding them from the lines.
        """
        w = self._bronze_model().stage(f"{self.target}/work/silver-{batch_id}", sources=())
        first = w.calendar.first_change_batch
        for name, spec in EVENT_HISTORIES.items():
            events = w.changes(spec.source).filter(F.col("batch_id") == F.lit(batch_id))
            for k in spec.keys:
                events = events.filter(F.col(k).isNotNull())
            if spec.source == "trade":
                events = events.filter(F.col("trade_dts").isNotNull())
            if not spec.take_deletes and batch_id >= first:
                events = events.filter(F.col("record_type") != "D")
            tbl = self.keyed_table(name)
            if tbl.exists():
                # Several steps read the batch, so its lines are parsed once.
                path = f"{self.target}/work/{name}-{batch_id}"
                events.write.mode("overwrite").parquet(path)
                events = self.spark.read.schema(events.schema).parquet(path)
                buckets = tbl.touched(events, batch_id)
                state = H.rechain_touched(
                    tbl.read(buckets), events, list(spec.keys), list(spec.order), next_of=spec.next_of, replace_batch=batch_id,
                    end_col=spec.end_col,
                )
            else:
                buckets = list(range(tbl.buckets))
                state = H.chain_events(events, list(spec.keys), list(spec.order), next_of=spec.next_of, end_col=spec.end_col)
            self._write("silver", name, batch_id, state, lambda d, t=tbl, b=buckets: t.put(d, b, batch_id))

        totals, cash = self.cash_totals(), self.keyed_table("cash_history")
        self._write("silver", "cash_totals", batch_id, *totals.next_state(cash, self.current_cash_amounts))

        h = w.changes("holding").filter((F.col("batch_id") == F.lit(batch_id)) & (F.col("record_type") != "D"))
        self._write_batch("silver", "holding_history", batch_id, h, self.batch_table("holding_history"))
        p = w.prospects.filter(F.col("batch_id") == F.lit(batch_id))
        self._write_batch("silver", "prospect", batch_id, p, self.batch_table("prospect"))

        # Customers and accounts: dimension-sized, rebuilt from every batch loaded so far.
        for name, df in (("customers", w.customer_history), ("accounts", w.account_history)):
            tbl = self.table(name)
            self._write("silver", name, batch_id, df, lambda d, t=tbl: t.commit(d))

        if batch_id < first:
            for name, df in (
                ("companies", w.finwire_companies), ("securities", w.finwire_securities), ("financials", w.finwire_financials),
                ("date", w.dim_date), ("time", w.dim_time), ("status_type", w.dim_status_type), ("trade_type", w.trade_types),
                ("industry", w.dim_industry), ("tax_rate", w.dim_tax_rate), ("broker", w.dim_broker),
            ):
                tbl = self.table(name)
                self._write("silver", name, batch_id, df, lambda d, t=tbl: t.commit(d))

        from lakeload.plans.quality import MessageTable, batch_messages

        # Rules see customers and accounts as of this batch, also when later ones are loaded.
        next_batch = w.calendar.effective(F.lit(batch_id + 1))
        stored = self.stored_histories()
        for name in ("customer_history", "account_history") if batch_id >= first else ():
            end = F.when(F.col("end_ts") < next_batch, F.col("end_ts"))
            stored[name] = stored[name].filter(F.col("effective") < next_batch).withColumns({"end_ts": end, "is_current": end.isNull()})
        w.__dict__.update(stored)
        msgs = MessageTable(self.spark, f"{self.target}/silver/messages")
        found = batch_messages(w, loading=batch_id).filter(F.col("batch_id") == F.lit(batch_id))
        path = f"{self.target}/work/messages-{batch_id}"
        self._write("silver", "messages", batch_id, found, lambda d: d.write.mode("overwrite").parquet(path))
        msgs.replace(batch_id, self.spark.read.schema(MessageTable.SCHEMA).parquet(path))

    def cash_totals(self) -> RunningTotals:
        """Cash per account and day, kept current from the cash history's touched buckets."""
        return RunningTotals(self.spark, f"{self.target}/silver/cash_totals", CASH_TOTALS)

    @staticmethod
    def current_cash_amounts(cash: DataFrame) -> DataFrame:
        return cash_amounts(cash.filter(F.col("record_type").isin("I", "U") & F.col("superseded_batch").isNull()))

    def stored_histories(self) -> dict[str, DataFrame]:
        """Customer, account and trade histories as last committed, in the model's columns."""
        th = self.keyed_table("trade_history").read()
        return {
            "customer_history": self.table("customers").read(),
            "account_history": self.table("accounts").read(),
            "trade_history": th.filter(F.col("record_type").isin("I", "U")).select(
                "trade_id", F.col("trade_dts").alias("effective"), "end_ts", F.col("end_ts").isNull().alias("is_current"),
                *TRADE_VERSION_COLS,
            ),
        }

    def current_trades(self) -> DataFrame:
        s = self.keyed_table("trade_history").read()
        return s.filter(F.col("record_type").isin("I", "U") & F.col("end_ts").isNull()).select(
            "trade_id", F.col("trade_dts").alias("effective"), F.lit(None).cast("timestamp").alias("end_ts"),
            F.lit(True).alias("is_current"), *[c for c in s.columns if c in (
                "batch_id", "status_id", "trade_type_id", "is_cash", "symbol", "quantity", "bid_price", "account_id",
                "exec_name", "trade_price", "charge", "commission", "tax")]
        )

    # ------------------------------------------------------------------ gold
    def gold_model(self) -> Warehouse:
        """A model whose silver tables are the stored current versions."""
        w = self._bronze_model()
        stored = {
            "trades_current": self.current_trades(),
            "customer_history": self.table("customers").read(),
            "account_history": self.table("accounts").read(),
            "market_upserted": self.keyed_table("daily_market").read().filter(F.col("superseded_batch").isNull()).select("dm_date", "symbol", "close_price", "high_price", "low_price", "volume", "batch_id"),
            "finwire_companies": self.table("companies").read(),
            "finwire_securities": self.table("securities").read(),
            "dim_date": self.table("date").read(),
            "trade_types": self.table("trade_type").read(),
            "dim_industry": self.table("industry").read(),
            "dim_time": self.table("time").read(),
            "dim_status_type": self.table("status_type").read(),
            "dim_tax_rate": self.table("tax_rate").read(),
            "dim_broker": self.table("broker").read(),
        }
        ch = self.keyed_table("cash_history").read()
        stored["cash_history"] = ch.filter(F.col("record_type").isin("I", "U")).withColumn("is_current", F.col("superseded_batch").isNull())
        stored["cash_totals"] = self.cash_totals().read()
        wh = self.keyed_table("watch_history").read()
        stored["watch_history"] = wh.filter(F.col("record_type").isin("I", "U")).select(
            "customer_id", "symbol", F.col("w_dts").alias("effective"), "end_ts", F.col("end_ts").isNull().alias("is_current"), "action", "batch_id"
        )
        holdings = self.batch_table("holding_history").read()
        trades = stored["trades_current"].select("trade_id", "account_id", "symbol", F.col("effective").alias("trade_dts"), "trade_price")
        stored["holding_history"] = holdings.join(trades, "trade_id", "left").withColumn("qty_change", F.col("after_qty") - F.col("before_qty"))
        w.__dict__.update(stored)
        return w

    def gold(self, batch_id: int) -> None:
        """Rebuild all dimensions, then all facts, from the current silver tables."""
        w = self.gold_model()
        for name in GOLD_TABLES:
            self._write("gold", name, batch_id, getattr(w, name), lambda d, t=self.gold_table(name): t.commit(d))

    def run_batch(self, batch_id: int) -> None:
        self.bronze(batch_id)
        self.silver(batch_id)
        self.gold(batch_id)
