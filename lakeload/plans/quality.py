"""Data-quality checks of a load and the message table they feed.

Each checked table is scanned once: all row rules of the table are counted in one
aggregate per batch (``operators.quality.check``); the duplicate-id check is one more
aggregate by (batch, id). Rules count typed values, never values already defaulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.quality import MESSAGE_COLUMNS, Rule, check, to_messages
from lakeload.plans.model import Warehouse
from lakeload.session import run_dir
from lakeload.tables import VersionedTable

INTEGRITY_TABLES = ("customer_history", "account_history", "trade_history", "trade_history_batch_rule")


def _batches(w: Warehouse) -> DataFrame:
    """The batches of a load (historical batch and the change batches)."""
    last = w.batches[-1]
    return w.spark.range(1, last + 1).select(F.col("id").cast("int").alias("batch_id"))


def customer_rows(w: Warehouse) -> DataFrame:
    """Customer rows of each batch: XML actions (historical batch) and change-file rows."""
    flat = w.actions_flat.select(
        "batch_id", F.col("action_type").alias("kind"), "customer_id", "tax_id", "tier", "dob"
    )
    files = w.customer_changes.select("batch_id", F.col("record_type").alias("kind"), "customer_id", "tax_id", "tier", "dob")
    return flat.unionByName(files)


def account_rows(w: Warehouse) -> DataFrame:
    """Account rows of each batch that open or set an account."""
    flat = w.actions_flat.filter(F.col("account_id").isNotNull() & F.col("action_type").isin("NEW", "ADDACCT")).select(
        "batch_id", "account_id", "customer_id"
    )
    files = w.changes("account").filter(F.col("record_type").isin("I", "U")).select("batch_id", "account_id", "customer_id")
    return flat.unionByName(files)


def _rule_counts(w: Warehouse) -> dict[str, DataFrame]:
    """Row-rule counts per table, each from one pass: batch_id, source_table, rule, severity, violations."""
    as_of = w.calendar.as_of_date(F.col("batch_id"))
    cust = check(
        customer_rows(w),
        [
            Rule("customer_id_null", F.col("customer_id").isNull(), "Reject"),
            Rule("tax_id_null", F.col("kind").isin("NEW", "I") & F.col("tax_id").isNull(), "Reject"),
            Rule("dq_tier_domain", F.col("tier").isNotNull() & ~F.col("tier").isin(1, 2, 3)),
            Rule("dq_dob_future", F.col("dob") > as_of),
        ],
        "customer",
    )
    acct = check(account_rows(w), [Rule("account_customer_null", F.col("customer_id").isNull(), "Reject")], "account")
    trade = check(
        w.changes("trade"),
        [
            Rule("trade_id_null", F.col("trade_id").isNull(), "Reject"),
            Rule("quantity_positive", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
            Rule("bid_price_positive", F.col("bid_price").isNull() | (F.col("bid_price") <= 0)),
        ],
        "trade_changes",
    )
    return {"customer": cust, "account": acct, "trade": trade}


def _per_batch(w: Warehouse, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Counts of the given rules for every batch, zero where a batch had no rows."""
    c = counts.filter(F.col("rule").isin(*rules)).select("batch_id", "rule", "severity", "violations")
    want = _batches(w).select(
        "batch_id", F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule")
    )
    return want.join(c, ["batch_id", "rule"], "left").select(
        "batch_id", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def dq_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing required keys, per batch and rule (typed values, before defaults)."""
    w = Warehouse(spark, root)
    counts = _rule_counts(w)
    c = counts["customer"].unionByName(counts["account"]).unionByName(counts["trade"])
    rules = ["customer_id_null", "tax_id_null", "account_customer_null", "trade_id_null"]
    return _per_batch(w, c, rules).select("batch_id", "rule", F.lit("Reject").alias("severity"), "violations")


def dq_tier_domain(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with a tier outside 1, 2, 3, per batch."""
    w = Warehouse(spark, root)
    rows = customer_rows(w)
    agg = rows.groupBy("batch_id").agg(
        F.count_if(F.col("tier").isNotNull()).alias("checked"),
        F.count_if(F.col("tier").isNotNull() & ~F.col("tier").isin(1, 2, 3)).alias("violations"),
    )
    return _batches(w).join(agg, "batch_id", "left").select(
        "batch_id", F.coalesce("checked", F.lit(0)).alias("checked"), F.coalesce("violations", F.lit(0)).alias("violations")
    )


def dq_dob_future(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows born after their batch's as-of date, per batch."""
    w = Warehouse(spark, root)
    rows = customer_rows(w).withColumn("as_of", w.calendar.as_of_date(F.col("batch_id")))
    agg = rows.groupBy("batch_id").agg(F.count_if(F.col("dob") > F.col("as_of")).alias("violations"))
    return _batches(w).join(agg, "batch_id", "left").select(
        "batch_id", w.calendar.as_of_date(F.col("batch_id")).alias("as_of"), F.coalesce("violations", F.lit(0)).alias("violations")
    )


def dq_trade_positive(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows with a missing or non-positive quantity or bid price, per batch."""
    w = Warehouse(spark, root)
    return _per_batch(w, _rule_counts(w)["trade"], ["quantity_positive", "bid_price_positive"])


def _integrity_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "customer_history": w.customer_history,
        "account_history": w.account_history,
        "trade_history": w.trade_history,
        "trade_history_batch_rule": w.trade_history_batch_rule,
    }


def dq_interval_order(spark: SparkSession, root: str) -> DataFrame:
    """History rows ending before they start, per history table."""
    w = Warehouse(spark, root)
    out = None
    for name, h in _integrity_tables(w).items():
        row = h.agg(
            F.lit(name).alias("history_table"),
            F.count_if(F.col("end_ts").isNotNull()).alias("checked"),
            F.count_if(F.col("end_ts") < F.col("effective")).alias("violations"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _duplicates(w: Warehouse) -> DataFrame:
    trades = w.changes("trade").select(F.lit("trade").alias("source"), "batch_id", F.col("trade_id").alias("id"))
    flat = w.actions_flat.filter(F.col("action_type") == "NEW").select(
        F.lit("customer").alias("source"), "batch_id", F.col("customer_id").alias("id")
    )
    files = w.customer_changes.select(F.lit("customer").alias("source"), "batch_id", F.col("customer_id").alias("id"))
    rows = trades.unionByName(flat).unionByName(files).filter(F.col("id").isNotNull())
    return rows.groupBy("source", "batch_id", "id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)


def dq_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring in more than one kept row of a batch (trades, customers)."""
    return _duplicates(Warehouse(spark, root))


def _orphan_accounts(w: Warehouse) -> DataFrame:
    acc = w.accounts_current.select("account_id", "customer_id")
    cust = w.customers_current.select(F.col("customer_id").alias("_c"))
    j = acc.join(cust, F.col("customer_id") == F.col("_c"), "left_anti")
    return j.select(
        "account_id",
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("no_current_customer")).alias("reason"),
    )


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts whose customer is not a current customer."""
    return _orphan_accounts(Warehouse(spark, root))


def orphan_trades(spark: SparkSession, root: str) -> DataFrame:
    """Current trades pointing to an unknown account or a symbol not on the wire."""
    w = Warehouse(spark, root)
    t = w.trades_current.select("trade_id", "account_id", "symbol")
    accounts = w.account_history.select(F.col("account_id").alias("_a")).distinct().withColumn("_has_a", F.lit(True))
    symbols = w.finwire_securities.select(F.col("symbol").alias("_s")).withColumn("_has_s", F.lit(True))
    j = t.join(accounts, F.col("account_id") == F.col("_a"), "left").join(symbols, F.col("symbol") == F.col("_s"), "left")
    out = j.select(
        "trade_id",
        "account_id",
        "symbol",
        F.col("_has_a").isNull().alias("missing_account"),
        F.col("_has_s").isNull().alias("missing_symbol"),
    )
    return out.filter(F.col("missing_account") | F.col("missing_symbol"))


def orphan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per child-parent pair: child rows, orphan rows and distinct orphan references."""
    w = Warehouse(spark, root)
    pairs = {
        "holding_trade": (w.changes("holding").select(F.col("trade_id").alias("ref")), w.trade_history.select(F.col("trade_id").alias("ref"))),
        "watch_customer": (w.watch_history.select(F.col("customer_id").alias("ref")), w.customer_history.select(F.col("customer_id").alias("ref"))),
        "cash_account": (w.cash_history.select(F.col("account_id").alias("ref")), w.account_history.select(F.col("account_id").alias("ref"))),
        "trade_account": (w.trade_history.select(F.col("account_id").alias("ref")), w.account_history.select(F.col("account_id").alias("ref"))),
    }
    out = None
    for name, (child, parent) in pairs.items():
        found = parent.filter(F.col("ref").isNotNull()).distinct().withColumn("_found", F.lit(True))
        j = child.join(found, "ref", "left")
        orphan = F.col("_found").isNull()
        row = j.agg(
            F.lit(name).alias("pair"),
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(orphan).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("ref"))).alias("orphan_keys"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _date_id_problems(w: Warehouse) -> DataFrame:
    f = w.ref_fields("date")
    d_id = F.get(F.col("_f"), 0)
    d_val = F.get(F.col("_f"), 1)
    reason = (
        F.when(~F.coalesce(d_id.rlike("^[0-9]{8}$"), F.lit(False)), F.lit("format"))
        .when(F.try_to_date(d_val, "yyyy-MM-dd").isNull() | ~F.coalesce(d_val.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False)), F.lit("bad_date"))
        .when(F.regexp_replace(d_val, "-", "") != d_id, F.lit("mismatch"))
    )
    return f.select("rec_id", d_id.alias("date_id_text"), d_val.alias("date_value_text"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def dq_date_id_format(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows whose id is not eight digits or disagrees with their date."""
    return _date_id_problems(Warehouse(spark, root))


class MessageTable:
    """Audit messages by batch; running a batch again replaces its messages."""

    SCHEMA = "batch_id int, component_name string, source_table string, severity string, violations bigint, message_text string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def replace(self, batch_id: int, messages: DataFrame) -> None:
        others = self.read().filter(F.col("batch_id") != F.lit(batch_id))
        self.table.commit(others.unionByName(messages.select(*MESSAGE_COLUMNS)))

    def read(self) -> DataFrame:
        if self.table.current_version() is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.table.read()


def batch_messages(w: Warehouse, loading: int | None = None) -> DataFrame:
    """Message rows of every rule for every batch of the load (violations > 0 only).

    Rules about whole tables belong to no batch's lines: their messages carry the batch
    ``loading``, or without it the batch that completed the table.
    """
    counts = _rule_counts(w)
    src = {
        "customer": F.when(F.col("batch_id") < w.calendar.first_change_batch, F.lit("customer_actions_flat")).otherwise(F.lit("customer_changes")),
        "account": F.when(F.col("batch_id") < w.calendar.first_change_batch, F.lit("customer_actions_flat")).otherwise(F.lit("account_changes")),
        "trade": F.lit("trade_changes"),
    }
    parts = [to_messages(c.withColumn("source_table", src[k])) for k, c in counts.items()]
    last = loading or w.batches[-1]
    for name, h in _integrity_tables(w).items():
        n = h.agg(F.count_if(F.col("end_ts") < F.col("effective")).alias("violations"))
        parts.append(
            to_messages(
                n.select(
                    F.lit(last).alias("batch_id"), F.lit(name).alias("source_table"), F.lit(f"interval_order_{name}").alias("rule"),
                    F.lit("Alert").alias("severity"), "violations",
                )
            )
        )
    dups = _duplicates(w).groupBy("source", "batch_id").agg(F.count(F.lit(1)).alias("violations"))
    parts.append(
        to_messages(
            dups.select(
                "batch_id",
                F.when(F.col("source") == "trade", F.lit("trade_changes")).otherwise(
                    F.when(F.col("batch_id") < w.calendar.first_change_batch, F.lit("customer_actions_flat")).otherwise(F.lit("customer_changes"))
                ).alias("source_table"),
                F.concat(F.lit("duplicate_"), F.col("source"), F.lit("_id")).alias("rule"),
                F.lit("Alert").alias("severity"),
                "violations",
            )
        )
    )
    for rule, source, df in (
        ("orphan_accounts", "account_history", _orphan_accounts(w)),
        ("dq_date_id_format", "date", _date_id_problems(w)),
    ):
        n = df.agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            to_messages(
                n.select(F.lit(loading or 1).alias("batch_id"), F.lit(source).alias("source_table"), F.lit(rule).alias("rule"), F.lit("Alert").alias("severity"), "violations")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_messages(spark: SparkSession, root: str) -> DataFrame:
    """Run every rule, append the failed ones to the message table batch by batch, return it.

    The parsed actions and typed changes that many rules share are written once in the
    run's folder; the rules of all batches then run in one job whose few message rows are
    staged there too, and each batch's append reads only that staged table, so the
    histories behind the rules are not recomputed per batch.
    """
    base = run_dir(spark, "dq_messages")
    w = Warehouse(spark, root).stage(base + "/shared")
    table = MessageTable(spark, base + "/messages")
    batch_messages(w).select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(base + "/staged")
    staged = spark.read.schema(MessageTable.SCHEMA).parquet(base + "/staged")
    for b in w.batches:
        table.replace(b, staged.filter(F.col("batch_id") == F.lit(b)))
    return table.read()

