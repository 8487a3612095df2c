"""The warehouse model: every typed table, history, dimension and fact of a load.

``Warehouse(spark, root)`` builds each table lazily, once, as a DataFrame over the raw
input tables under ``root``; tables that build on others reuse the same DataFrame objects,
so one query plan holds each raw scan and each shared step once. Nothing here runs a Spark
action (batch-sized join sides are left to adaptive execution's measured-size broadcast).
The named jobs in the sibling modules select from this model.

Layers (as in a medallion warehouse):

* typed change rows per source (``changes``), rejected lines (``quarantine``);
* version histories: trades, cash, watches, customers, accounts; holdings enriched with
  trades; keyed tables for market data and accounts (type-1 upsert);
* reference dimensions and the financial wire (companies, securities, financials);
* star schema: dimensions with unknown members and the facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.config import DEFAULT_CALENDAR, BatchCalendar
from lakeload.functions import layouts as L
from lakeload.functions.fields import field, gender_code, phone, split_trimmed, typed
from lakeload.functions.records import csv_fields, fixed_width
from lakeload.operators import history as H
from lakeload.operators.changes import quarantine, typed_changes
from lakeload.operators.running_totals import totals
from lakeload.operators.star import resolve_key, with_unknown_member
from lakeload.session import prepare
from lakeload.sources import tables as T
from lakeload.sources.xml_actions import distinct_actions, flatten_actions, parse_actions

CUSTOMER_ATTRS = (
    "tax_id",
    "last_name",
    "first_name",
    "middle_name",
    "gender",
    "tier",
    "dob",
    "address_line1",
    "address_line2",
    "postal_code",
    "city",
    "state_prov",
    "country",
    "email1",
    "email2",
    "local_tax_id",
    "national_tax_id",
)
ACCOUNT_ATTRS = ("customer_id", "broker_id", "account_name", "tax_status", "status")
TRADE_VERSION_COLS = (
    "batch_id",
    "status_id",
    "trade_type_id",
    "is_cash",
    "symbol",
    "quantity",
    "bid_price",
    "account_id",
    "exec_name",
    "trade_price",
    "charge",
    "commission",
    "tax",
)
TRADE_EVENT_ORDER = ("trade_dts", "batch_id", "cdc_seq", "rec_id")


def _is_version() -> Column:
    return F.col("record_type").isin("I", "U")


CASH_TOTALS = ("cash_date", "account_id")


def cash_amounts(cash: DataFrame) -> DataFrame:
    """Cash rows as they enter the totals of an account and day."""
    return cash.select(F.to_date("ct_dts").alias("cash_date"), "account_id", F.col("amount").cast("decimal(20,2)").alias("amount"))


class Warehouse:
    """Lazily built tables of one load over the raw input tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: BatchCalendar = DEFAULT_CALENDAR,
        inputs: dict[str, DataFrame] | None = None,
        hot_key_rows: int | None = None,
    ):
        self.spark = prepare(spark)
        self.root = root
        self.calendar = calendar
        # Raw tables that do not lie under ``root``, by name.
        self.inputs = inputs or {}
        # Keys with more rows than this are chained split into ranges (None: one window per key).
        self.hot_key_rows = hot_key_rows
        self._lines: dict[str, DataFrame] = {}
        self._changes: dict[str, DataFrame] = {}

    def stage(self, folder: str, sources: tuple[str, ...] = ("trade", "customer", "account")) -> "Warehouse":
        """Write the costliest shared steps once under ``folder`` and build on the copies.

        A job that asks many questions of one load (every quality rule, say) would otherwise
        re-run the XML parse and the line typing in each branch of its plan. The flattened
        actions and the typed change rows of ``sources`` are written as Parquet under
        ``folder`` (a folder shared by the cluster, such as one from ``run_dir``), which
        also cuts their lineage, and every table built afterwards reads them from there.
        """
        path = f"{folder.rstrip('/')}/actions_flat"
        self.actions_flat.write.mode("overwrite").parquet(path)
        self.__dict__["actions_flat"] = self.spark.read.parquet(path)
        for source in sources:
            path = f"{folder.rstrip('/')}/changes_{source}"
            self.changes(source).write.mode("overwrite").parquet(path)
            self._changes[source] = self.spark.read.parquet(path)
        return self

    def up_to(self, batch_id: int) -> "Warehouse":
        """The trades, customers and accounts as they stood after ``batch_id``.

        Built from this model's typed changes and actions, which are shared when staged.
        """
        w = Warehouse(self.spark, self.root, self.calendar, self.inputs, self.hot_key_rows)
        w._changes = {s: self.changes(s).filter(F.col("batch_id") <= batch_id) for s in ("trade", "customer", "account")}
        w.__dict__["actions_flat"] = self.actions_flat.filter(F.col("batch_id") <= batch_id)
        return w

    def _chain(self, events: DataFrame, keys, order, **kw) -> DataFrame:
        return H.chain_versions(events, keys, order, hot_key_rows=self.hot_key_rows, **kw)

    # ------------------------------------------------------------------ raw inputs
    def input(self, name: str) -> DataFrame:
        """A raw table as it was given, or from the folder of the load."""
        return self.inputs[name] if name in self.inputs else T.read_input(self.spark, self.root, name)

    def lines(self, name: str) -> DataFrame:
        """Raw line table ``name`` (``rec_id, batch_id, file_name, raw_line``)."""
        if name not in self._lines:
            self._lines[name] = T.as_lines(self.input(name), name)
        return self._lines[name]

    @cached_property
    def actions_raw(self) -> DataFrame:
        return self.input(T.ACTION_TABLE)

    def ref_fields(self, key: str) -> DataFrame:
        """Trimmed pipe fields (``_f``) of one reference file, with ``rec_id``."""
        refs = self.lines("ref_lines")
        return refs.filter(F.col("file_name") == F.lit(L.REF_FILES[key])).select(
            "rec_id", split_trimmed("raw_line").alias("_f")
        )

    # ------------------------------------------------------------------ typed change rows
    def changes(self, source: str) -> DataFrame:
        """Typed, deduplicated change rows of a pipe source (with ``rec_id``)."""
        if source not in self._changes:
            lay = L.PIPE_LAYOUTS[source]
            self._changes[source] = typed_changes(
                self.lines(lay.table),
                lay,
                first_change_batch=self.calendar.first_change_batch,
            )
        return self._changes[source]

    def rejected(self, source: str) -> DataFrame:
        lay = L.PIPE_LAYOUTS[source]
        return quarantine(self.lines(lay.table), lay, first_change_batch=self.calendar.first_change_batch)

    @cached_property
    def customer_changes(self) -> DataFrame:
        """Customer change rows with the three phones formatted."""
        c = self.changes("customer")
        phones = [
            phone(*[F.col(f"phone{n}_{p}") for p in ("ctry", "area", "local", "ext")]).alias(f"phone{n}")
            for n in (1, 2, 3)
        ]
        keep = [n for n in L.CUSTOMER.names if not n.startswith("phone")]
        out = c.select("rec_id", "batch_id", "record_type", "cdc_seq", *keep, *phones)
        return out.withColumn("gender", gender_code(F.col("gender")))

    # ------------------------------------------------------------------ XML actions
    @cached_property
    def actions_nested(self) -> DataFrame:
        return parse_actions(self.actions_raw)

    @cached_property
    def actions_flat(self) -> DataFrame:
        """One typed row per distinct action (with ``rec_id`` of its first occurrence)."""
        return distinct_actions(flatten_actions(self.actions_nested))

    # ------------------------------------------------------------------ trade history
    @cached_property
    def trade_events(self) -> DataFrame:
        """Trade change rows that can be placed in time (key and time present)."""
        t = self.changes("trade")
        return t.filter(F.col("trade_id").isNotNull() & F.col("trade_dts").isNotNull())

    @cached_property
    def trade_history(self) -> DataFrame:
        """Full trade history: a version per I/U change, ended by the next change."""
        chained = self._chain(
            self.trade_events, ["trade_id"], TRADE_EVENT_ORDER, next_of="trade_dts", is_version=_is_version()
        )
        return chained.select(
            "trade_id", F.col("trade_dts").alias("effective"), "end_ts", "is_current", *TRADE_VERSION_COLS
        )

    @cached_property
    def trades_current(self) -> DataFrame:
        return self.trade_history.filter(F.col("is_current"))

    @cached_property
    def trade_history_batch_rule(self) -> DataFrame:
        """Trade versions under the literal batch rule (see ``history.batch_rule_apply``)."""
        t = self.changes("trade").filter(F.col("trade_id").isNotNull())
        carried = ["batch_id", "status_id", "account_id", "quantity", "trade_price"]
        cols = ["trade_id", "effective", "end_ts", "is_current", *carried]
        state = t.filter(F.col("batch_id") < F.lit(self.calendar.first_change_batch)).select(
            "trade_id",
            F.col("trade_dts").alias("effective"),
            F.lit(None).cast("timestamp").alias("end_ts"),
            F.lit(True).alias("is_current"),
            *carried,
        )
        for b in self.change_batches_of("trade_lines"):
            rows = t.filter(F.col("batch_id") == F.lit(b)).select("trade_id", "record_type", "trade_dts", *carried)
            state = H.batch_rule_apply(state, rows, ["trade_id"], time_col="trade_dts")
        return state.select(*cols)

    @cached_property
    def change_batches(self) -> list[int]:
        """Ids of the incremental batches that any source has lines of, in order."""
        return self.change_batches_of(*T.PIPE_TABLES, "prospect_lines")

    def change_batches_of(self, *tables: str) -> list[int]:
        """Ids of the incremental batches that the given tables have lines of, in order."""
        found = None
        for name in tables:
            ids = self.input(name).select(F.col("batch_id").cast("int").alias("batch_id"))
            found = ids if found is None else found.unionByName(ids)
        later = found.filter(F.col("batch_id") >= F.lit(self.calendar.first_change_batch)).distinct()
        return sorted(r.batch_id for r in later.collect())

    @property
    def batches(self) -> list[int]:
        """Ids of all batches: the historical one, then the incremental ones."""
        return [self.calendar.first_change_batch - 1, *self.change_batches]

    # ------------------------------------------------------------------ other histories
    @cached_property
    def cash_history(self) -> DataFrame:
        c = self.changes("cash").filter(F.col("account_id").isNotNull() & F.col("ct_dts").isNotNull())
        chained = self._chain(
            c, ["account_id", "ct_dts"], ["batch_id", "cdc_seq", "rec_id"], next_of="batch_id",
            is_version=_is_version(), end_col="superseded_batch",
        )
        return chained.select(
            "account_id", "ct_dts", "amount", "ct_name", "batch_id", "superseded_batch", "is_current"
        )

    @cached_property
    def watch_history(self) -> DataFrame:
        wt = self.changes("watch").filter(
            F.col("customer_id").isNotNull() & F.col("symbol").isNotNull() & F.col("w_dts").isNotNull()
        )
        chained = self._chain(
            wt, ["customer_id", "symbol"], ["w_dts", "batch_id", "cdc_seq", "rec_id"], next_of="w_dts", is_version=_is_version()
        )
        return chained.select(
            "customer_id", "symbol", F.col("w_dts").alias("effective"), "end_ts", "is_current", "action", "batch_id"
        )

    @cached_property
    def holding_history(self) -> DataFrame:
        h = self.changes("holding").filter(F.col("record_type") != F.lit("D"))
        trades = self.trades_current.select(
            "trade_id", "account_id", "symbol", F.col("effective").alias("trade_dts"), "trade_price"
        )
        j = h.join(trades, "trade_id", "left")
        return j.select(
            "batch_id", "record_type", "holding_trade_id", "trade_id", "before_qty", "after_qty",
            (F.col("after_qty") - F.col("before_qty")).alias("qty_change"),
            "account_id", "symbol", "trade_dts", "trade_price",
        )

    @cached_property
    def market_upserted(self) -> DataFrame:
        """Keyed daily market table after all batches (deletes ignored)."""
        m = self.changes("market").filter(F.col("dm_date").isNotNull() & F.col("symbol").isNotNull())
        cols = ["dm_date", "symbol", "close_price", "high_price", "low_price", "volume", "batch_id"]
        kept = m.filter((F.col("batch_id") < F.lit(self.calendar.first_change_batch)) | (F.col("record_type") != F.lit("D")))
        return H.latest_per_key(kept, ["dm_date", "symbol"], ["batch_id", "cdc_seq", "rec_id"]).select(*cols)

    # ------------------------------------------------------------------ customers
    def _customer_events(self) -> DataFrame:
        a = self.actions_flat.filter(
            F.col("action_type").isin("NEW", "UPDCUST", "INACT") & F.col("customer_id").isNotNull()
        )
        xml = a.select(
            "customer_id",
            F.col("action_ts").alias("effective"),
            "batch_id",
            F.lit(None).cast("bigint").alias("cdc_seq"),
            "rec_id",
            F.col("action_type").alias("kind"),
            F.when(F.col("action_type") == "INACT", F.lit("INAC")).otherwise(F.lit("ACTV")).alias("status"),
            *[F.when(F.col("action_type") == "INACT", F.lit(None)).otherwise(F.col(c)).alias(c) for c in CUSTOMER_ATTRS],
        )
        files = H.latest_per_key(
            self.changes("customer").filter(F.col("customer_id").isNotNull()),
            ["customer_id", "batch_id"],
            ["cdc_seq", "rec_id"],
        )
        files = files.select(
            "customer_id",
            self.calendar.effective(F.col("batch_id")).alias("effective"),
            "batch_id",
            "cdc_seq",
            "rec_id",
            F.col("record_type").alias("kind"),
            F.col("status_id").alias("status"),
            *CUSTOMER_ATTRS,
        )
        return xml.unionByName(files)

    @cached_property
    def customer_history(self) -> DataFrame:
        order = ["effective", "cdc_seq", "rec_id"]
        ev = H.forward_fill(
            self._customer_events(), ["customer_id"], order, CUSTOMER_ATTRS,
            resets=F.col("kind").isin("NEW", "I", "U", "D"),
        )
        chained = self._chain(ev, ["customer_id"], order, next_of="effective", is_version=F.col("kind") != F.lit("D"))
        return chained.select(
            "customer_id", "effective", "end_ts", "is_current", "status",
            *[gender_code(F.col(c)).alias(c) if c == "gender" else F.col(c) for c in CUSTOMER_ATTRS],
        )

    # ------------------------------------------------------------------ accounts
    def _account_base_events(self) -> DataFrame:
        a = self.actions_flat.filter(
            F.col("account_id").isNotNull() & F.col("action_type").isin("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")
        )
        kind = F.col("action_type")
        xml = a.select(
            "account_id",
            F.col("action_ts").alias("effective"),
            "batch_id",
            F.lit(None).cast("bigint").alias("cdc_seq"),
            "rec_id",
            kind.alias("kind"),
            "customer_id",
            "broker_id",
            "account_name",
            "tax_status",
            F.when(kind.isin("NEW", "ADDACCT"), F.lit("ACTV")).when(kind == "CLOSEACCT", F.lit("INAC")).alias("status"),
        )
        files = H.latest_per_key(
            self.changes("account").filter(F.col("account_id").isNotNull()),
            ["account_id", "batch_id"],
            ["cdc_seq", "rec_id"],
        ).select(
            "account_id",
            self.calendar.effective(F.col("batch_id")).alias("effective"),
            "batch_id",
            "cdc_seq",
            "rec_id",
            F.col("record_type").alias("kind"),
            "customer_id",
            "broker_id",
            "account_name",
            "tax_status",
            F.col("status_id").alias("status"),
        )
        return xml.unionByName(files)

    def _account_chain(self, events: DataFrame) -> DataFrame:
        order = ["effective", "cdc_seq", "rec_id"]
        ev = H.forward_fill(
            events, ["account_id"], order, ACCOUNT_ATTRS, resets=F.col("kind").isin("NEW", "ADDACCT", "I", "U", "D")
        )
        return self._chain(ev, ["account_id"], order, next_of="effective", is_version=F.col("kind") != F.lit("D"))

    @cached_property
    def account_history(self) -> DataFrame:
        """Account versions; an inactivated customer closes each of its open accounts.

        The accounts a customer owns when it is inactivated come from a first chaining
        without inactivations (an as-of join on customer id and validity interval); the
        resulting closing events are then chained with all others. An account that one
        inactivation closed stays closed for the next ones until an event opens it again.
        """
        base = self._account_base_events()
        order = [F.col(c).asc_nulls_first() for c in ("effective", "cdc_seq", "rec_id")]
        states = F.count("status").over(Window.partitionBy("account_id").orderBy(*order))
        first = self._account_chain(base.withColumn("_state", states))
        inact = self.actions_flat.filter((F.col("action_type") == "INACT") & F.col("customer_id").isNotNull()).select(
            F.col("customer_id").alias("_c"), F.col("action_ts").alias("_t"), F.col("rec_id").alias("_r"), F.col("batch_id").alias("_b")
        )
        open_at = first.filter(F.col("status") == F.lit("ACTV")).join(
            inact,
            (F.col("customer_id") == F.col("_c"))
            & (F.col("effective") <= F.col("_t"))
            & (F.col("end_ts").isNull() | (F.col("_t") < F.col("end_ts"))),
        )
        open_at = open_at.groupBy("account_id", "_state").agg(F.min(F.struct("_t", "_r", "_b", "_c")).alias("_i")).select("account_id", "_i.*")
        closing = open_at.select(
            "account_id",
            F.col("_t").alias("effective"),
            F.col("_b").alias("batch_id"),
            F.lit(None).cast("bigint").alias("cdc_seq"),
            F.col("_r").alias("rec_id"),
            F.lit("INACT").alias("kind"),
            F.col("_c").alias("customer_id"),
            F.lit(None).cast("bigint").alias("broker_id"),
            F.lit(None).cast("string").alias("account_name"),
            F.lit(None).cast("int").alias("tax_status"),
            F.lit("INAC").alias("status"),
        )
        chained = self._account_chain(base.unionByName(closing))
        return chained.select(
            "account_id", "effective", "end_ts", "is_current", "customer_id", "broker_id", "account_name", "tax_status", "status"
        )

    @cached_property
    def account_upserted(self) -> DataFrame:
        """Type-1 account table: batch-1 state, then each change batch merged in place."""
        first = self.calendar.first_change_batch
        # State as of the end of batch 1: the versions that began before the first change day,
        # inactivation closes included.
        hist = self.account_history.filter(F.col("effective") < self.calendar.effective(F.lit(first)))
        last = H.latest_per_key(hist, ["account_id"], ["effective"]).select(
            "account_id", "customer_id", "broker_id", "account_name", "tax_status", "status", F.lit(1).alias("last_batch")
        )
        state = last
        for b in self.change_batches:
            rows = H.latest_per_key(
                self.changes("account").filter((F.col("batch_id") == F.lit(b)) & F.col("account_id").isNotNull()),
                ["account_id"],
                ["cdc_seq", "rec_id"],
            ).select("account_id", "record_type", "customer_id", "broker_id", "account_name", "tax_status", "status_id", "batch_id")
            is_del = F.col("new_record_type") == F.lit("D")
            merge = {
                "customer_id": F.when(is_del, F.col("old_customer_id")).otherwise(F.coalesce("new_customer_id", "old_customer_id")),
                "broker_id": F.when(is_del, F.col("old_broker_id")).otherwise(F.col("new_broker_id")),
                "account_name": F.when(is_del, F.col("old_account_name")).otherwise(F.col("new_account_name")),
                "tax_status": F.when(is_del, F.col("old_tax_status")).otherwise(F.col("new_tax_status")),
                "status": F.when(is_del, F.lit("INAC")).otherwise(F.col("new_status_id")),
                # A delete of an unknown account adds no row.
                "last_batch": F.when(~is_del | F.col("old_last_batch").isNotNull(), F.col("new_batch_id")),
            }
            state = H.upsert_columns(state, rows, ["account_id"], merge).filter(F.col("last_batch").isNotNull())
        return state

    # ------------------------------------------------------------------ reference dims
    def _ref_table(self, key: str, fields: tuple[tuple[str, str], ...]) -> DataFrame:
        f = self.ref_fields(key)
        return f.select("rec_id", *[typed(field(F.col("_f"), i), kind).alias(n) for i, (n, kind) in enumerate(fields)])

    @cached_property
    def dim_date(self) -> DataFrame:
        d = self._ref_table("date", L.DATE_FIELDS).filter(F.col("date_value").isNotNull() & F.col("date_id").isNotNull())
        d = H.first_per_key(d, ["date_id"], ["rec_id"])
        return d.select(F.col("date_id").alias("sk_date_id"), *[n for n, _ in L.DATE_FIELDS])

    @cached_property
    def date_keys(self) -> DataFrame:
        """Date -> date id lookup (one id per calendar date; the id spelling the date wins)."""
        d = self.dim_date.select("date_value", "sk_date_id")
        spelled = F.date_format("date_value", "yyyyMMdd").cast("int") == F.col("sk_date_id")
        w = Window.partitionBy("date_value").orderBy(spelled.desc(), F.col("sk_date_id"))
        return d.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

    @cached_property
    def dim_time(self) -> DataFrame:
        t = self._ref_table("time", L.TIME_FIELDS).filter(F.col("time_id").isNotNull())
        t = H.first_per_key(t, ["time_id"], ["rec_id"])
        return t.select(F.col("time_id").alias("sk_time_id"), *[n for n, _ in L.TIME_FIELDS])

    @cached_property
    def dim_status_type(self) -> DataFrame:
        s = self._ref_table("status_type", L.STATUS_TYPE_FIELDS).filter(F.col("status_type_id").isNotNull())
        s = H.first_per_key(s, ["status_type_id"], ["rec_id"])
        return s.select(F.col("status_type_id").alias("sk_status_type_id"), "status_type_id", "status_type_name")

    @cached_property
    def trade_types(self) -> DataFrame:
        s = self._ref_table("trade_type", L.TRADE_TYPE_FIELDS).filter(F.col("trade_type_id").isNotNull())
        s = H.first_per_key(s, ["trade_type_id"], ["rec_id"])
        return s.select(F.col("trade_type_id").alias("sk_trade_type_id"), "trade_type_id", "trade_type_name", "is_sell", "is_market")

    @cached_property
    def dim_trade_type(self) -> DataFrame:
        return with_unknown_member(
            self.trade_types,
            {"sk_trade_type_id": "UNKNOWN", "trade_type_id": "UNKNOWN", "trade_type_name": "Unknown", "is_sell": False, "is_market": False},
        )

    @cached_property
    def dim_industry(self) -> DataFrame:
        s = self._ref_table("industry", L.INDUSTRY_FIELDS).filter(F.col("industry_id").isNotNull())
        s = H.first_per_key(s, ["industry_id"], ["rec_id"])
        return s.select(
            F.col("industry_id").alias("sk_industry_id"), "industry_id", "industry_name", "sector_id",
            F.lit(None).cast("string").alias("sector_name"),
        )

    @cached_property
    def dim_tax_rate(self) -> DataFrame:
        s = self._ref_table("tax_rate", L.TAX_RATE_FIELDS).filter(F.col("tax_rate_id").isNotNull())
        return H.first_per_key(s, ["tax_rate_id"], ["rec_id"]).select("tax_rate_id", "tax_rate_name", "tax_rate")

    @cached_property
    def hr(self) -> DataFrame:
        refs = self.lines("ref_lines").filter(F.col("file_name") == F.lit(L.REF_FILES["hr"]))
        return refs.select("rec_id", *csv_fields(F.col("raw_line"), L.HR_FIELDS))

    @cached_property
    def dim_broker(self) -> DataFrame:
        b = self.hr.filter((F.col("job_code") == F.lit(L.BROKER_JOB_CODE)) & F.col("employee_id").isNotNull())
        b = H.first_per_key(b, ["employee_id"], ["rec_id"])
        return b.select(
            F.col("employee_id").alias("broker_id"), "manager_id", "first_name", "last_name", "middle_initial", "branch", "office", "phone"
        )

    @cached_property
    def prospects(self) -> DataFrame:
        p = self.lines("prospect_lines")
        deduped = p.groupBy("batch_id", "raw_line").agg(F.min("rec_id").alias("rec_id"))
        return deduped.select("rec_id", "batch_id", *csv_fields(F.col("raw_line"), L.PROSPECT_FIELDS))

    # ------------------------------------------------------------------ financial wire
    @cached_property
    def finwire(self) -> DataFrame:
        """FINWIRE lines with posting time, record type and raw text."""
        f = self.lines("finwire_lines")
        return f.select(
            "rec_id",
            "file_name",
            "raw_line",
            F.substring("raw_line", 1, 15).alias("pts_text"),
            F.when(F.length("raw_line") >= 18, F.substring("raw_line", 16, 3)).alias("rec_type"),
        ).withColumn("pts", typed(F.trim(F.col("pts_text")), "ts15"))

    def _finwire_records(self, rec_type: str, layout) -> DataFrame:
        f = self.finwire.filter(F.col("rec_type") == F.lit(rec_type))
        return f.select("rec_id", "pts", *fixed_width(F.col("raw_line"), layout, start=L.FINWIRE_HEADER + 1))

    @cached_property
    def companies_all(self) -> DataFrame:
        return self._finwire_records("CMP", L.FINWIRE_CMP)

    @cached_property
    def finwire_companies(self) -> DataFrame:
        c = self.companies_all.filter(F.col("cik").isNotNull())
        c = H.latest_per_key(c, ["cik"], ["pts", "rec_id"])
        return c.select(
            "cik", "pts", "company_name", "status", "industry_id", "sp_rating", "founding_date", "address_line1",
            "address_line2", "postal_code", "city", "state_prov", "country", "ceo_name", "description",
        )

    def _resolve_cik(self, df: DataFrame) -> DataFrame:
        """Resolve ``co_name_or_cik``: ten digits are a CIK, else the name of a company at any
        time, so that a renamed company is found by its earlier name too."""
        by_name = H.latest_per_key(
            self.companies_all.filter(F.col("company_name").isNotNull() & F.col("cik").isNotNull()).select("company_name", "cik", "pts", "rec_id"),
            ["company_name"],
            ["pts", "rec_id"],
        ).select(F.col("company_name").alias("_name"), F.col("cik").alias("_name_cik"))
        is_cik = F.col("co_name_or_cik").rlike("^[0-9]{10}$")
        j = df.join(by_name, (~is_cik) & (F.col("co_name_or_cik") == F.col("_name")), "left")
        return j.withColumn("cik", F.when(is_cik, F.col("co_name_or_cik")).otherwise(F.col("_name_cik"))).drop("_name", "_name_cik")

    @cached_property
    def securities_all(self) -> DataFrame:
        return self._resolve_cik(self._finwire_records("SEC", L.FINWIRE_SEC))

    @cached_property
    def financials_all(self) -> DataFrame:
        return self._resolve_cik(self._finwire_records("FIN", L.FINWIRE_FIN))

    @cached_property
    def finwire_securities(self) -> DataFrame:
        s = H.latest_per_key(self.securities_all.filter(F.col("symbol").isNotNull()), ["symbol"], ["pts", "rec_id"])
        return s.select(
            "symbol", "pts", "issue_type", "status", "name", "exchange_id", "shares_outstanding",
            "first_trade_date", "first_trade_exchange", "dividend", "cik",
        )

    @cached_property
    def finwire_financials(self) -> DataFrame:
        f = self.financials_all.filter(F.col("cik").isNotNull())
        f = H.latest_per_key(f, ["cik", "year", "quarter"], ["pts", "rec_id"])
        return f.select(
            "cik", "year", "quarter", "pts", "qtr_start_date", "posting_date", "revenue", "earnings", "eps", "diluted_eps",
            "margin", "inventory", "assets", "liabilities", "shares_outstanding", "diluted_shares",
        )

    @cached_property
    def dim_company(self) -> DataFrame:
        ind = self.dim_industry.select(F.col("industry_id").alias("_ind"), F.col("sector_id").alias("sector"))
        c = self.finwire_companies.join(ind, F.col("industry_id") == F.col("_ind"), "left")
        return c.select(
            F.col("cik").try_cast("bigint").alias("sk_company_id"), F.col("cik").alias("company_id"), "company_name", "industry_id",
            "sector", "status", "address_line1", "address_line2", "postal_code", "city", "state_prov", "country",
            "description", "founding_date", "ceo_name",
        )

    @cached_property
    def dim_security(self) -> DataFrame:
        s = self.finwire_securities
        return s.select(
            F.col("symbol").alias("sk_security_id"), F.col("symbol").alias("security_id"), "symbol", "issue_type", "status",
            "name", "exchange_id", "shares_outstanding", "first_trade_date", "first_trade_exchange", "dividend",
            F.col("cik").alias("company_id"),
        )

    # ------------------------------------------------------------------ star schema
    @cached_property
    def customers_current(self) -> DataFrame:
        return self.customer_history.filter(F.col("is_current")).select(
            F.col("customer_id").alias("sk_customer_id"), "customer_id", F.col("tax_id"), "status",
            *[c for c in CUSTOMER_ATTRS if c != "tax_id"],
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return with_unknown_member(
            self.customers_current,
            {"sk_customer_id": -1, "customer_id": -1, "last_name": "Unknown", "first_name": "Unknown", "status": "Unknown"},
        )

    @cached_property
    def accounts_current(self) -> DataFrame:
        return self.account_history.filter(F.col("is_current")).select(
            F.col("account_id").alias("sk_account_id"), "account_id", "broker_id", "customer_id", "account_name", "tax_status", "status"
        )

    @cached_property
    def dim_account(self) -> DataFrame:
        return with_unknown_member(
            self.accounts_current, {"sk_account_id": -1, "account_id": -1, "account_name": "Unknown", "status": "Unknown"}
        )

    @cached_property
    def account_members(self) -> DataFrame:
        """Account id -> (account key, customer key) of current members, dimension-sized."""
        acc = self.accounts_current.select("account_id", "sk_account_id", F.col("customer_id").alias("_acct_customer"))
        cust = self.customers_current.select(F.col("customer_id").alias("_acct_customer"), "sk_customer_id")
        return acc.join(cust, "_acct_customer", "left").select("account_id", "sk_account_id", "sk_customer_id")

    @cached_property
    def fact_trade(self) -> DataFrame:
        t = self.trades_current.withColumn("_date", F.to_date("effective"))
        t = resolve_key(t, self.date_keys, F.col("_date") == F.col("date_value"), "sk_date_id", -1)
        t = t.join(self.account_members, "account_id", "left")
        t = resolve_key(t, self.dim_security.select("sk_security_id"), F.col("symbol") == F.col("sk_security_id"), "sk_security_id", "UNKNOWN")
        t = resolve_key(t, self.trade_types.select("sk_trade_type_id"), F.col("trade_type_id") == F.col("sk_trade_type_id"), "sk_trade_type_id", "UNKNOWN")
        late = F.col("sk_account_id").isNull() | F.col("sk_customer_id").isNull()
        return t.select(
            "sk_date_id",
            F.coalesce("sk_customer_id", F.lit(-1).cast("bigint")).alias("sk_customer_id"),
            F.coalesce("sk_account_id", F.lit(-1).cast("bigint")).alias("sk_account_id"),
            "sk_security_id",
            "sk_trade_type_id",
            "trade_id",
            F.col("effective").alias("trade_dts"),
            "trade_price",
            F.col("quantity").alias("trade_quantity"),
            (F.col("trade_price") * F.col("quantity")).alias("trade_amount"),
            "commission",
            "charge",
            "tax",
            "status_id",
            "is_cash",
            "exec_name",
            "batch_id",
            late.alias("late_arriving_flag"),
        )

    @cached_property
    def fact_market_history(self) -> DataFrame:
        m = self.market_upserted
        m = resolve_key(m, self.date_keys, F.col("dm_date") == F.col("date_value"), "sk_date_id", None)
        m = resolve_key(m, self.dim_security.select("sk_security_id"), F.col("symbol") == F.col("sk_security_id"), "sk_security_id", None)
        return m.select(
            "sk_date_id", "sk_security_id", F.col("dm_date").alias("market_date"), "symbol", "close_price", "high_price",
            "low_price", "volume", "batch_id",
        )

    @cached_property
    def cash_totals(self) -> DataFrame:
        """Exact sums over the current cash rows of each account and day."""
        return totals(cash_amounts(self.cash_history.filter(F.col("is_current"))), CASH_TOTALS)

    @cached_property
    def fact_cash_balances(self) -> DataFrame:
        """Per account and day: exact decimal sum and count of current cash rows.

        Aggregated before the dimension joins, so the joins see one row per account-day;
        the partial (map-side) aggregate also absorbs hot accounts.
        """
        agg = self.cash_totals.select(
            "cash_date", "account_id",
            F.when(F.col("amounts") > 0, F.col("amount")).cast("double").alias("cash_balance"),
            F.col("rows").alias("transaction_count"),
        )
        agg = resolve_key(agg, self.date_keys, F.col("cash_date") == F.col("date_value"), "sk_date_id", None)
        acc = self.accounts_current.select(F.col("account_id").alias("_a"), "sk_account_id")
        agg = resolve_key(agg, acc, F.col("account_id") == F.col("_a"), "sk_account_id", None)
        return agg.select("sk_date_id", "sk_account_id", "account_id", "cash_date", "cash_balance", "transaction_count")

    @cached_property
    def fact_holdings(self) -> DataFrame:
        h = self.holding_history.filter(F.col("account_id").isNotNull()).withColumn("purchase_date", F.to_date("trade_dts"))
        h = resolve_key(h, self.date_keys, F.col("purchase_date") == F.col("date_value"), "sk_date_id", None)
        acc = self.accounts_current.select(F.col("account_id").alias("_a"), "sk_account_id")
        h = resolve_key(h, acc, F.col("account_id") == F.col("_a"), "sk_account_id", None)
        h = resolve_key(h, self.dim_security.select("sk_security_id"), F.col("symbol") == F.col("sk_security_id"), "sk_security_id", None)
        return h.select(
            "sk_date_id", "sk_account_id", "sk_security_id", "holding_trade_id", "trade_id", "account_id", "symbol",
            F.col("after_qty").alias("quantity"), F.col("trade_price").alias("purchase_price"), "purchase_date", "batch_id",
        )

    @cached_property
    def fact_watches(self) -> DataFrame:
        """Per customer and symbol: the latest watch placed and its removal.

        One shuffle by (customer, symbol): a window yields the latest placement of the key,
        the aggregate on the same partitioning finds the first cancel after it.
        """
        w = self.watch_history
        key = Window.partitionBy("customer_id", "symbol")
        w = w.withColumn("_placed", F.max(F.when(F.col("action") == "ACTV", F.col("effective"))).over(key))
        g = w.filter(F.col("_placed").isNotNull()).groupBy("customer_id", "symbol").agg(
            F.max("_placed").alias("_placed"),
            F.min(F.when((F.col("action") == "CNCL") & (F.col("effective") > F.col("_placed")), F.col("effective"))).alias("_removed"),
        )
        g = g.select("customer_id", "symbol", F.to_date("_placed").alias("date_placed"), F.to_date("_removed").alias("date_removed"))
        cust = self.customers_current.select(F.col("customer_id").alias("_c"), "sk_customer_id")
        g = resolve_key(g, cust, F.col("customer_id") == F.col("_c"), "sk_customer_id", -1)
        g = resolve_key(g, self.dim_security.select("sk_security_id"), F.col("symbol") == F.col("sk_security_id"), "sk_security_id", "UNKNOWN")
        dk = self.date_keys
        g = resolve_key(g, dk.select(F.col("date_value").alias("_dp"), F.col("sk_date_id").alias("sk_date_placed")),
                        F.col("date_placed") == F.col("_dp"), "sk_date_placed", None)
        g = resolve_key(g, dk.select(F.col("date_value").alias("_dr"), F.col("sk_date_id").alias("sk_date_removed")),
                        F.col("date_removed") == F.col("_dr"), "sk_date_removed", None)
        return g.select("customer_id", "symbol", "sk_customer_id", "sk_security_id", "date_placed", "date_removed", "sk_date_placed", "sk_date_removed")
