"""Reporting tables on top of the typed tables and the star schema.

Company and security versions as restated on the wire, company financials and prospects as
facts, monthly account statements, portfolios, daily security figures and the trades that
waited for a missing account or customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.records import csv_fields
from lakeload.functions import layouts as L
from lakeload.operators import history as H
from lakeload.operators.star import resolve_key
from lakeload.plans.model import Warehouse
from lakeload.session import run_dir

SECURITY_COLUMNS = (
    "issue_type", "status", "name", "exchange_id", "shares_outstanding", "first_trade_date", "first_trade_exchange", "dividend", "cik",
)
MATCHED_BY = ("last_name", "first_name", "address_line1", "address_line2", "postal_code")


def _exact(amount: Column | str) -> Column:
    """Money as a decimal, so that sums do not depend on the order of the rows."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,4)")


def _next(column: str, key: str) -> Column:
    return F.lead(column).over(Window.partitionBy(key).orderBy(column))


# ---------------------------------------------------------------------- wire versions
def company_versions(w: Warehouse) -> DataFrame:
    """Every posting of a company as a version that ends with the company's next one."""
    c = w.companies_all.filter(F.col("pts").isNotNull() & F.col("cik").isNotNull())
    c = H.latest_per_key(c, ["cik", "pts"], ["rec_id"]).withColumn("end_ts", _next("pts", "cik"))
    sectors = w.dim_industry.select("industry_id", F.col("sector_id").alias("sector"))
    return c.join(sectors, "industry_id", "left").select(
        "cik", F.col("pts").alias("effective"), "end_ts", F.col("end_ts").isNull().alias("is_current"),
        F.col("cik").try_cast("bigint").alias("sk_company_id"), "company_name", "status", "industry_id", "sector", "sp_rating",
        "founding_date", "address_line1", "address_line2", "postal_code", "city", "state_prov", "country", "ceo_name", "description",
    )


def security_versions(w: Warehouse) -> DataFrame:
    """Every state of a security and its company.

    A version begins when the security is posted, and when a new version of its company
    begins. Each posting is joined once to the company versions that overlap the time up to
    the next posting; the time before a company's first posting counts as a version without
    attributes, so that a security posted before its company has one too.
    """
    s = w.securities_all.filter(F.col("pts").isNotNull() & F.col("symbol").isNotNull())
    s = H.latest_per_key(s, ["symbol", "pts"], ["rec_id"]).withColumn("_until", _next("pts", "symbol"))
    versions = company_versions(w).select(
        F.col("cik").alias("_cik"), F.col("effective").alias("_from"), F.col("end_ts").alias("_to"),
        "company_name", F.col("status").alias("company_status"), "industry_id", "sector", "ceo_name",
    )
    before = versions.groupBy("_cik").agg(F.min("_from").alias("_to"))
    versions = versions.unionByName(before, allowMissingColumns=True)
    overlaps = (
        (F.col("cik") == F.col("_cik"))
        & (F.col("_to").isNull() | (F.col("_to") > F.col("pts")))
        & (F.col("_from").isNull() | F.col("_until").isNull() | (F.col("_from") < F.col("_until")))
    )
    s = s.join(versions, overlaps, "left").withColumn("effective", F.greatest("pts", "_from"))
    return s.withColumn("end_ts", _next("effective", "symbol")).select(
        "symbol", "effective", "end_ts", F.col("end_ts").isNull().alias("is_current"), *SECURITY_COLUMNS,
        "company_name", "company_status", "industry_id", "sector", "ceo_name",
    )


def dim_company_history(spark: SparkSession, root: str) -> DataFrame:
    """Company versions with the sector of their industry."""
    return company_versions(Warehouse(spark, root))


def dim_security_history(spark: SparkSession, root: str) -> DataFrame:
    """Security versions, each with its company as it stood then."""
    return security_versions(Warehouse(spark, root))


# ---------------------------------------------------------------------- facts
def fact_financials(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly financials with company and date keys; keys without a member are NULL."""
    w = Warehouse(spark, root)
    f = w.finwire_financials
    f = resolve_key(f, w.dim_company.select("sk_company_id", "company_id"), F.col("cik") == F.col("company_id"), "sk_company_id")
    for day, key in (("qtr_start_date", "sk_date_id"), ("posting_date", "sk_posting_date_id")):
        dates = w.date_keys.select(F.col("date_value").alias("_day"), F.col("sk_date_id").alias(key))
        f = resolve_key(f, dates, F.col(day) == F.col("_day"), key)
    return f.select(
        "cik", "year", "quarter", "sk_company_id", "sk_date_id", "sk_posting_date_id", "qtr_start_date", "posting_date", "revenue",
        "earnings", "eps", "diluted_eps", "margin", "inventory", "assets", "liabilities", "shares_outstanding", "diluted_shares",
    )


def match_prospects(prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``sk_customer_id``: the smallest id of the customers with the same name and address.

    Case and outer spaces do not matter; two missing parts are equal, but a prospect without
    a last name matches nobody.
    """

    def plain(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    known = customers.filter(F.col("last_name").isNotNull()).groupBy(*[plain(c).alias(f"_{c}") for c in MATCHED_BY])
    known = known.agg(F.min("sk_customer_id").alias("sk_customer_id"))
    same = F.lit(True)
    for c in MATCHED_BY:
        same = same & (plain(c).eqNullSafe(F.col(f"_{c}")))
    return prospects.join(known, same, "left").drop(*[f"_{c}" for c in MATCHED_BY])


def with_marketing_flags(p: DataFrame) -> DataFrame:
    """Add the campaign flags; what is unknown does not set a flag."""
    c = F.col
    flags = {
        "high_value": (c("net_worth") > 1_000_000) | (c("income") > 200_000),
        "expenses": (c("number_children") > 3) | (c("number_credit_cards") > 5),
        "boomer": c("age") > 45,
        "money_alert": (c("income") < 50_000) | (c("credit_rating") < 600) | (c("net_worth") < 100_000),
        "spender": (c("number_cars") > 3) | (c("number_credit_cards") > 7),
        "inherited": (c("age") < 25) & (c("net_worth") > 1_000_000),
    }
    return p.withColumns({name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()})


def fact_prospect(spark: SparkSession, root: str) -> DataFrame:
    """Prospects of the latest batch, matched to current customers, with marketing flags."""
    w = Warehouse(spark, root)
    lines = w.lines("prospect_lines")
    latest = lines.agg(F.max("batch_id").alias("batch_id"))
    lines = lines.join(F.broadcast(latest), "batch_id").groupBy("batch_id", "raw_line").agg(F.max("rec_id").alias("rec_id"))
    p = lines.select("rec_id", "batch_id", *csv_fields(F.col("raw_line"), L.PROSPECT_FIELDS)).filter(F.col("agency_id").isNotNull())
    p = H.latest_per_key(p, ["agency_id"], ["rec_id"])
    p = match_prospects(p, w.customers_current).withColumn("is_customer", F.col("sk_customer_id").isNotNull())
    names = [name for name, _ in L.PROSPECT_FIELDS if name != "agency_id"]
    return with_marketing_flags(p.select("agency_id", "batch_id", *names, "sk_customer_id", "is_customer"))


# ---------------------------------------------------------------------- accounts
def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Cash and completed trades per account and month, with the running cash balance.

    Rows are summed per month before the shuffle; the balance then runs over the months of
    an account, not over its transactions.
    """
    w = Warehouse(spark, root)
    amount = _exact("amount")
    cash = w.cash_history.filter("is_current").select(
        "account_id", F.trunc("ct_dts", "month").alias("month"),
        F.when(amount > 0, amount).alias("cash_in"), F.when(amount < 0, amount).alias("cash_out"),
    )
    sides = w.dim_trade_type.select("trade_type_id", "is_sell")
    value = _exact("trade_price") * F.col("quantity")
    trades = w.trades_current.filter((F.col("status_id") == "CMPT") & F.col("account_id").isNotNull()).join(sides, "trade_type_id", "left")
    trades = trades.select(
        "account_id", F.trunc("effective", "month").alias("month"), F.lit(1).alias("trades"),
        F.when(~F.col("is_sell"), value).alias("bought"), F.when(F.col("is_sell"), value).alias("sold"),
        (F.coalesce(_exact("charge"), F.lit(0)) + F.coalesce(_exact("commission"), F.lit(0))).alias("fees"), _exact("tax").alias("tax"),
    )
    sums = ["cash_in", "cash_out", "trades", "bought", "sold", "fees", "tax"]
    months = cash.unionByName(trades, allowMissingColumns=True).groupBy("account_id", "month")
    months = months.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("closing_cash", F.sum(F.col("cash_in") + F.col("cash_out")).over(so_far))
    months = months.withColumn("opening_cash", F.col("closing_cash") - F.col("cash_in") - F.col("cash_out"))
    order = ["opening_cash", "cash_in", "cash_out", "closing_cash", "trades", "bought", "sold", "fees", "tax"]
    return months.select("account_id", "month", *[F.col(c).cast("bigint" if c == "trades" else "double").alias(c) for c in order])


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings per account and security at the latest close, with their share of all
    that the customer holds.

    The last change of each holding and the last price of each symbol are found by
    aggregates that combine before the shuffle.
    """
    w = Warehouse(spark, root)
    changes = w.changes("holding").filter((F.col("record_type") != "D") & F.col("holding_trade_id").isNotNull())
    trades = w.trades_current.filter(F.col("account_id").isNotNull() & F.col("symbol").isNotNull())
    held = changes.select("trade_id", "holding_trade_id", "after_qty", "batch_id", "cdc_seq", "rec_id").join(
        trades.select("trade_id", "account_id", "symbol", F.col("effective").alias("trade_dts")), "trade_id"
    )
    last = F.max_by(F.struct("account_id", "symbol", "after_qty"), F.struct("trade_dts", "batch_id", "cdc_seq", "rec_id"))
    held = held.groupBy("holding_trade_id").agg(last.alias("h")).groupBy("h.account_id", "h.symbol")
    held = held.agg(F.coalesce(F.sum("h.after_qty"), F.lit(0)).cast("bigint").alias("quantity")).filter("quantity <> 0")
    prices = w.market_upserted.filter(F.col("close_price").isNotNull()).groupBy("symbol")
    prices = prices.agg(F.max("dm_date").alias("price_date"), F.max_by("close_price", "dm_date").alias("close_price"))
    p = held.join(prices, "symbol", "left").join(w.dim_account.select("account_id", "customer_id"), "account_id", "left")
    p = p.withColumn("market_value", F.col("quantity") * F.col("close_price"))
    # Accounts without a customer stay apart: together they could be one large group.
    owner = Window.partitionBy("customer_id", F.when(F.col("customer_id").isNull(), F.col("account_id")))
    share = F.try_divide("market_value", F.sum("market_value").over(owner))
    return p.select(
        "account_id", "symbol", "customer_id", "quantity", "price_date", "close_price", "market_value",
        F.when(F.col("customer_id").isNotNull(), share).alias("customer_share"),
    )


# ---------------------------------------------------------------------- securities
def trailing_eps(w: Warehouse, quarters: int = 4) -> DataFrame:
    """Sum of the earnings per share of a company's latest ``quarters`` quarters, over time.

    Returns ``cik, effective, end_ts, eps_4q``; NULL while fewer quarters are posted or one
    of them has no figure. Records without a year or a quarter are no quarter's.

    A posting counts from its own time until its quarter is posted again or enough later
    quarters are known. Each such span adds its figure at its start and takes it off at its
    end, and a running sum yields every state, so the work is linear in the postings.
    """
    f = w.financials_all.filter(F.col("cik").isNotNull() & F.col("pts").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isNotNull())
    f = H.latest_per_key(f.select("cik", "year", "quarter", "pts", "rec_id", "eps"), ["cik", "year", "quarter", "pts"], ["rec_id"])
    quarter = Window.partitionBy("cik", "year", "quarter").orderBy("pts")
    f = f.withColumn("_again", F.lead("pts").over(quarter))
    later = Window.partitionBy("cik").orderBy(F.desc("year"), F.desc("quarter")).rowsBetween(Window.unboundedPreceding, -1)
    known = f.groupBy("cik", "year", "quarter").agg(F.min("pts").alias("_first"))
    known = known.select("cik", "year", "quarter", F.get(F.array_sort(F.collect_list("_first").over(later)), F.lit(quarters - 1)).alias("_old"))
    f = f.join(known, ["cik", "year", "quarter"]).withColumn("_end", F.least("_again", "_old"))
    f = f.filter(F.col("_end").isNull() | (F.col("_end") > F.col("pts")))
    figure = F.coalesce(_exact("eps"), F.lit(0))
    starts = f.select("cik", F.col("pts").alias("effective"), figure.alias("eps"), F.lit(1).alias("n"), F.col("eps").isNull().cast("int").alias("gaps"))
    ends = f.filter(F.col("_end").isNotNull()).select(
        "cik", F.col("_end").alias("effective"), (-figure).alias("eps"), F.lit(-1).alias("n"), (-F.col("eps").isNull().cast("int")).alias("gaps")
    )
    steps = starts.unionByName(ends).groupBy("cik", "effective").agg(*[F.sum(c).alias(c) for c in ("eps", "n", "gaps")])
    so_far = Window.partitionBy("cik").orderBy("effective").rowsBetween(Window.unboundedPreceding, 0)
    whole = (F.sum("n").over(so_far) == quarters) & (F.sum("gaps").over(so_far) == 0)
    return steps.select(
        "cik", "effective", _next("effective", "cik").alias("end_ts"), F.when(whole, F.sum("eps").over(so_far)).cast("double").alias("eps_4q")
    )


def _known_at_close(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Join each row to the version of its ``key`` that is valid at the end of its day."""
    v = versions.withColumnsRenamed({key: "_key", "effective": "_from", "end_ts": "_to"})
    close = F.date_add("market_date", 1).cast("timestamp")
    valid = (F.col(key) == F.col("_key")) & (F.col("_from") < close) & (F.col("_to").isNull() | (F.col("_to") >= close))
    return rows.join(v, valid, "left").drop("_key", "_from", "_to")


def security_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Per security and day: range of the last 52 weeks, dividend yield and price-earnings
    ratio, from what was posted by the end of that day."""
    w = Warehouse(spark, root)
    day = F.unix_date("dm_date")
    year = Window.partitionBy("symbol").orderBy(day).rangeBetween(-364, 0)
    high = F.max(F.when(F.col("high_price").isNotNull(), F.struct("high_price", (-day).alias("day")))).over(year)
    low = F.min(F.when(F.col("low_price").isNotNull(), F.struct("low_price", day.alias("day")))).over(year)
    m = w.market_upserted.select(F.col("dm_date").alias("market_date"), "symbol", "close_price", high.alias("high"), low.alias("low"))
    m = _known_at_close(m, security_versions(w).select("symbol", "effective", "end_ts", "dividend", "cik"), "symbol")
    m = _known_at_close(m, trailing_eps(w), "cik")
    return m.select(
        "market_date", "symbol", "close_price",
        F.col("high.high_price").alias("high_52w"), F.date_from_unix_date(-F.col("high.day")).alias("high_52w_date"),
        F.col("low.low_price").alias("low_52w"), F.date_from_unix_date("low.day").alias("low_52w_date"),
        "cik", (F.try_divide("dividend", "close_price") * 100).alias("dividend_yield"), "eps_4q",
        F.try_divide("close_price", "eps_4q").alias("pe_ratio"),
    )


# ---------------------------------------------------------------------- late arrivals
def late_trade_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Trades that were once loaded without their account or customer, and the batch that
    brought the missing member.

    The trades and members are looked at as they stood after each batch. Lines are typed and
    actions parsed once for all batches.
    """
    whole = Warehouse(spark, root)
    batches = whole.batches
    whole.stage(run_dir(spark, "late_trades"))
    states = None
    for b in batches:
        w = whole.up_to(b)
        t = w.trades_current.select("trade_id", "account_id").join(w.account_members, "account_id", "left")
        t = t.withColumns({"batch": F.lit(b), "late": F.col("sk_account_id").isNull() | F.col("sk_customer_id").isNull()})
        states = t if states is None else states.unionByName(t)
    keys = F.struct(*[F.coalesce(c, F.lit(-1)).cast("bigint").alias(c) for c in ("sk_account_id", "sk_customer_id")])
    trades = states.groupBy("trade_id").agg(
        F.min_by(F.struct("batch", "account_id", "sk_account_id"), F.when(F.col("late"), F.col("batch"))).alias("first"),
        F.collect_set(F.when(~F.col("late"), F.col("batch"))).alias("complete"),
        F.max(F.when(F.col("batch") == batches[-1], keys)).alias("last"),
        F.max("late").alias("late"),
    )
    return trades.filter("late").select(
        "trade_id",
        F.col("first.batch").alias("late_batch"),
        F.col("first.account_id").alias("account_id"),
        F.when(F.col("first.sk_account_id").isNull(), "account").otherwise("customer").alias("missing"),
        F.array_min(F.filter("complete", lambda b: b > F.col("first.batch"))).alias("resolved_batch"),
        F.col("last.sk_account_id").alias("sk_account_id"),
        F.col("last.sk_customer_id").alias("sk_customer_id"),
    )
