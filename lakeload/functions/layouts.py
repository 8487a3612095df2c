"""File layouts as data: field names and kinds per source file.

Delimited layouts list the fields that follow the leading change fields (record type and
change sequence) of incremental files. Kinds are those of ``fields.typed``.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field


@dataclass(frozen=True)
class PipeLayout:
    """A pipe-delimited change file: ordered (name, kind) fields and its business key."""

    source: str
    table: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    time_field: str | None = None  # the line's own timestamp/date, if any
    text_fields: tuple[str, ...] = dc_field(default_factory=tuple)

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


TRADE = PipeLayout(
    source="trade",
    table="trade_lines",
    fields=(
        ("trade_id", "bigint"),
        ("trade_dts", "timestamp"),
        ("status_id", "string"),
        ("trade_type_id", "string"),
        ("is_cash", "flag"),
        ("symbol", "string"),
        ("quantity", "int"),
        ("bid_price", "double"),
        ("account_id", "bigint"),
        ("exec_name", "string"),
        ("trade_price", "double"),
        ("charge", "double"),
        ("commission", "double"),
        ("tax", "double"),
    ),
    key=("trade_id",),
    time_field="trade_dts",
)

CASH = PipeLayout(
    source="cash",
    table="cash_lines",
    fields=(("account_id", "bigint"), ("ct_dts", "timestamp"), ("amount", "double"), ("ct_name", "string")),
    key=("account_id", "ct_dts"),
    time_field="ct_dts",
)

HOLDING = PipeLayout(
    source="holding",
    table="holding_lines",
    fields=(("holding_trade_id", "bigint"), ("trade_id", "bigint"), ("before_qty", "int"), ("after_qty", "int")),
    key=("holding_trade_id",),
)

WATCH = PipeLayout(
    source="watch",
    table="watch_lines",
    fields=(("customer_id", "bigint"), ("symbol", "string"), ("w_dts", "timestamp"), ("action", "string")),
    key=("customer_id", "symbol"),
    time_field="w_dts",
)

MARKET = PipeLayout(
    source="market",
    table="market_lines",
    fields=(
        ("dm_date", "date"),
        ("symbol", "string"),
        ("close_price", "double"),
        ("high_price", "double"),
        ("low_price", "double"),
        ("volume", "bigint"),
    ),
    key=("dm_date", "symbol"),
    time_field="dm_date",
)

_PHONE_PARTS = ("ctry", "area", "local", "ext")

CUSTOMER = PipeLayout(
    source="customer",
    table="customer_lines",
    fields=(
        ("customer_id", "bigint"),
        ("tax_id", "string"),
        ("status_id", "string"),
        ("last_name", "string"),
        ("first_name", "string"),
        ("middle_name", "string"),
        ("gender", "string"),
        ("tier", "int"),
        ("dob", "date"),
        ("address_line1", "string"),
        ("address_line2", "string"),
        ("postal_code", "string"),
        ("city", "string"),
        ("state_prov", "string"),
        ("country", "string"),
        *((f"phone{n}_{p}", "string") for n in (1, 2, 3) for p in _PHONE_PARTS),
        ("email1", "string"),
        ("email2", "string"),
        ("local_tax_id", "string"),
        ("national_tax_id", "string"),
    ),
    key=("customer_id",),
)

ACCOUNT = PipeLayout(
    source="account",
    table="account_lines",
    fields=(
        ("account_id", "bigint"),
        ("broker_id", "bigint"),
        ("customer_id", "bigint"),
        ("account_name", "string"),
        ("tax_status", "int"),
        ("status_id", "string"),
    ),
    key=("account_id",),
)

PIPE_LAYOUTS = {lay.source: lay for lay in (TRADE, CASH, HOLDING, WATCH, MARKET, CUSTOMER, ACCOUNT)}

# Reference files of the historical batch (pipe-delimited, no change fields).
DATE_FIELDS = (
    ("date_id", "int"),
    ("date_value", "date"),
    ("date_desc", "string"),
    ("calendar_year_id", "int"),
    ("calendar_year_desc", "string"),
    ("calendar_qtr_id", "int"),
    ("calendar_qtr_desc", "string"),
    ("calendar_month_id", "int"),
    ("calendar_month_desc", "string"),
    ("calendar_week_id", "int"),
    ("calendar_week_desc", "string"),
    ("day_of_week_num", "int"),
    ("day_of_week_desc", "string"),
    ("fiscal_year_id", "int"),
    ("fiscal_year_desc", "string"),
    ("fiscal_qtr_id", "int"),
    ("fiscal_qtr_desc", "string"),
    ("holiday_flag", "bool"),
)

TIME_FIELDS = (
    ("time_id", "int"),
    ("time_value", "string"),
    ("hour_id", "int"),
    ("hour_desc", "string"),
    ("minute_id", "int"),
    ("minute_desc", "string"),
    ("second_id", "int"),
    ("second_desc", "string"),
    ("market_hours_flag", "flag"),
    ("office_hours_flag", "flag"),
)

STATUS_TYPE_FIELDS = (("status_type_id", "string"), ("status_type_name", "string"))
TRADE_TYPE_FIELDS = (("trade_type_id", "string"), ("trade_type_name", "string"), ("is_sell", "flag"), ("is_market", "flag"))
INDUSTRY_FIELDS = (("industry_id", "string"), ("industry_name", "string"), ("sector_id", "string"))
TAX_RATE_FIELDS = (("tax_rate_id", "string"), ("tax_rate_name", "string"), ("tax_rate", "double"))

# Comma-separated files with double-quote quoting.
HR_FIELDS = (
    ("employee_id", "bigint"),
    ("manager_id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("middle_initial", "string"),
    ("job_code", "int"),
    ("branch", "string"),
    ("office", "string"),
    ("phone", "string"),
)
BROKER_JOB_CODE = 314

PROSPECT_FIELDS = (
    ("agency_id", "string"),
    ("last_name", "string"),
    ("first_name", "string"),
    ("middle_initial", "string"),
    ("gender", "string"),
    ("address_line1", "string"),
    ("address_line2", "string"),
    ("postal_code", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("phone", "string"),
    ("income", "int"),
    ("number_cars", "int"),
    ("number_children", "int"),
    ("marital_status", "string"),
    ("age", "int"),
    ("credit_rating", "int"),
    ("own_or_rent", "string"),
    ("employer", "string"),
    ("number_credit_cards", "int"),
    ("net_worth", "bigint"),
)

# Reference file names inside the historical batch folder.
REF_FILES = {
    "date": "Batch1/Date.txt",
    "time": "Batch1/Time.txt",
    "status_type": "Batch1/StatusType.txt",
    "trade_type": "Batch1/TradeType.txt",
    "industry": "Batch1/Industry.txt",
    "tax_rate": "Batch1/TaxRate.txt",
    "hr": "Batch1/HR.csv",
}

# FINWIRE fixed-width records: 15 characters of posting time stamp (yyyyMMdd-HHmmss) and a
# 3-character record type, then the fields below with their widths. The last field of SEC
# and FIN ("co_name_or_cik") takes the rest of the line.
FINWIRE_HEADER = 18
FINWIRE_CMP = (
    ("company_name", 60, "string"),
    ("cik", 10, "string"),
    ("status", 4, "string"),
    ("industry_id", 2, "string"),
    ("sp_rating", 4, "string"),
    ("founding_date", 8, "date8"),
    ("address_line1", 80, "string"),
    ("address_line2", 80, "string"),
    ("postal_code", 12, "string"),
    ("city", 25, "string"),
    ("state_prov", 20, "string"),
    ("country", 24, "string"),
    ("ceo_name", 46, "string"),
    ("description", 150, "string"),
)
FINWIRE_SEC = (
    ("symbol", 15, "string"),
    ("issue_type", 6, "string"),
    ("status", 4, "string"),
    ("name", 70, "string"),
    ("exchange_id", 6, "string"),
    ("shares_outstanding", 13, "bigint"),
    ("first_trade_date", 8, "date8"),
    ("first_trade_exchange", 8, "date8"),
    ("dividend", 12, "double"),
    ("co_name_or_cik", None, "string"),
)
FINWIRE_FIN = (
    ("year", 4, "int"),
    ("quarter", 1, "int"),
    ("qtr_start_date", 8, "date8"),
    ("posting_date", 8, "date8"),
    ("revenue", 17, "double"),
    ("earnings", 17, "double"),
    ("eps", 12, "double"),
    ("diluted_eps", 12, "double"),
    ("margin", 12, "double"),
    ("inventory", 17, "double"),
    ("assets", 17, "double"),
    ("liabilities", 17, "double"),
    ("shares_outstanding", 13, "bigint"),
    ("diluted_shares", 13, "bigint"),
    ("co_name_or_cik", None, "string"),
)
