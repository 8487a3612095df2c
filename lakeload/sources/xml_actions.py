"""Customer-management XML actions: parse, flatten, type.

Each action is one ``<Action ActionType=.. ActionTS=..>`` element with a nested
``Customer`` (attributes C_ID, C_TAX_ID, C_GNDR, C_TIER, C_DOB; elements Name, Address,
ContactInfo with up to three phones, TaxInfo, Account). Parsing uses the built-in
``from_xml`` with an explicit schema, so it runs in the JVM, row by row, on every
partition; no schema inference pass and no single-task read of a whole file.

A raw customer-management file is split into one row per action at scan time by reading
it as text with the closing tag as line separator (``raw_files.read_xml_elements``), which
lets Spark split one large file across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import blank_to_null

_PHONE = "struct<C_CTRY_CODE: string, C_AREA_CODE: string, C_LOCAL: string, C_EXT: string>"
ACTION_SCHEMA = (
    "_ActionType string, _ActionTS string, "
    "Customer struct<_C_ID: string, _C_TAX_ID: string, _C_GNDR: string, _C_TIER: string, _C_DOB: string, "
    "Name: struct<C_L_NAME: string, C_F_NAME: string, C_M_NAME: string>, "
    "Address: struct<C_ADLINE1: string, C_ADLINE2: string, C_ZIPCODE: string, C_CITY: string, "
    "C_STATE_PROV: string, C_CTRY: string>, "
    f"ContactInfo: struct<C_PRIM_EMAIL: string, C_ALT_EMAIL: string, C_PHONE_1: {_PHONE}, "
    f"C_PHONE_2: {_PHONE}, C_PHONE_3: {_PHONE}>, "
    "TaxInfo: struct<C_LCL_TX_ID: string, C_NAT_TX_ID: string>, "
    "Account: struct<_CA_ID: string, _CA_TAX_ST: string, CA_B_ID: string, CA_NAME: string>>"
)

# (output column, path inside the parsed action, kind)
ACTION_FIELDS = (
    ("action_type", "a._ActionType", "string"),
    ("action_ts", "a._ActionTS", "xts"),
    ("customer_id", "a.Customer._C_ID", "bigint"),
    ("tax_id", "a.Customer._C_TAX_ID", "string"),
    ("gender", "a.Customer._C_GNDR", "string"),
    ("tier", "a.Customer._C_TIER", "int"),
    ("dob", "a.Customer._C_DOB", "date"),
    ("last_name", "a.Customer.Name.C_L_NAME", "string"),
    ("first_name", "a.Customer.Name.C_F_NAME", "string"),
    ("middle_name", "a.Customer.Name.C_M_NAME", "string"),
    ("address_line1", "a.Customer.Address.C_ADLINE1", "string"),
    ("address_line2", "a.Customer.Address.C_ADLINE2", "string"),
    ("postal_code", "a.Customer.Address.C_ZIPCODE", "string"),
    ("city", "a.Customer.Address.C_CITY", "string"),
    ("state_prov", "a.Customer.Address.C_STATE_PROV", "string"),
    ("country", "a.Customer.Address.C_CTRY", "string"),
    ("email1", "a.Customer.ContactInfo.C_PRIM_EMAIL", "string"),
    ("email2", "a.Customer.ContactInfo.C_ALT_EMAIL", "string"),
    ("local_tax_id", "a.Customer.TaxInfo.C_LCL_TX_ID", "string"),
    ("national_tax_id", "a.Customer.TaxInfo.C_NAT_TX_ID", "string"),
    ("account_id", "a.Customer.Account._CA_ID", "bigint"),
    ("tax_status", "a.Customer.Account._CA_TAX_ST", "int"),
    ("broker_id", "a.Customer.Account.CA_B_ID", "bigint"),
    ("account_name", "a.Customer.Account.CA_NAME", "string"),
)
FLAT_COLUMNS = [name for name, _, _ in ACTION_FIELDS]
ACTION_KEY = ("customer_id", "action_type", "action_ts", "account_id")


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind in ("bigint", "int"):
        return text.try_cast(kind)
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if kind == "xts":
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    raise ValueError(kind)


def parse_actions(actions: DataFrame, xml_col: str = "action_xml") -> DataFrame:
    """Parse XML actions into nested records: ``rec_id, batch_id, action`` (a struct)."""
    return actions.select("rec_id", "batch_id", F.from_xml(F.col(xml_col), ACTION_SCHEMA).alias("action"))


def flatten_actions(nested: DataFrame) -> DataFrame:
    """One flat, typed row per action: ``rec_id, batch_id`` and ``FLAT_COLUMNS``.

    Text is trimmed at the ends; absent or empty values are NULL; bad numbers and dates
    are NULL.
    """
    a = nested.select("rec_id", "batch_id", F.col("action").alias("a"))
    return a.select(
        "rec_id",
        "batch_id",
        *[_typed(blank_to_null(F.col(path)), kind).alias(name) for name, path, kind in ACTION_FIELDS],
    )


def distinct_actions(flat: DataFrame) -> DataFrame:
    """One row per action key; exact repeats (and any other rows of the same key) collapse
    to the first action in file order."""
    from lakeload.operators.history import first_per_key

    return first_per_key(flat, ACTION_KEY, ["batch_id", "rec_id"])
