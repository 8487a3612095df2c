"""Reporting tables: against their SQL statements, and on small rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.plans import reports
from lakeload.plans.model import Warehouse
from lakeload.plans.report_sql import REPORT_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_sql_agreement import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, scale, name):
    rel = duck(scale).execute(REPORT_SQL[name])
    columns = [d[0] for d in rel.description]
    assert_same_rows(getattr(reports, name)(spark, data_dir(scale)), rel.fetchall(), columns)


def test_prospects_match_by_name_and_address(spark):
    names = "last_name string, first_name string, address_line1 string, address_line2 string, postal_code string"
    customers = spark.createDataFrame(
        [(7, "Ångström", "Eva", "Road 1", None, "100"), (5, "ÅNGSTRÖM", " eva", "road 1 ", None, "100"), (3, None, "Eva", "Road 1", None, "100")],
        f"sk_customer_id long, {names}",
    )
    prospects = spark.createDataFrame(
        [("a", "ångström", "EVA", "Road 1", None, "100"), ("b", None, "Eva", "Road 1", None, "100"), ("c", "Ångström", "Eva", "Road 1", "x", "100")],
        f"agency_id string, {names}",
    )
    got = {r.agency_id: r.sk_customer_id for r in reports.match_prospects(prospects, customers).collect()}
    assert got == {"a": 5, "b": None, "c": None}


def test_prospects_of_the_latest_batch_appear_once(spark):
    w = Warehouse(spark, data_dir("odd"))
    latest = w.prospects.agg(F.max("batch_id")).first()[0]
    want = {r[0] for r in w.prospects.filter((F.col("batch_id") == latest) & F.col("agency_id").isNotNull()).select("agency_id").collect()}
    got = [r.agency_id for r in reports.fact_prospect(spark, data_dir("odd")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_portfolio_shares_of_a_customer_add_up_to_one(spark):
    p = reports.portfolio_value(spark, data_dir("sf0.01"))
    sums = p.filter("customer_share is not null").groupBy("customer_id").agg(F.sum("customer_share").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_late_trades_agree_with_the_trade_fact(spark):
    """The keys after the last batch are those of the trade fact, and so are the open cases."""
    got = reports.late_trade_resolution(spark, data_dir("odd")).collect()
    fact = {r.trade_id: r for r in Warehouse(spark, data_dir("odd")).fact_trade.collect()}
    assert {i for i, r in fact.items() if r.late_arriving_flag} <= {r.trade_id for r in got}
    for r in got:
        now = fact.get(r.trade_id)
        assert (r.sk_account_id, r.sk_customer_id) == ((now.sk_account_id, now.sk_customer_id) if now else (None, None))
        assert r.resolved_batch is None or r.resolved_batch > r.late_batch
