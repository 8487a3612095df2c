"""A whole load's report against the jobs that give the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.pipeline import Load
from lakeload.plans import histories, star, typed
from lakeload.plans.model import Warehouse
from lakeload.plans.throughput import run_throughput
from lakeload.sources import tables as T
from tests.conftest import data_dir

JOBS = {
    **{name: getattr(histories, name) for name in (
        "customer_history", "account_history", "trade_history", "cash_history", "watch_history", "holding_history", "daily_market_upsert")},
    "prospects": typed.prospects,
    **{name: getattr(star, name) for name in ("finwire_companies", "finwire_financials", "dim_account", "dim_customer", "fact_trade", "fact_cash_balances", "fact_watches", "fact_market_history")},
}


def test_rows_are_those_of_the_jobs(spark):
    root = data_dir("sf0.001")
    found = {r.table_name: r for r in run_throughput(spark, root).collect()}
    assert len(found) == 11 + 11 + 16 + 1
    for name in T.ALL_INPUTS:
        assert found[name].rows == T.read_input(spark, root, name).count(), name
    for name, job in JOBS.items():
        assert found[name].rows == job(spark, root).count(), name
    total = found.pop("total")
    assert total.rows == sum(r.rows for r in found.values()) and total.bytes == sum(r.bytes for r in found.values())
    assert all(r.bytes > 0 and r.seconds > 0 and abs(r.rows_per_second * r.seconds - r.rows) < 1e-3 for r in found.values())


def test_a_table_that_cannot_be_loaded_ends_the_run(spark, scratch):
    load = Load(spark, data_dir("sf0.001"), scratch)
    load.raw.inputs["cash_lines"] = load.raw.input("cash_lines").withColumn("raw_line", F.raise_error(F.lit("broken file")).cast("string"))
    with pytest.raises(Exception, match="broken file"):
        load.bronze(1)


def test_ingesting_a_batch_that_has_become_empty_removes_its_lines(spark, scratch):
    root = data_dir("sf0.001")
    load = Load(spark, root, scratch)
    load.bronze(1)
    load.bronze(2)
    assert load.bronze_table("cash_lines").read().filter("batch_id = 2").count() > 0
    load.raw.inputs["cash_lines"] = load.raw.input("cash_lines").filter("batch_id != 2")
    load.bronze(2)
    stored = load.bronze_table("cash_lines").read()
    assert stored.filter("batch_id = 2").count() == 0 and stored.count() == Warehouse(spark, root).input("cash_lines").filter("batch_id = 1").count()
