"""Every job that has an independent SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import duckdb
import pytest

from lakeload.plans import histories, monitoring, quality, star, typed
from lakeload.plans.duckdb_sql import query_sql
from lakeload.sources.tables import ALL_INPUTS, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    "trade_changes": typed.trade_changes,
    "cash_changes": typed.cash_changes,
    "holding_changes": typed.holding_changes,
    "watch_changes": typed.watch_changes,
    "market_changes": typed.market_changes,
    "account_changes": typed.account_changes,
    "latest_line_per_key": typed.latest_line_per_key,
    "trade_history": histories.trade_history,
    "batch_rerun_after_stop": histories.batch_rerun_after_stop,
    "cash_history": histories.cash_history,
    "watch_history": histories.watch_history,
    "holding_history": histories.holding_history,
    "trade_history_batch_rule": histories.trade_history_batch_rule,
    "version_gaps": histories.version_gaps,
    "multi_current_keys": histories.multi_current_keys,
    "daily_market_upsert": histories.daily_market_upsert,
    "trade_status_as_of_daily": histories.trade_status_as_of_daily,
    "backdated_changes": histories.backdated_changes,
    "load_ledger": monitoring.load_ledger,
    "raw_bytes_by_batch": monitoring.raw_bytes_by_batch,
    "column_count_check": monitoring.column_count_check,
    "distinct_key_counts": monitoring.distinct_key_counts,
    "finwire_record_counts": star.finwire_record_counts,
    "dim_date": star.dim_date,
    "dim_time": star.dim_time,
    "dim_status_type": star.dim_status_type,
    "dim_trade_type": star.dim_trade_type,
    "dim_industry": star.dim_industry,
    "dim_tax_rate": star.dim_tax_rate,
    "dq_date_id_format": quality.dq_date_id_format,
    "dq_trade_positive": quality.dq_trade_positive,
    "quarantine_lines": typed.quarantine_lines,
    "finwire_companies": star.finwire_companies,
    "finwire_financials": star.finwire_financials,
    "finwire_securities": star.finwire_securities,
    "dim_security": star.dim_security,
    "fact_market_history": star.fact_market_history,
}

SCALES = ["sf0.01", "odd"]


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir(scale), name)}')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    con = duck(scale)
    sql = query_sql()[name]
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    got = JOBS[name](spark, data_dir(scale))
    assert_same_rows(got, rows, cols)
