"""The message table holds exactly the failed rules that the single-rule jobs count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.plans import quality
from tests.conftest import data_dir


def expected_messages(spark, root: str) -> set[tuple]:
    want: set[tuple] = set()
    for r in quality.dq_null_keys(spark, root).collect():
        want.add((r.batch_id, r.rule, "Reject", r.violations))
    for r in quality.dq_tier_domain(spark, root).collect():
        want.add((r.batch_id, "dq_tier_domain", "Alert", r.violations))
    for r in quality.dq_dob_future(spark, root).collect():
        want.add((r.batch_id, "dq_dob_future", "Alert", r.violations))
    for r in quality.dq_trade_positive(spark, root).collect():
        want.add((r.batch_id, r.rule, "Alert", r.violations))
    for r in quality.dq_interval_order(spark, root).collect():
        want.add((3, f"interval_order_{r.history_table}", "Alert", r.violations))
    dups = quality.dq_duplicate_ids(spark, root).groupBy("source", "batch_id").count().collect()
    for r in dups:
        want.add((r.batch_id, f"duplicate_{r.source}_id", "Alert", r["count"]))
    want.add((1, "orphan_accounts", "Alert", quality.orphan_accounts(spark, root).count()))
    want.add((1, "dq_date_id_format", "Alert", quality.dq_date_id_format(spark, root).count()))
    return {m for m in want if m[3] > 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_messages_equal_single_rule_counts(spark, scale):
    root = data_dir(scale)
    got = quality.dq_messages(spark, root)
    rows = got.collect()
    assert {(r.batch_id, r.component_name, r.severity, r.violations) for r in rows} == expected_messages(spark, root)
    assert len(rows) == got.select("batch_id", "component_name").distinct().count()
    bad_text = got.filter(F.col("message_text") != F.concat("component_name", F.lit(": "), "violations", F.lit(" rows")))
    assert bad_text.count() == 0
