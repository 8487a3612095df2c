"""XML actions, quality rules and star-schema helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators.quality import Rule, check, to_messages
from lakeload.operators.star import orphans, resolve_key, with_unknown_member
from lakeload.sources.xml_actions import distinct_actions, flatten_actions, parse_actions

# Made-up customer-management actions for the test: a pretty-printed one with an entity
# and a whitespace-only element, an exact repeat, and one with a bad tier and date.
NEW_ACTION = """<Action ActionType="NEW" ActionTS="2015-01-01T10:37:23">
  <Customer C_ID="7" C_TAX_ID="111-22-3333" C_GNDR="f" C_TIER="2" C_DOB="1960-09-12">
    <Name><C_L_NAME> Smith &amp; Sons </C_L_NAME><C_F_NAME>Ann</C_F_NAME><C_M_NAME></C_M_NAME></Name>
    <Address><C_ADLINE1>1 Main St</C_ADLINE1><C_ADLINE2>
    </C_ADLINE2><C_CITY>Town</C_CITY></Address>
    <Account CA_ID="70" CA_TAX_ST="1"><CA_B_ID>5</CA_B_ID><CA_NAME>Main</CA_NAME></Account>
  </Customer>
</Action>"""
ODD_ACTION = '<Action ActionType="UPDCUST" ActionTS="2015-02-01T00:00:00"><Customer C_ID="7" C_TIER="x" C_DOB="1960-02-30"></Customer></Action>'


def test_flatten_actions(spark):
    raw = spark.createDataFrame([(0, 1, NEW_ACTION), (1, 1, NEW_ACTION), (2, 1, ODD_ACTION)], "rec_id bigint, batch_id int, action_xml string")
    flat = distinct_actions(flatten_actions(parse_actions(raw)))
    rows = {r.action_type: r for r in flat.collect()}
    assert len(rows) == 2
    new = rows["NEW"]
    assert new.rec_id == 0 and new.customer_id == 7 and new.last_name == "Smith & Sons" and new.middle_name is None
    assert new.address_line2 is None and new.gender == "f" and new.tier == 2 and new.dob == dt.date(1960, 9, 12)
    assert (new.account_id, new.tax_status, new.broker_id, new.account_name) == (70, 1, 5, "Main")
    assert new.action_ts == dt.datetime(2015, 1, 1, 10, 37, 23)
    odd = rows["UPDCUST"]
    assert odd.tier is None and odd.dob is None and odd.account_id is None


def test_check_counts_all_rules_in_one_pass(spark):
    df = spark.createDataFrame([(1, None, 0), (1, 5, 3), (2, 1, -1)], "batch_id int, k int, q int")
    counts = check(df, [Rule("k_null", F.col("k").isNull(), "Reject"), Rule("q_pos", F.col("q") <= 0)], "demo")
    got = {(r.batch_id, r.rule): r.violations for r in counts.collect()}
    assert got == {(1, "k_null"): 1, (1, "q_pos"): 1, (2, "k_null"): 0, (2, "q_pos"): 1}
    msgs = {(r.batch_id, r.component_name): r.message_text for r in to_messages(counts).collect()}
    assert msgs == {(1, "k_null"): "k_null: 1 rows", (1, "q_pos"): "q_pos: 1 rows", (2, "q_pos"): "q_pos: 1 rows"}


def test_unknown_member_and_key_resolution(spark):
    dim = spark.createDataFrame([(10, "a")], "sk bigint, name string")
    full = with_unknown_member(dim, {"sk": -1, "name": "Unknown"})
    assert sorted(map(tuple, full.collect())) == [(-1, "Unknown"), (10, "a")]
    fact = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id int, ref bigint")
    got = resolve_key(fact, dim.select(F.col("sk").alias("_d"), "sk"), F.col("ref") == F.col("_d"), "sk", -1)
    assert sorted(map(tuple, got.collect())) == [(1, 10, 10), (2, 11, -1), (3, None, -1)]
    lost = orphans(fact, dim.select(F.col("sk").alias("ref")), ["ref"]).collect()
    assert sorted(r.id for r in lost) == [2, 3]
    lost2 = orphans(fact, dim.select(F.col("sk").alias("ref")), ["ref"], null_is_orphan=False).collect()
    assert [r.id for r in lost2] == [2]
