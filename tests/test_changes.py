"""Typed change decoding and quarantine on hand-made lines with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeload.functions.layouts import PipeLayout
from lakeload.operators.changes import quarantine, typed_changes

LAYOUT = PipeLayout(
    source="demo",
    table="demo_lines",
    fields=(("id", "bigint"), ("ts", "timestamp"), ("qty", "int"), ("name", "string")),
    key=("id",),
    time_field="ts",
)

LINES = [
    (0, 1, "f", "1|2015-01-01 10:00:00|5|a"),
    (1, 1, "f", " 1 | 2015-01-01 10:00:00 | 5 | a "),  # same after trimming: one row
    (2, 1, "f", "2|2015-01-02 10:00:00"),  # short: kept, missing fields null
    (3, 1, "f", "3|2015-01-03 10:00:00|1|b|extra"),  # long: rejected
    (4, 1, "f", "4|N/A|x|c"),  # bad time and number: kept with nulls, quarantined
    (5, 2, "g", "U|1|1|2015-01-05 10:00:00|6|a"),
    (6, 2, "g", "D|2|2|2015-01-06 10:00:00|0|b"),
    (7, 2, "g", "X|3|5|2015-01-06 10:00:00|0|b"),
    (8, 2, "g", "I|4||2015-01-06 10:00:00|0|b"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "rec_id bigint, batch_id int, file_name string, raw_line string")


def test_typed_changes(spark):
    got = {r.rec_id: r for r in typed_changes(lines(spark), LAYOUT).collect()}
    assert sorted(got) == [0, 2, 4, 5, 6, 7, 8]
    assert got[0].record_type == "I" and got[0].cdc_seq is None and got[0].qty == 5
    assert got[2].qty is None and got[2].name is None
    assert got[4].ts is None and got[4].qty is None and got[4].name == "c"
    assert (got[5].record_type, got[5].cdc_seq, got[5].id, got[5].qty) == ("U", 1, 1, 6)
    assert got[6].record_type == "D"


def test_quarantine_reasons(spark):
    got = {r.rec_id: r.reason for r in quarantine(lines(spark), LAYOUT).collect()}
    assert got == {3: "long", 4: "bad_time", 7: "bad_flag", 8: "no_key"}


def test_repeats_combine_before_shuffle(spark):
    from lakeload.operators.history import chain_versions

    ev = typed_changes(lines(spark), LAYOUT).filter(F.col("id").isNotNull())
    hist = chain_versions(
        ev, ["id"], ["ts", "batch_id", "cdc_seq", "rec_id"], next_of="ts", is_version=F.lit(True), hot_key_rows=None
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = hist._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The partial aggregate sits below the first shuffle, so copies of a line combine map-side.
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "partial_min" in plan[first_exchange:], plan
    assert plan.count("Exchange hashpartitioning") == 2, plan
