"""Version history operators on the worked change examples (keyed 'NY'/'LA' cases)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators import history as H

SCHEMA = "key bigint, attr string, record_type string, effective date, batch_id int, seq bigint"
ORDER = ["effective", "batch_id", "seq"]


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def chain(spark, rows):
    ev = spark.createDataFrame(rows, SCHEMA)
    out = H.chain_versions(ev, ["key"], ORDER, next_of="effective", is_version=F.col("record_type") != "D", end_col="end")
    return sorted((r.key, r.attr, r.effective, r.end, r.is_current) for r in out.collect())


def test_one_update(spark):
    got = chain(spark, [(1, "NY", "I", d("2007-01-01"), 1, None), (1, "LA", "U", d("2007-07-15"), 2, 1)])
    assert got == [(1, "LA", d("2007-07-15"), None, True), (1, "NY", d("2007-01-01"), d("2007-07-15"), False)]


def test_two_updates_in_one_batch(spark):
    got = chain(
        spark,
        [(1, "NY", "I", d("2007-01-01"), 1, None), (1, "LA/ACTIVE", "U", d("2007-07-15"), 2, 1), (1, "LA/INACT", "U", d("2007-07-20"), 2, 2)],
    )
    assert got == [
        (1, "LA/ACTIVE", d("2007-07-15"), d("2007-07-20"), False),
        (1, "LA/INACT", d("2007-07-20"), None, True),
        (1, "NY", d("2007-01-01"), d("2007-07-15"), False),
    ]


def test_new_key_and_delete(spark):
    got = chain(spark, [(2, "Chicago", "I", d("2007-07-15"), 2, 1), (3, "NY", "I", d("2007-01-01"), 1, None), (3, None, "D", d("2007-07-15"), 2, 2)])
    assert got == [(2, "Chicago", d("2007-07-15"), None, True), (3, "NY", d("2007-01-01"), d("2007-07-15"), False)]


def test_backdated_change_falls_in_place(spark):
    got = chain(spark, [(1, "NY", "I", d("2007-07-01"), 1, None), (1, "LA", "U", d("2007-06-15"), 2, 1)])
    assert got == [(1, "LA", d("2007-06-15"), d("2007-07-01"), False), (1, "NY", d("2007-07-01"), None, True)]


def test_incremental_equals_full_and_rerun_is_noop(spark):
    rows = [
        (1, "NY", "I", d("2007-01-01"), 1, None),
        (2, "BOS", "I", d("2007-02-01"), 1, None),
        (1, "LA", "U", d("2007-07-15"), 2, 1),
        (3, "SEA", "I", d("2007-07-16"), 2, 2),
        (1, "SF", "U", d("2007-08-01"), 3, 1),
        (3, None, "D", d("2007-08-02"), 3, 2),
        (2, "OLD", "U", d("2007-01-15"), 3, 3),
    ]
    ev = spark.createDataFrame(rows, SCHEMA)
    full = H.chain_events(ev, ["key"], ORDER, next_of="effective", end_col="end")
    state = H.chain_events(ev.filter("batch_id = 1"), ["key"], ORDER, next_of="effective", end_col="end")
    for b in (2, 3, 3):
        state = H.rechain_touched(state, ev.filter(F.col("batch_id") == b), ["key"], ORDER, next_of="effective", replace_batch=b, end_col="end")
        state = spark.createDataFrame(state.collect(), state.schema)
    assert sorted(map(tuple, state.select(*full.columns).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_batch_rule_literal(spark):
    state = spark.createDataFrame(
        [(1, d("2007-01-01"), None, True, 1, "NY")], "key bigint, effective date, end date, is_current boolean, batch_id int, attr string"
    )
    batch = spark.createDataFrame(
        [(1, "U", d("2007-07-20"), 2, "LA2"), (1, "U", d("2007-07-15"), 2, "LA1"), (5, "D", d("2007-07-15"), 2, None)],
        "key bigint, record_type string, t date, batch_id int, attr string",
    )
    out = H.batch_rule_apply(state, batch, ["key"], time_col="t", end_col="end")
    got = sorted((r.key, r.attr, r.effective, r.end, r.is_current) for r in out.collect())
    assert got == [
        (1, "LA1", d("2007-07-15"), None, True),
        (1, "LA2", d("2007-07-20"), None, True),
        (1, "NY", d("2007-01-01"), d("2007-07-15"), False),
    ]


def test_upsert_and_upsert_columns(spark):
    existing = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, v string, n int")
    changes = spark.createDataFrame([(2, "B", None), (3, "c", 30)], "k bigint, v string, n int")
    got = sorted(map(tuple, H.upsert(existing, changes, ["k"]).collect()))
    assert got == [(1, "a", 10), (2, "B", None), (3, "c", 30)]
    merged = H.upsert_columns(
        existing, changes, ["k"], {"v": F.col("new_v"), "n": F.coalesce("new_n", "old_n")}
    )
    assert sorted(map(tuple, merged.collect())) == [(1, "a", 10), (2, "B", 20), (3, "c", 30)]


def test_forward_fill_with_resets(spark):
    df = spark.createDataFrame(
        [(1, 1, "NEW", "a", "x"), (1, 2, "UPD", None, "y"), (1, 3, "UPD", "b", None), (1, 4, "NEW", None, "z"), (1, 5, "UPD", None, None)],
        "k int, t int, kind string, p string, q string",
    )
    out = H.forward_fill(df, ["k"], ["t"], ["p", "q"], resets=F.col("kind") == "NEW")
    got = [(r.t, r.p, r.q) for r in out.orderBy("t").collect()]
    assert got == [(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, None, "z"), (5, None, "z")]


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 5, "e"), (2, 1, "a")], "k int, o int, v string")
    assert sorted(r.v for r in H.latest_per_key(df, ["k"], ["o"]).collect()) == ["a", "e"]
    assert sorted(r.v for r in H.first_per_key(df, ["k"], ["o"]).collect()) == ["a", "c"]


def test_batch_side_broadcasts_only_within_bound(spark):
    from lakeload.operators.history import rechain_touched

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = spark.range(1000).select(
            F.col("id").alias("k"), (F.col("id") * 10).alias("t"), F.lit(1).alias("batch_id"), F.lit(None).cast("bigint").alias("end_t")
        )
        batch = spark.createDataFrame([(3, 5, 2), (3, 40, 2), (2000, 1, 2)], "k bigint, t bigint, batch_id int")
        small = rechain_touched(state, batch, ["k"], ["t"], next_of="t", end_col="end_t", max_broadcast_rows=10)
        large = rechain_touched(state, batch, ["k"], ["t"], next_of="t", end_col="end_t", max_broadcast_rows=1)
        plan_small = small._jdf.queryExecution().executedPlan().toString()
        plan_large = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_small and "LeftAnti" in plan_small
        assert "BroadcastHashJoin" not in plan_large
        want = sorted(map(tuple, large.collect()))
        assert sorted(map(tuple, small.collect())) == want
        by_key = {(r.k, r.t): r.end_t for r in small.collect()}
        assert by_key[(3, 5)] == 30 and by_key[(3, 30)] == 40 and by_key[(3, 40)] is None
        assert by_key[(2000, 1)] is None and len(by_key) == 1003
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_split_equals_single_window(spark):
    # One key holds most rows; another key, a NULL key and NULL times are mixed in.
    rows = [(1, i // 3, i, None if i % 7 == 0 else i * 10) for i in range(300)]
    rows += [(2, 5, 0, 50), (2, 1, 1, 10), (None, 1, 0, 1), (None, 2, 1, None), (3, None, 0, 7)]
    ev = spark.createDataFrame(rows, "k bigint, t bigint, seq bigint, v bigint")
    plain = H.lead_by_key(ev, ["k"], ["t", "seq"], F.col("v"), "nv", hot_key_rows=None)
    split = H.lead_by_key(ev, ["k"], ["t", "seq"], F.col("v"), "nv", hot_key_rows=50, hot_ranges=7)
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert split.count() == len(rows)


def test_model_histories_same_with_hot_key_split(spark):
    import os

    from lakeload.plans.model import Warehouse

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plain, split = Warehouse(spark, root), Warehouse(spark, root, hot_key_rows=1)
    for name in ("trade_history", "cash_history", "customer_history"):
        a, b = getattr(plain, name), getattr(split, name)
        assert sorted(map(tuple, b.collect()), key=str) == sorted(map(tuple, a.collect()), key=str), name
