"""Loads with a fourth batch, repeated inactivations, and batches that are run again."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeload.operators import history as H
from lakeload.pipeline import Load
from lakeload.plans import histories, monitoring, star
from lakeload.plans.model import Warehouse
from lakeload.sources import tables as T
from tests.conftest import data_dir


def with_fourth_batch(spark, target: str) -> str:
    """The small load with the third batch's trade and market lines arriving once more as a
    fourth, in which every trade has a new id."""
    root = data_dir("sf0.001")
    for name in T.ALL_INPUTS:
        df = T.read_input(spark, root, name)
        if name in ("trade_lines", "market_lines"):
            more = df.filter("batch_id = 3").withColumn("batch_id", F.lit(4).cast(df.schema["batch_id"].dataType))
            more = more.withColumn("rec_id", F.col("rec_id") + 10_000_000)
            if name == "trade_lines":
                more = more.withColumn("raw_line", F.regexp_replace("raw_line", r"^([IUD]\|[^|]*\|)", "$19"))
            df = df.unionByName(more)
        df.write.parquet(T.table_path(target, name))
    return target


def test_later_batches_are_part_of_every_result(spark, scratch):
    root = with_fourth_batch(spark, scratch)
    assert Warehouse(spark, root).batches == [1, 2, 3, 4]
    for job in (histories.trade_history, histories.trade_history_batch_rule, histories.daily_market_upsert):
        assert job(spark, root).filter("batch_id = 4").count() > 0, job.__name__


def test_hot_keys_in_ranges_equal_one_window(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("t"), F.col("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("more")
    )
    one, split = (H.lead_by_key(rows, ["k"], ["t"], F.col("v"), "n", hot_key_rows=n) for n in (None, 1000))
    assert one.exceptAll(split).count() == 0 and split.count() == 300_000


def test_running_batches_again_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    load = Load(spark, root, scratch)
    for batch_id in load.raw.batches:
        load.bronze(batch_id)
        load.silver(batch_id)
    messages = lambda: sorted(map(tuple, spark.read.parquet(f"{scratch}/silver/messages/v{load.table('messages').current_version()}").collect()))
    before = messages()
    assert any("orphan" in str(m) for m in before)
    load.silver(2)
    load.silver(3)
    assert messages() == before
    gold = load.gold_model()
    for name, job in (("fact_holdings", star.fact_holdings), ("fact_cash_balances", star.fact_cash_balances), ("fact_market_history", star.fact_market_history), ("dim_status_type", star.dim_status_type)):
        whole = job(spark, root)
        stored = getattr(gold, name).select(*whole.columns)
        assert whole.exceptAll(stored).count() == 0 and stored.exceptAll(whole).count() == 0, name


def test_deleting_an_unknown_account_adds_no_row(spark):
    w = Warehouse(spark, data_dir("sf0.001"))
    before = w.account_upserted.select("account_id", "last_batch").collect()
    known = before[0].account_id
    changes = w.changes("account")
    # Made-up deletes of the last batch: one account that exists and one that never did.
    last = changes.filter(F.col("batch_id") == w.batches[-1]).limit(1).withColumns({"record_type": F.lit("D"), "cdc_seq": F.lit(10**9)})
    more = last.withColumn("account_id", F.explode(F.array(F.lit(known), F.lit(-5).cast("bigint"))))
    again = Warehouse(spark, data_dir("sf0.001"))
    again.__dict__["account_history"] = w.account_history
    again._changes["account"] = changes.unionByName(more)
    after = {r.account_id: r for r in again.account_upserted.collect()}
    assert set(after) == {r.account_id for r in before}
    assert (after[known].status, after[known].last_batch) == ("INAC", w.batches[-1])
