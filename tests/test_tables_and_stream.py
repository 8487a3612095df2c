"""Versioned tables (atomic switch, stop before commit) and the streaming trade history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeload.plans.model import Warehouse
from lakeload.streaming.trade_stream import LINE_SCHEMA, TradeStream
from lakeload.tables import VersionedTable
from tests.conftest import data_dir


def test_versioned_table_hides_uncommitted(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    assert t.current_version() is None
    t.commit(spark.range(3))
    t.write_uncommitted(spark.range(10))
    assert t.read().count() == 3
    assert t.commit(spark.range(5)) == 2
    assert t.read().count() == 5 and t.versions() == [1, 2]


def test_stream_restart_matches_batch_history(spark, scratch):
    """Made-up trade lines arrive in three files; the stream is restarted in between."""
    files = [
        [(0, 1, "Batch1/Trade.txt", "10|2015-01-01 10:00:00|CMPT|TMB|1|S|5|1.0|3|n|1.0|0|0|0"),
         (1, 1, "Batch1/Trade.txt", "11|2015-01-02 10:00:00|SBMT|TMB|1|S|5|1.0|3|n||0|0|0"),
         (2, 1, "Batch1/Trade.txt", "11|2015-01-02 10:00:00|SBMT|TMB|1|S|5|1.0|3|n||0|0|0")],
        [(3, 2, "Batch2/Trade.txt", "U|1|11|2015-01-03 10:00:00|CMPT|TMB|1|S|5|1.0|3|n|1.1|0|0|0"),
         (4, 2, "Batch2/Trade.txt", "U|2|10|2014-12-31 10:00:00|PNDG|TMB|1|S|5|1.0|3|n||0|0|0"),
         (5, 2, "Batch2/Trade.txt", "U|3|12|bad|CMPT|TMB|1|S|5|1.0|3|n||0|0|0|extra")],
        [(6, 3, "Batch3/Trade.txt", "D|1|11|2015-01-04 10:00:00|CNCL|TMB|1|S|5|1.0|3|n||0|0|0"),
         (7, 3, "Batch3/Trade.txt", "U|1|11|2015-01-03 10:00:00|CMPT|TMB|1|S|5|1.0|3|n|1.1|0|0|0")],
    ]
    landing = os.path.join(scratch, "landing")
    stream = TradeStream(spark, os.path.join(scratch, "out"))
    all_rows = []
    for i, rows in enumerate(files):
        all_rows += rows
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream.start(landing).awaitTermination()
        if i == 1:
            stream.start(landing).awaitTermination()  # restart with nothing new: no change
    raw = os.path.join(scratch, "raw")
    spark.createDataFrame(all_rows, LINE_SCHEMA).write.parquet(os.path.join(raw, "trade_lines.parquet"))
    want = Warehouse(spark, raw).trade_history
    got = stream.history()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)
    assert stream.quarantined().filter(F.col("reason") == "long").count() == 1
