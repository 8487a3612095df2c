"""Trade history maintained by a Structured Streaming query over arriving trade lines.

Raw trade lines land as Parquet files (``rec_id, batch_id, file_name, raw_line``) in a
landing folder. Each micro-batch:

1. sets aside the lines a typed load cannot use (quarantine, one folder per micro-batch,
   overwritten if the micro-batch is replayed);
2. types and decodes the lines and merges them into the stored event table: only the
   trades the micro-batch touches are read back, their events (old and new) are
   de-duplicated by line identity (batch and trimmed line; the first line in file order
   wins) and re-chained in time order, so a backdated change lands in place and a repeated
   line changes nothing;
3. commits the buckets of trades that it touched (one atomic switch); the files of all
   other buckets stay as they are.

Because step 2 is idempotent, replaying a micro-batch after a failure (between the table
commit and the stream's own checkpoint) gives the same table: restart from the checkpoint
resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.layouts import TRADE
from lakeload.operators.changes import quarantine, typed_changes
from lakeload.operators.history import batch_side, chain_events
from lakeload.part_tables import KeyedTable
from lakeload.plans.model import TRADE_EVENT_ORDER, TRADE_VERSION_COLS

LINE_SCHEMA = "rec_id bigint, batch_id int, file_name string, raw_line string"


class TradeStream:
    """Streaming trade-history maintenance into ``target`` (event table, quarantine, checkpoint)."""

    def __init__(self, spark: SparkSession, target: str, first_change_batch: int = 2):
        self.spark = spark
        self.target = target.rstrip("/")
        self.first_change_batch = first_change_batch
        self.events = KeyedTable(spark, f"{self.target}/events", ["trade_id"])

    @property
    def checkpoint(self) -> str:
        return f"{self.target}/_checkpoint"

    @property
    def quarantine_path(self) -> str:
        return f"{self.target}/quarantine"

    def merge(self, lines: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of raw lines (the ``foreachBatch`` function)."""
        bad = quarantine(lines, TRADE, first_change_batch=self.first_change_batch)
        bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/epoch={epoch_id}")
        ev = typed_changes(lines, TRADE, first_change_batch=self.first_change_batch, keep_line=True)
        ev = ev.filter(F.col("trade_id").isNotNull() & F.col("trade_dts").isNotNull())
        buckets = self.events.touched(ev)
        if not self.events.exists():
            merged = self._chain(ev)
        else:
            state = self.events.read(buckets)
            touched = batch_side(ev.select("trade_id").distinct())
            untouched = state.join(touched, "trade_id", "left_anti")
            old = state.join(touched, "trade_id", "left_semi").drop("end_ts")
            merged = untouched.unionByName(self._chain(old.unionByName(ev)))
        self.events.put(merged, buckets)

    @staticmethod
    def _chain(events: DataFrame) -> DataFrame:
        first = Window.partitionBy("trade_id", "batch_id", "_norm").orderBy("rec_id")
        unique = events.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn")
        return chain_events(unique, ["trade_id"], TRADE_EVENT_ORDER, next_of="trade_dts")

    def start(self, landing: str, files_per_trigger: int = 1000) -> StreamingQuery:
        """Process every file now in ``landing`` (resuming from the checkpoint), then stop."""
        src = (
            self.spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing)
        )
        return (
            src.writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def history(self) -> DataFrame:
        """Current trade history: one row per insert/update version."""
        s = self.events.read()
        return (
            s.filter(F.col("record_type").isin("I", "U"))
            .withColumn("is_current", F.col("end_ts").isNull())
            .select("trade_id", F.col("trade_dts").alias("effective"), "end_ts", "is_current", *TRADE_VERSION_COLS)
        )

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)
