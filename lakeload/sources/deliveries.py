"""Source files taken in as they are delivered: new ones, and those sent again.

A delivery is a folder with ``Batch<n>`` folders of source files. The store keeps the rows of
every file as a part of its own, and in the same commit a ledger of what was loaded: size,
time of change and a checksum of the rows. A file with the size and time in the ledger is not
read. Any other is read once, and replaces its earlier rows only if its own differ. A stop
before the commit leaves rows and ledger as they were.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.part_tables import PART, PartTable
from lakeload.sources.raw_files import read_files
from lakeload.sources.tables import ACTION_TABLE

# The raw table that each kind of file belongs to; all others are reference files.
FILE_TABLES = {
    "Trade.txt": "trade_lines",
    "CashTransaction.txt": "cash_lines",
    "HoldingHistory.txt": "holding_lines",
    "WatchHistory.txt": "watch_lines",
    "DailyMarket.txt": "market_lines",
    "Customer.txt": "customer_lines",
    "Account.txt": "account_lines",
    "Prospect.csv": "prospect_lines",
    "CustomerMgmt.xml": ACTION_TABLE,
}
ROWS = "file_name string, line_no bigint, batch_id int, record string"


@dataclass(frozen=True)
class TakenFile:
    """What became of a delivered file: ``new``, ``replaced`` or ``unchanged``."""

    file_name: str
    batch_id: int
    action: str
    records: int
    loaded: int


def table_of(file_name: str) -> str:
    name = file_name.rsplit("/", 1)[-1]
    return "finwire_lines" if name.startswith("FINWIRE") else FILE_TABLES.get(name, "ref_lines")


class DeliveredFiles:
    """The rows and the ledger of all files delivered so far, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PartTable(spark, path)

    def ledger(self) -> dict[str, dict]:
        """Per file name: part, bytes, changed, records, checksum."""
        return {note["file_name"]: note | {"part": int(part)} for part, note in self.table.contents()["notes"].items()}

    def _files(self, folder: str) -> dict[str, dict]:
        """The files of a delivery by name, from the file system's own listing."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/Batch*/*")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for status in fs.globStatus(path) or []:
            at = status.getPath()
            name = f"{at.getParent().getName()}/{at.getName()}"
            found[name] = {"file_name": name, "path": at.toString(), "bytes": status.getLen(), "changed": status.getModificationTime()}
        return found

    def take(self, folder: str) -> list[TakenFile]:
        """Load what is new or different in a delivery; one entry per file in it."""
        files, ledger = self._files(folder), self.ledger()
        same = lambda name: name in ledger and all(ledger[name][k] == files[name][k] for k in ("bytes", "changed"))
        unread = sorted(name for name in files if not same(name))
        counts = {}
        if unread:
            free = 1 + max((note["part"] for note in ledger.values()), default=-1)
            numbers = {name: ledger[name]["part"] if name in ledger else free + i for i, name in enumerate(unread)}
            parts = self.spark.createDataFrame(list(numbers.items()), f"file_name string, {PART} int")
            rows = read_files(self.spark, [files[name]["path"] for name in unread]).join(F.broadcast(parts), "file_name")
            rows = rows.select("file_name", "line_no", "batch_id", "record", PART)
            written, found = self.table.write_parts(rows, F.col(PART))
            if found:
                # Sums of row checksums, each with the row's place in its file.
                stored = self.spark.read.schema(f"{ROWS}, {PART} int").parquet(f"{self.table.path}/{written}")
                checksum = F.sum(F.xxhash64("line_no", "record").cast("decimal(38,0)")).cast("string")
                counts = {r[0]: (r[1], r[2]) for r in stored.groupBy(PART).agg(F.count(F.lit(1)), checksum).collect()}
        taken, notes, changed = [], {}, []
        for name, file in files.items():
            known = ledger.get(name)
            action, records = "unchanged", known["records"] if known else 0
            if name in unread:
                records, checksum = counts.get(numbers[name], (0, None))
                if known is None or (known["records"], known["checksum"]) != (records, checksum):
                    action = "replaced" if known else "new"
                    changed.append(numbers[name])
                notes[numbers[name]] = {k: file[k] for k in ("file_name", "bytes", "changed")} | {"records": records, "checksum": checksum}
            batch_id = int(re.match(r"\D*(\d+)", name)[1])
            taken.append(TakenFile(name, batch_id, action, records, 0 if action == "unchanged" else records))
        if notes:
            schema = self.spark.createDataFrame([], ROWS).schema
            self.table.switch(written, found, changed, schema, notes=notes)
        return taken

    def tables(self) -> dict[str, DataFrame]:
        """The raw tables of a load, built from the rows of all files.

        ``rec_id`` follows the order of lines in a file and of the numbers in file names.
        """
        parts: dict[str, list[int]] = {name: [] for name in (*FILE_TABLES.values(), "finwire_lines", "ref_lines")}
        for name, note in self.ledger().items():
            parts[table_of(name)].append(note["part"])
        place = F.regexp_replace("file_name", "[^0-9]", "").cast("long") * F.lit(2**36) + F.col("line_no")
        out = {}
        for name, numbers in parts.items():
            rows = self.table.read(numbers).select(place.alias("rec_id"), "batch_id", "file_name", F.col("record").alias("raw_line"))
            out[name] = rows.select("rec_id", "batch_id", F.col("raw_line").alias("action_xml")) if name == ACTION_TABLE else rows
        return out
