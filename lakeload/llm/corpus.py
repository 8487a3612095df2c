"""Reading the corpus tables and storing intermediate tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``root``, wherever Spark can read it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from the
    stored rows, whatever becomes of the executors that computed them."""
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frugal(batches: Iterator, forget: Callable[[], None]) -> Iterator:
    """The Arrow batches of a task; unused memory goes back after each of them.

    Python workers outlive a task and wait for the next one while other steps run, so
    ``forget`` is called at the end to drop what the task remembered.
    """
    try:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()
    finally:
        forget()
        pa.default_memory_pool().release_unused()


def whole_text(column: Column) -> Column:
    """The text, an empty one where it is missing."""
    return F.coalesce(column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(column: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept out of learning, by its id's checksum."""
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def document_key(docs: DataFrame) -> Column:
    """Id and hash of the text: repeated ids with other texts stay apart."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(whole_text(docs["text"])).alias("text_key"))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id and text in ``chosen``, with all of their columns.

    ``chosen``: doc_id, text_key, copies. Of rows repeated with id and text, one is kept.
    """
    here = (docs["doc_id"].eqNullSafe(chosen["doc_id"])) & (F.xxhash64(whole_text(docs["text"])) == chosen["text_key"])
    single = docs.join(chosen.where("copies = 1"), here, "left_semi")
    repeated = docs.join(chosen.where("copies > 1"), here, "left_semi")
    number = "repeat_of_row"
    while number in docs.columns:
        number += "_"
    order = Window.partitionBy(repeated["doc_id"], F.xxhash64(whole_text(repeated["text"]))).orderBy(F.lit(0))
    first = repeated.withColumn(number, F.row_number().over(order)).where(F.col(number) == 1).drop(number)
    return single.unionByName(first)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
