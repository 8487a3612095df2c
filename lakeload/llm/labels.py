"""Labelled rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One fifth of all documents is kept out of learning, to measure on.
FOLDS, HELD_OUT_FOLD = 5, 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most ``rows`` labelled documents to learn from.

    The sample is the same on each run: the labels with the lowest hash of their id, none
    from the held-out fold. As it is bounded, it is sent to where the texts are, and no text
    is shuffled. Rows without an id or a label take no part; of an id labelled more than
    once the larger label counts. Columns: doc_id, text, label.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .where(F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT_FOLD)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
