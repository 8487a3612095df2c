"""Corpus preparation: toxic texts, exact and near copies and benchmark passages go, the rest
is tokenised.

Every stage is a function of (spark, docs, sf_dir); what it returns is written as Parquet and
is the next one's input. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm import byte_bpe, exact_copies, near_copies, phrase_index, toxicity
from lakeload.llm.corpus import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, learned from labelled ones here, lets pass."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of documents that are equal but for white space."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that do not consist of benchmark passages to a notable part."""
    return phrase_index.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    return byte_bpe.encode_documents(docs, byte_bpe.Vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
