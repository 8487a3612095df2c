"""Exact copies by block naming: equal documents get the same integer, others never do.

A text without its white space is cut into blocks of a fixed size. The distinct blocks are
sorted and numbered, then the distinct pairs of neighbouring numbers, and so on, until one
number is left of each document. Only equal content ever shares a number, so the last one
identifies the whole text without trusting a hash.

Block texts are shuffled once, after repeated ones are combined where they are read. The
numbers find their way back by a 128-bit print of the block; that step proves that no two
different blocks have the same print, and takes another salt for the prints if they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import keep_rows, read_table, store, whole_text

BLOCK_BYTES = 32_768
WHITE_SPACE = " \t\n\x0b\x0c\r"


def numbered(distinct: DataFrame, name: str, *by: str) -> DataFrame:
    """Sort distinct rows and give each an integer; stored, so that it stays the same."""
    return store(distinct.orderBy(*by).withColumn(name, F.monotonically_increasing_id()), "names")


def print_of(block: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(str(salt)).cast("binary"), block)))


def named_blocks(texts: DataFrame, block_bytes: int, prints=print_of) -> tuple[DataFrame, DataFrame]:
    """Documents with the prints of their blocks, and the integer name of each print.

    ``texts``: doc_id, text. The first result has one row per document and text: row,
    doc_id, text_key, n_chars, digest, prints, copies (rows repeated with id and text).
    """
    plain = F.translate(F.col("text"), WHITE_SPACE, "").cast("binary")
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("plain") - 1, F.lit(0)) / block_bytes).cast("int"))
    cut = texts.withColumn("plain", plain).withColumn(
        "blocks", F.transform(starts, lambda i: F.substring(F.col("plain"), i * block_bytes + 1, F.lit(block_bytes)))
    )
    salt = 0
    while True:
        blocks = cut.select(F.explode("blocks").alias("block")).select(prints(F.col("block"), salt).alias("print"), "block")
        per_print = blocks.distinct().groupBy("print").agg(F.count("*").alias("contents"))
        names = numbered(per_print, "name", "print")
        if names.where("contents > 1").isEmpty():
            break
        salt += 1
    rows = (
        cut.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.char_length("text").alias("n_chars"),
            F.sha2("plain", 256).alias("digest"),
            F.transform("blocks", lambda b: prints(b, salt)).alias("prints"),
        )
        .groupBy("doc_id", "text_key", "n_chars", "digest", "prints")
        .agg(F.count("*").alias("copies"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    return store(rows, "rows"), names.select("print", "name")


def identities(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Per row the number of its blocks and the one integer that names all of them.

    Documents of one block are done at once. Of the others each round names the pairs of
    neighbours; as many rounds as the longest document needs, over fewer rows each time.
    """
    parts = rows.select("row", F.size("prints").alias("blocks"), F.posexplode("prints").alias("at", "print"))
    parts = store(parts.join(names, "print").select("row", "blocks", "at", "name"), "parts")
    done, left = parts.where("blocks = 1"), parts.where("blocks > 1")
    longest = rows.agg(F.max(F.size("prints"))).first()[0] or 1
    while longest > 1:
        even = F.col("at") % 2 == 0
        pairs = left.groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(even, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")
        )
        pairs = store(pairs, "pairs")
        names = numbered(pairs.select("first", "second").distinct(), "name", "first", "second")
        left = pairs.join(names, ["first", "second"]).select("row", "blocks", "at", "name")
        longest = (longest + 1) // 2
    return done.unionByName(left).select("row", "blocks", "name")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES, prints=print_of) -> DataFrame:
    """Groups of documents that are equal but for white space, one row per document.

    The longest original text stays, then the smallest id (a missing id comes last). A
    missing text counts as an empty one; all empty texts are equal. Where a row is repeated
    with id and text, one of the repeats can stay. Columns: doc_id, text_key (hash of the
    original text), copies, keep_id, group_size, kept, digest.
    """
    texts = docs.select("doc_id", whole_text(docs["text"]).alias("text"))
    rows, names = named_blocks(texts, block_bytes, prints)
    named = rows.drop("prints").join(identities(rows, names), "row")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = named.groupBy("blocks", "name").agg(best.alias("best"), F.sum("copies").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "text_key", "copies", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its group of exact copies."""
    groups = exact_groups(read_table(spark, root, "documents"))
    each = groups.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select("doc_id", "keep_id", "group_size", (F.col("kept") & (F.col("repeat") == 1)).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay when exact copies go, with all of their columns."""
    return keep_rows(docs, store(exact_groups(docs).where("kept").select("doc_id", "text_key", "copies"), "kept"))
