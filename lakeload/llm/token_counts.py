"""Token counts per document without token ids.

A corpus repeats its words, so the tokens of each distinct word are counted once. A first
pass over the texts finds the distinct words and how often each occurs. The second counts
words per document: the most frequent ones are looked up where the text is, the others are
joined with the stored counts. A word that is left to the join has at most one part in
FREQUENT_WORDS of all occurrences, so no key of the join is hot.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import read_table, store, whole_text
from lakeload.llm.piece_model import SharedPieceModel

# Words whose counts every task holds (tens of MB, as long words are held by their hash).
FREQUENT_WORDS = 262_144
# Longer words are known by their hash, which has 64 digits.
NAME_LENGTH = 40
# Distinct words that a task gathers before it passes their counts on.
TASK_WORDS = 200_000
TOKEN_LIMIT = 4096

RARE = "array<struct<word string, n long>>"


def name_of(word: str) -> str:
    return word if len(word) <= NAME_LENGTH else hashlib.sha256(word.encode()).hexdigest()


def distinct_words(docs: DataFrame, model: SharedPieceModel) -> DataFrame:
    """Each distinct word of the texts: word (its name), n (occurrences), tokens."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = model.load().words().findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                if text := text.as_py():
                    counts.update(split(" " + text))
                if len(counts) >= TASK_WORDS:
                    yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
                    counts.clear()
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.load().encode
        for words in batches:
            yield pa.array(map(len, encode(words.to_pylist())), pa.int64())

    found = docs.select(whole_text(docs["text"]).alias("text")).mapInArrow(gather, "word string, n long")
    found = found.groupBy("word").agg(F.sum("n").alias("n"))
    name = F.when(F.length("word") <= NAME_LENGTH, F.col("word")).otherwise(F.sha2("word", 256))
    return found.select(name.alias("word"), "n", F.arrow_udf(count, "long")("word").alias("tokens"))


def token_counts(docs: DataFrame, model: SharedPieceModel, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Number of tokens of every whole text, as the library gives them, one row per row.

    Columns: doc_id, n_bytes (of the text in UTF-8), n_tokens. A missing text counts as
    empty and has no tokens. Ids may be missing or repeated; other columns are not read.
    """
    words = store(distinct_words(docs, model), "words")
    frequent = words.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "tokens").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(frequent.to_pydict())

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = model.load().words().findall, dict(zip(shared.value["word"], shared.value["tokens"]))
        for texts in batches:
            rows = []
            for text in texts:
                text, total, rare = text.as_py(), 0, []
                for word, n in Counter(split(" " + text) if text else ()).items():
                    name = name_of(word)
                    if name in known:
                        total += n * known[name]
                    else:
                        rare.append({"word": name, "n": n})
                rows.append({"tokens": total, "rare": rare})
            yield pa.array(rows, pa.struct([("tokens", pa.int64()), ("rare", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))]))

    text = whole_text(docs["text"])
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs["doc_id"],
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.arrow_udf(look_up, f"tokens long, rare {RARE}")(text).alias("found"),
    )
    found = store(found.select("row", "doc_id", "n_bytes", "found.*"), "word_frequencies")
    rest = found.select("row", F.inline("rare")).join(words.select("word", F.col("tokens").alias("each")), "word")
    rest = rest.groupBy("row").agg(F.sum(F.col("n") * F.col("each")).alias("more"))
    return found.join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts(read_table(spark, root, "documents"), SharedPieceModel(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
