"""Toxicity: logistic regression over hashed word n-grams, learned by FTRL-proximal.

A document's features are the single words, word pairs and pairs with one word between
them that occur in it, each hashed to one of 2**20 places. Every place has its own learning
rate, and the L1 term keeps the weights of what tells nothing at exactly zero, so the
finished model is a short list that is broadcast to score whole texts of any length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import frugal, held_out, read_table, whole_text
from lakeload.llm.labels import FOLDS, HELD_OUT_FOLD, training_sample

HASH_BITS = 20
# Labelled documents to learn from, at most.
TRAIN_ROWS = 10_000
TOXIC_AT = 0.5
MEMO_WORDS = 400_000

_WORDS: dict[str, int] = {}


def forget_words() -> None:
    _WORDS.clear()


def word_codes(text: str) -> np.ndarray:
    """A number per word: lower case, without the marks around it."""
    codes, known = [], _WORDS
    for raw in text.split():
        code = known.get(raw)
        if code is None:
            word = raw.lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…")
            code = zlib.crc32(word.encode("utf-8", "replace"))
            if len(known) >= MEMO_WORDS:
                known.clear()
            if len(raw) <= 64:
                known[raw] = code
        codes.append(code)
    return np.array(codes, np.uint64)


def features(text: str, distinct: bool = True) -> np.ndarray:
    """Places of the words, pairs and skip pairs of a text."""
    word = word_codes(text)
    odd = np.uint64(0x9E3779B97F4A7C15)
    mixed = [word * odd]
    for gap in (1, 2):
        mixed.append((word[:-gap] * odd + word[gap:] + np.uint64(gap)) * odd)
    places = (np.concatenate(mixed) >> np.uint64(64 - HASH_BITS)).astype(np.uint32)
    return np.unique(places) if distinct else places


class Ftrl:
    """FTRL-proximal: per-coordinate rates, L1 and L2 terms."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        # The last place is the bias, free of the L1 term.
        self.z, self.n = np.zeros(2**HASH_BITS + 1), np.zeros(2**HASH_BITS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == 2**HASH_BITS, 0.0, self.l1), 0.0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, places: np.ndarray, label: int) -> None:
        at = np.append(places, 2**HASH_BITS).astype(np.int64)
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope**2


def fit(rows: list[tuple[bytes, int]], epochs: int = 6) -> Ftrl:
    """Learn from (packed places, label) rows, in the same shuffled order on every run."""
    model, order = Ftrl(), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            places, label = rows[i]
            model.learn(np.frombuffer(places, np.uint32), label)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that are not zero, the bias last.

    Features are made where the texts are; one task learns from those of at most ``rows``
    documents. Without labelled rows all weights are zero and every score is 0.5.
    """

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in frugal(batches, forget_words):
            yield pa.array((features(t.as_py()).tobytes() for t in texts), pa.binary())

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["places"], r["label"]) for b in batches for r in b.to_pylist())
        model = fit([r[1:] for r in rows])
        at = np.arange(2**HASH_BITS + 1)
        value = model.weights(at)
        kept = (value != 0) | (at == 2**HASH_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(at[kept]), pa.array(value[kept])], ["place", "weight"])

    sample = training_sample(docs, labels, label, rows)
    places = sample.select("doc_id", packed(whole_text(F.col("text"))).alias("places"), "label")
    model = places.repartition(1).mapInArrow(learned, "place long, weight double").toPandas().sort_values("place")
    return model["place"].to_numpy(), model["weight"].to_numpy()


def scorer(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]):
    """A column function: the probability, from 0 to 1, that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places, values = shared.value
        weights = np.zeros(2**HASH_BITS + 1, np.float32)
        weights[places] = values

        def score(text: str) -> float:
            found = features(text, distinct=False)
            found = np.unique(found[weights[found] != 0])
            return 1 / (1 + np.exp(-np.clip(float(weights[found].sum() + weights[-1]), -35, 35)))

        for texts in frugal(batches, forget_words):
            yield pa.array((score(t.as_py() or "") for t in texts), pa.float64())

    def apply(text: Column) -> Column:
        return F.arrow_udf(run, "double")(text)

    return apply


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A missing or empty text scores as one without words."""
    docs = read_table(spark, root, "documents")
    score = scorer(spark, train(docs, read_table(spark, root, "labels")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), score(whole_text(F.col("text"))).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all of their columns."""
    score = scorer(docs.sparkSession, train(docs, labels))
    return docs.where(score(whole_text(docs["text"])) < TOXIC_AT)
