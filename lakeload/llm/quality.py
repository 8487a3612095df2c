"""Document quality: a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over a few transformed statistics of the text (share of marks,
capitals, digits and repeated words, variety of words, lengths). Covariances are shrunk
towards their diagonal, and a score compares the two log densities, each the Mahalanobis
distance through a Cholesky factor computed once. Learning needs only sums and sums of
products per class, which tasks add up where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import held_out, read_table, whole_text
from lakeload.llm.labels import FOLDS, HELD_OUT_FOLD, training_sample

# Labelled documents to learn from, at most.
TRAIN_ROWS = 20_000
GOOD_AT = 0.3
SHRINKAGE = 0.1
# Added to each variance: a statistic that never varies in a class must not decide alone.
LEAST_VARIANCE = 0.02

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_PROSE_MARK = np.isin(_BYTES, list(b".,;:'\"-()?"))
_OTHER_MARK = ~(_LETTER | _DIGIT | _SPACE | _PROSE_MARK)
_KINDS = np.stack([_LETTER, _CAPITAL, _DIGIT, _PROSE_MARK, _OTHER_MARK]).astype(float)


def statistics(text: str) -> np.ndarray:
    """Transformed statistics of a whole text; those of an empty one are defined as well."""
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters, capitals, digits, prose, other = _KINDS @ count
    words = text.split()
    n = len(words)
    return np.array(
        [
            np.sqrt(other / (n + 1)),
            np.sqrt(capitals / (letters + 1)),
            np.sqrt(digits / (letters + digits + 1)),
            np.sqrt(prose / (n + 1)),
            np.sqrt(sum(map(eq, words, words[1:])) / (n + 1)),
            np.log((len(set(words)) + 1) / (n + 1)),
            np.log((letters + 1) / (n + 1)),
            np.log1p(n) / 4,
        ]
    )


SIZE = len(statistics(""))


@dataclass
class Discriminant:
    """Per class (0, 1): its mean, inverse Cholesky factor and constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        away = np.einsum("cij,ncj->nci", self.factors, x[:, None, :] - self.means)
        density = self.constants - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -35, 35)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The two class densities from row counts, sums and sums of products per class.

    A class with fewer rows than statistics leans on the covariance of both together, so
    that one or no labelled row still gives a defined score.
    """
    n = np.maximum(counts, 1)[:, None]
    means = sums / n
    own = products / n[:, :, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * counts[:, None, None]).sum(axis=0) / max(counts.sum(), 1)
    trust = (counts / (counts + SIZE))[:, None, None]
    covariance = trust * own + (1 - trust) * pooled
    diagonal = np.eye(SIZE)
    covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * covariance * diagonal + LEAST_VARIANCE * diagonal
    lower = np.linalg.cholesky(covariance)
    prior = np.log((counts + 1) / (counts.sum() + 2))
    spread = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), prior - spread)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS) -> Discriminant:
    """Learn from at most ``rows`` labelled documents; only sums leave the tasks."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + SIZE + SIZE**2))
        for batch in batches:
            for text, y in zip(batch["text"], batch["label"]):
                x = statistics(text.as_py() or "")
                total[y.as_py()] += np.concatenate([[1.0], x, np.outer(x, x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(total.tolist())], ["label", "sums"])

    sample = training_sample(docs, labels, label, rows).select("text", "label")
    parts = sample.mapInArrow(summed, "label long, sums array<double>")
    total = np.zeros((2, 1 + SIZE + SIZE**2))
    cells = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum"))
    for row in cells.collect():  # two classes times the number of sums
        total[row["label"], row["pos"]] = row["sum"]
    return discriminant(total[:, 0], total[:, 1 : SIZE + 1], total[:, SIZE + 1 :].reshape(2, SIZE, SIZE))


def scorer(model: Discriminant):
    """A column function: the probability, from 0 to 1, that a text is of good quality."""

    def run(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.stack([statistics(t.as_py() or "") for t in texts])))

    def apply(text: Column) -> Column:
        return F.arrow_udf(run, "double")(text)

    return apply


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document. A missing text scores as an empty one."""
    docs = read_table(spark, root, "documents")
    score = scorer(train(docs, read_table(spark, root, "labels")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), score(whole_text(F.col("text"))).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))
