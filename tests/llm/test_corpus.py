"""Memory of Python workers between the steps of a corpus job."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeload.llm import near_copies, toxicity
from lakeload.llm.toxicity import HASH_BITS, scorer


def test_workers_remember_no_words_of_a_finished_step(spark, documents):
    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(known()) for known in words])], ["n"])

    # Looked up by name in the worker, whose modules are its own.
    words = [lambda m=m: getattr(__import__(m, fromlist=["_WORDS"]), "_WORDS") for m in (toxicity.__name__, near_copies.__name__)]
    docs = documents([f"some words {i} of a made-up text" for i in range(200)]).repartition(8)
    score = scorer(spark, (np.array([2**HASH_BITS]), np.array([0.0])))
    assert docs.select(score(F.col("text")).alias("s")).where("s = 0.5").count() == 200
    assert docs.select(near_copies.set_of("text").alias("s")).where("s.n > 0").count() == 200
    assert {r.n for r in spark.range(64).repartition(16).mapInArrow(remembered, "n long").collect()} == {0}
