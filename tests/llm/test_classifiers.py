"""Held-out accuracy of the two classifiers on the labelled documents, and odd rows."""

from __future__ import annotations

import pytest

from lakeload.llm import quality, toxicity
from lakeload.llm.corpus import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize(("job", "label", "least"), [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    root = data_dir("sf0.1")
    rows = job(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id").select("predicted", label, "score").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least


def test_odd_rows_and_nothing_to_learn_from(spark, documents):
    docs = documents([None, "", "word", "word " * 50_000, (None, "x")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.without_toxic(docs, none).count() in (0, 5)
    score = quality.scorer(quality.train(docs, none))
    assert all(0 <= r[0] <= 1 for r in docs.select(score(docs["text"])).collect())
