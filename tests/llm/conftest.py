"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts (ids count from 1) or (id, text) pairs."""

    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows, 1)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in pairs], SCHEMA)

    return build
