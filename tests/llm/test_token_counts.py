"""Token counts equal the library's on whole texts, however the words are counted."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeload.llm.piece_model import MODEL_FILE, SharedPieceModel
from lakeload.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def model(spark):
    return SharedPieceModel(spark)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def odd_texts(library):
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "▁", "7", "é", "é", "日本", "👩‍👧", "\x00", "<s>", "<0x0A>", "ﬁ", "Straße"]
    piece = lambda: library.id_to_piece(pick.randrange(300, 32000)).replace("▁", " ")
    made = ["".join(piece() if pick.random() < 0.6 else pick.choice(parts) for _ in range(20)) for _ in range(800)]
    return [None, "", " ", "   ", "\n", "a ", "x" * 50_000, " " * 3_000, "word " * 20_000, "b" * 41, *made]


@pytest.mark.parametrize("frequent_words", [65_536, 50, 0])
def test_counts_equal_the_library(documents, model, library, frequent_words):
    texts = odd_texts(library)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents(texts), model, frequent_words).collect()}
    expected = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts, 1)}
    assert found == expected


def test_repeated_rows_missing_ids_and_clashing_columns(documents, model):
    rows = [(4, "two words"), (4, "two words"), (4, "other"), (None, "two words"), (None, None)]
    docs = documents(rows).withColumns({c: F.lit(1) for c in ("row", "word", "n", "tokens", "rare", "found", "more")})
    found = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts(docs, model, 1).collect())
    assert found == [(0, 0), (0, 2), (4, 1), (4, 2), (4, 2)]
    assert token_counts(documents([]), model).collect() == []
