"""Encoding equals the tiktoken library, decoding gives back every byte."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, Vocabulary, encode_documents, read_ranks


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def odd_texts(tokens):
    pick = random.Random(7)
    made = []
    for _ in range(1500):
        parts = (pick.choice(tokens).decode("utf-8", "ignore") if pick.random() < 0.5 else pick.choice([" ", "  ", "\n", "\t ", "é", "'s", "ß1", "　", "日本"]) for _ in range(15))
        made.append("".join(parts))
    fixed = [None, "", " ", "  ", "\n ", " a", "a ", "a  b", "a   b", "a\n b", "a \n b", "<|endoftext|>", "x" * 70_000, "word " * 30_000, "👩‍👩‍👧 ok", "\x00\x1c \x85 b"]
    return fixed + made


def test_encodes_as_the_rank_library_does(documents, vocabulary, tokens):
    import tiktoken

    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = odd_texts(tokens)
    rows = encode_documents(documents(texts), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id - 1] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text), repr(text[:60])
        assert bytes(row.decoded) == text.encode()


def test_offsets_and_cut_characters(spark, vocabulary):
    df = spark.createDataFrame([("né 日 👧!",), ("",)], "text string").withColumn("ids", vocabulary.encode(F.col("text")))
    full, empty = df.select("text", "ids", vocabulary.offsets(F.col("text"), F.col("ids")).alias("at")).collect()
    assert (empty["at"]["first"], empty["at"]["after"]) == ([], [])
    spans = list(zip(full["at"]["first"], full["at"]["after"]))
    assert spans[0][0] == 0 and spans[-1][1] == len(full.text)
    assert all(a < b and c <= b for (a, b), (c, _) in zip(spans, spans[1:]))
    # The first token of a character of several bytes decodes to a replacement character.
    cut = df.where("text != ''").select(vocabulary.decode_text(F.expr("substring(ids, 1, octet_length(ids) - 8)")).alias("t")).first().t
    assert cut.startswith("né 日") and cut.endswith("�")


def test_empty_table(documents, vocabulary):
    assert encode_documents(documents([]), vocabulary).collect() == []
