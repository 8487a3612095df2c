"""Groups of exact copies against plain Python, with small blocks and colliding prints."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from lakeload.llm.exact_copies import exact_groups, print_of, without_copies

SPACES = " \t\n\x0b\x0c\r"


def plain(text):
    return "".join(c for c in text or "" if c not in SPACES)


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id))
    return {
        (doc_id, min(groups[plain(text)])[1], len(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest())
        for doc_id, text in rows
    }


def weak_print(block, salt):
    """Prints that collide at the first salt."""
    return print_of(F.substring(block, 1, 1), 0) if salt == 0 else print_of(block, salt)


def test_groups_match_plain_python(documents):
    pick = random.Random(3)
    texts = [None, "", " \n", "a b", "ab", "a b", "é" * 9, "é" * 4 + " " + "é" * 5]
    texts += ["".join(pick.choice("ab ") for _ in range(pick.randrange(1, 40))) for _ in range(200)]
    texts += [t for t in texts[8:40]]
    rows = list(enumerate(texts, 1))
    for prints in (print_of, weak_print):
        found = exact_groups(documents(texts), block_bytes=4, prints=prints).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.digest) for r in found} == expected(rows)
        assert sum(r.kept for r in found) == len({plain(t) for t in texts})


def test_filter_keeps_one_row_and_all_columns(documents):
    docs = documents([(1, "a b"), (1, "a b"), (1, "c"), (2, "ab"), (None, "d"), (None, "d")]).withColumn("row", F.lit("mine"))
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.row) for r in kept.collect()) == [(0, "d", "mine"), (1, "a b", "mine"), (1, "c", "mine")]


def test_empty_table(documents):
    assert exact_groups(documents([])).collect() == []
