"""Contamination and proximity against plain Python over made-up texts of few words."""

from __future__ import annotations

import random
import re

from lakeload.llm.phrase_index import contamination, proximity_matches, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            for d in range(len(own) - n + 1):
                if own[d : d + n] == w[s : s + n]:
                    hit |= set(range(d, d + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def made_up():
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice(["a", "B", "ç", "d.", "E2"]) for _ in range(n))
    items = [(i, text(pick.choice([2, 3, 5, 13, 16, 30]))) for i in range(12)] + [(50, None), (51, " . "), (52, "only"), (53, "only")]
    docs = [None, "", "...", "only", "x " * 300 + "only"]
    for _ in range(60):
        docs.append(" ".join([text(pick.randrange(30)), *(items[pick.randrange(12)][1] for _ in range(pick.randrange(3))), text(pick.randrange(200))]))
    return items, docs


def test_contamination_matches_plain_python(spark, documents):
    items, texts = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([*enumerate(texts, 1), (1, "repeated id only"), (4, "only"), (None, "only")])
    found = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, benchmark).collect()))
    rows = [*enumerate(texts, 1), (1, "repeated id only"), (4, "only"), (0, "only")]
    assert found == sorted((i, *expected(t, items)) for i, t in rows)
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(i for i, t in rows if not expected(t, items)[3])


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(documents(["a b"]), none).collect()] == [0]
    assert contamination(documents([]), spark.createDataFrame([(1, "a")], "item_id long, text string")).collect() == []


def test_proximity(spark, documents):
    phrases = spark.createDataFrame([("near", ["red", "fox", "ran"])], "phrase string, words array<string>")
    docs = documents(["the fox was red and ran", "fox red x x x x ran", "ran x x x fox x red x ran", "fox red"])
    assert sorted(r.doc.doc_id for r in proximity_matches(docs, phrases, 5).collect()) == [1, 3]
