"""Rearranged texts against a plain version that splits each text into lines."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from lakeload.llm.fill_in_middle import Arrangement, rearranged_documents, restored


def expected(doc_id, text, arrangement):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{arrangement.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= arrangement.rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < arrangement.suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def odd_texts():
    pick = random.Random(6)
    parts = ["\n", "\n\n", "word ", "é", "日本", "👩‍👧", "<", "P>", "S", "M>", "<P", "\r\n", "\x00", "a long run of words, "]
    made = ["".join(pick.choice(parts[:12] if i % 3 else parts) for _ in range(pick.randrange(1, 120))) for i in range(600)]
    shared = "".join(f"line {i} of a passage that many texts share\n" for i in range(200))
    marked = [shared[:at] + "<M>" + shared[at:] for at in range(0, 2000, 7)]
    return [None, "", "\n", "one line", "x" * 300_000, "\n" * 50_000, shared, shared * 30, *made, *marked]


def check(docs, texts, arrangement):
    made = rearranged_documents(docs, arrangement)
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, arrangement), repr((text or "")[:60])
        assert r.back == (text or "")
    return {r.form for r in rows}


def test_matches_a_split_into_lines(documents):
    texts = dict(enumerate(odd_texts()))
    for arrangement in (Arrangement(), Arrangement(seed=3, rate=40, suffix_first=10)):
        assert check(documents(list(texts.items())), texts, arrangement) == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_and_clashing_columns(documents):
    rows = [(4, "a\nb\nc"), (4, "a\nb\nc"), (None, "a\nb\nc"), (None, None)]
    docs = documents(rows).withColumns({c: F.lit(1) for c in ("n", "form", "output", "made")})
    found = sorted(((r.doc_id or 0, r.n, r.output) for r in rearranged_documents(docs).collect()))
    one, none = expected(4, "a\nb\nc", Arrangement()), expected(None, "a\nb\nc", Arrangement())
    assert found == [(0, 0, ""), (0, 3, none[4]), (4, 3, one[4]), (4, 3, one[4])]
    assert rearranged_documents(documents([])).collect() == []
