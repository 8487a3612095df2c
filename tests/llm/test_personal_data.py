"""Pattern spans against the plain expressions; the field on values that it never saw.
All names, numbers and addresses here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lakeload.llm.personal_data import EXAMPLES, Field, all_spans, passes_luhn, pattern_spans, personal_spans, span_finder


def expected(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), i, m.end()) for i, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_patterns_match_plain_expressions():
    pick = random.Random(9)
    parts = ["joe@mail.org", "a@b", "@x.y", "..@a-b.c.", "1.2.3.4", "256.1.1.1", "0001.2.3.4", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (389) 555-5010", "+12", "7", "x_", " ", "  ", "é", "-"]
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(9)))
        assert [(a, i, b) for a, i, _, b in pattern_spans(text)] == expected(text), repr(text)


def test_long_runs_take_linear_time():
    began = time.process_time()
    for text in ("a" * 500_000, "1" * 500_000, "a@" * 200_000, "+1" * 200_000, "1." * 200_000):
        pattern_spans(text)
    assert time.process_time() - began < 20


@pytest.fixture(scope="module")
def field():
    return Field(EXAMPLES)


def test_field_adds_what_patterns_miss(field):
    texts = ["Call (212) 733-9241 today", "id 219-09-9999.", "On 2021-05-06 at 10:45 we sold 1,300,000 for $99.95", "Version 3.1, 1987", "+1 (389) 555-5010", "415-822-3377 2020-02-03"]
    kinds = [[(s[2], t[s[0] : s[3]]) for s in spans] for t, spans in zip(texts, all_spans(texts, field))]
    assert kinds == [[("local_phone", "(212) 733-9241")], [("identity_number", "219-09-9999")], [], [], [("phone", "+1 (389) 555-5010")], [("local_phone", "415-822-3377")]]


def test_forms_that_no_example_has(field):
    phones = ["tel 555 01 23 45", "phone 0171-5550123", "Tel: 01715550123", "Her phone number is 0171-5550123.", "mobile: 0151 234 56 78"]
    identities = ["SSN 219099999", "ssn: 219 099 999", "passport no. 219099999"]
    others = ["part no 123-456-7890", "order 0171-5550123", "invoice no 219099999", "serial number 4711-0815-22", "ISBN 978-3-16-148410-0", "phone 12", 'token = "4d44c79e8bf7c55759c4958d"', "stamp 1612345678901"]
    found = [[(s[2], sum(c.isdigit() for c in t[s[0] : s[3]])) for s in spans] for t, spans in zip(phones + identities + others, all_spans(phones + identities + others, field))]
    assert found == [[("local_phone", n)] for n in (9, 11, 11, 11, 11)] + [[("identity_number", 9)]] * 3 + [[]] * len(others)


def test_column_with_odd_rows(spark, documents):
    find = span_finder(spark, spark.createDataFrame(EXAMPLES, "label string, value string"))
    rows = documents([None, "", "1", "joe@mail.org", "9 " * 30_000]).select("doc_id", find(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.s] for r in rows] == [[], [], [], [(0, 0, "email", 12)], []]
    assert documents([]).select(find(F.col("text"))).collect() == []


def test_counts_of_each_kind(documents, tmp_path):
    texts = [None, "from 1.2.3.4", "+1 (389) 555-5010 or joe@mail.org or ann@mail.org", "4111 1111 1111 1111, 1.2.3.4, 5.6.7.8, tel 389-555-5010"]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_spans(documents([]).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(0, 0, 0, 0), (0, 1, 0, 0), (2, 0, 0, 1), (0, 2, 1, 0)]
    kinds = ("email", "ip", "card", "phone")
    base = [",".join(f"{kinds[i]}:{a}:{b}" for a, i, b in expected(t or "")) for t in texts]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(b.encode()).hexdigest() for b in base]
