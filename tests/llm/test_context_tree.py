"""Word-count scores against plain Python; the context tree against its definition."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import context_tree
from lakeload.llm.context_tree import Places, byte_runs, log_gamma, run_costs, scores, word_codes


def test_log_gamma():
    x = np.array([0.5, 1.0, 7.5, 1000.5, 1e9])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)


def test_texts_taken_together_have_their_own_codes():
    texts = [b"", b"the cat", b" \x0b", b"a\0 a b\0", b"", b"x" * 64 + b" " + b"x" * 65 + b"\x1cy the", b""]
    for codes in (byte_runs, word_codes):
        assert codes(*texts).tolist() == [c for t in texts for c in codes(t).tolist()]
    words = [w for t in texts for w in [*t.split(), None]]
    assert len(set(zip(words, word_codes(*texts).tolist()))) == len(set(words)) == len(set(word_codes(*texts).tolist()))


def test_places_of_known_and_unknown_codes():
    codes = np.unique(np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 5000))
    for known in (codes[::2].copy(), codes[:1].copy(), codes[:0].copy()):
        at, found = Places(known).find(codes)
        assert found.tolist() == np.isin(codes, known).tolist()
        assert (known[at[found]] == codes[found]).all()


def test_base_scores_and_better_than_chance(documents, monkeypatch):
    monkeypatch.setattr(context_tree, "WORD_SHARE", 40)
    pick = random.Random(4)
    vocabulary = ["the", "Cat", "säße", "on", "mat", "runs"] + [f"rare{i}" for i in range(60)]
    texts = [None, "", " \n", *(" ".join(pick.choice(vocabulary[: pick.choice([6, 66])]) for _ in range(pick.randrange(1, 90))) for _ in range(80))]
    docs = documents([*enumerate(texts, 1), (None, "the cat")])
    seen = Counter()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    for text in texts[:60]:
        seen.update(split(text))
    total = sum(seen.values())
    rows = {r.doc_id: r for r in scores(docs, F.col("doc_id") <= 60).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts, 1):
        own = split(text)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(base)
    held_out = [(rows[i].score, len((texts[i - 1] or "").encode()) + 1) for i in range(61, len(texts) + 1)]
    assert -sum(s for s, _ in held_out) * math.log2(10) / sum(n for _, n in held_out) < 3


def weight(counts, decision, context=b""):
    """Probability that context-tree weighting gives to all bits of a decision, from its definition."""
    zeros, ones = (sum(n for (d, c, bit), n in counts.items() if d == decision and c.endswith(context) and bit == b) for b in (0, 1))
    if not zeros + ones:
        return 1.0
    own = math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.gamma(zeros + ones + 1) / math.pi
    if len(context) == 5:
        return own
    longer = {c[4 - len(context) :] for d, c, _ in counts if d == decision and c.endswith(context)}
    return 0.5 * own + 0.5 * math.prod(weight(counts, decision, c) for c in longer)


def bits(text):
    """(decision, context, bit) for all bits of a text and its end."""
    data = bytes(5) + text.encode() + b"\0"
    for i in range(5, len(data)):
        for level in range(8):
            yield (level, data[i] >> (8 - level)), data[i - 5 : i], data[i] >> (7 - level) & 1


def test_tree_equals_its_definition(documents, monkeypatch):
    monkeypatch.setattr(context_tree, "TASK_RUNS", 10)
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 15)
    texts = ["abcabcabd", "bcabd abc", "é abc", ""]
    counts = Counter(b for text in texts for b in bits(text))
    found = {r.doc_id: r for r in scores(documents(texts), F.lit(True)).collect()}
    for i, text in enumerate(texts, 1):
        # The next bit's probability is how much less likely all bits are with it added.
        expected = sum(math.log10(weight(counts + Counter([b]), b[0]) / weight(counts, b[0])) for b in bits(text))
        assert found[i].score == pytest.approx(expected, rel=1e-6)
        assert found[i].bits_per_byte == pytest.approx(-expected * math.log2(10) / (len(text.encode()) + 1), rel=1e-6)


@pytest.mark.parametrize("start", [b"ab", b"zq"])
def test_all_next_bytes_add_up_to_one(spark, start):
    """After a context, known or not."""
    learned = Counter(byte_runs(b"abcabcabd bcab").tolist())
    context = int(byte_runs(start)[-1])
    runs = [(code, learned[code]) for code in {*learned, *range(context, context + 256)}]
    costs = run_costs(spark.createDataFrame(runs, "code long, n long")).collect()
    assert sum(10**r.cost for r in costs if r.code >> 8 == context >> 8) == pytest.approx(1)


def test_nothing_to_learn_from(documents):
    row = scores(documents(["a b"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == pytest.approx(4 * math.log10(1 / 256), rel=1e-5)
    assert scores(documents([]), F.lit(True)).collect() == []
