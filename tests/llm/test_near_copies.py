"""Groups of near copies against all pairs compared in plain Python, over made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeload.llm import near_copies
from lakeload.llm.components import components
from lakeload.llm.near_copies import near_groups, without_near_copies


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i) + 1) for i, s in enumerate(sets)]


def made_up():
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdéF") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    shared = text(60)
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e", "A b  c d e"]
    for _ in range(25):
        base = text(pick.randrange(20, 120)) + shared * pick.randrange(2)
        for _ in range(pick.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_groups_match_all_pairs(documents):
    texts = made_up()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(documents(texts)).collect()}
    assert [found[i + 1] for i in range(len(texts))] == expected(texts)


def separate_edits(pick, base, copies):
    """Made-up texts, each about 80 % like ``base`` and 65 % like each other; ``base`` is last."""
    texts = []
    for _ in range(copies):
        copy = list(base)
        for i in range(0, 440, 40):
            copy[i + pick.randrange(40)] = f"new{pick.randrange(10**9)}"
        texts.append(" ".join(copy))
    return [*texts, " ".join(base)]


def test_separate_edits_meet_their_original(documents):
    pick = random.Random(5)
    first, second = ([f"{name}{i}" for i in range(460)] for name in "xy")
    # A third of the words is common to both originals.
    texts = separate_edits(pick, first, 500) + separate_edits(pick, first[:150] + second[150:], 120)
    found = {r.doc_id: r.component_id for r in near_groups(documents(texts)).collect()}
    assert [found[i] for i in range(1, 623)] == [1] * 501 + [502] * 121


def test_shared_passages_bring_few_pairs_together(documents, monkeypatch):
    """Made-up texts that share most of their words, each with a passage of its own or of a few."""
    pick, base = random.Random(8), [f"w{i}" for i in range(200)]
    texts = [" ".join([*base, *(f"own{i // (3 if i > 280 else 1)}x{k}" for k in range(42)), f"end{i}"]) for i in range(300)]
    pick.shuffle(texts)
    pairs, pairs_left = [], near_copies.pairs_left
    monkeypatch.setattr(near_copies, "pairs_left", lambda *a: pairs.append(pairs_left(*a)) or pairs[-1])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(documents(texts)).collect()}
    assert [found[i + 1] for i in range(len(texts))] == expected(texts)
    assert pairs[0].count() < 300


def test_texts_with_one_passage_are_seldom_candidates(documents):
    """Made-up texts 45 % alike by a passage that all share, and two copies of each tenth."""
    texts = [" ".join([*(f"w{k}" for k in range(126)), *(f"own{i}x{k}" for k in range(74))]) for i in range(300)]
    docs = documents(texts + [f"{t} end" for t in texts[::10]])
    nodes = docs.select(docs["doc_id"].alias("node"), near_copies.set_of("text").alias("set")).select("node", "set.signature")
    found = {(r.a, r.b) for r in near_copies.forest_candidates(nodes).collect()}
    assert {(10 * i + 1, 301 + i) for i in range(30)} <= found
    assert len(found) < 900


def test_rare_shingles_find_every_pair(documents, monkeypatch):
    """Without the forest's own links and with tiny blocks, all pairs still come from rare shingles."""
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    texts = made_up()
    docs = documents(texts)
    sets = docs.select(near_copies.document_key(docs).alias("example"), near_copies.set_of(near_copies.whole_text(docs["text"])).alias("set"), "doc_id")
    nodes = near_copies.store(sets.where("set.n > 0").selectExpr("example", "set.signature", "doc_id as node"), "nodes")
    found = {(r.a, r.b) for r in near_copies.pairs_left(docs, nodes, nodes.selectExpr("node", "node as part")).collect()}
    own = [shingle_set(t) for t in texts]
    alike = {(i + 1, j + 1) for j in range(len(texts)) for i in range(j) if own[i] & own[j] and 100 * len(own[i] & own[j]) >= 75 * len(own[i] | own[j])}
    assert alike and alike <= found


def test_large_group_takes_few_comparisons_per_node(documents, monkeypatch):
    """Made-up copies whose best supported candidate is another text: a few more connect them all."""
    compared, store = [], near_copies.store
    monkeypatch.setattr(near_copies, "store", lambda df, name: (compared.append(store(df, name)) or compared[-1]) if name == "chosen" else store(df, name))
    docs = documents(["another text of six words", *(" ".join([*(f"w{k}" for k in range(60)), f"end{i}"]) for i in range(60))])
    nodes = docs.select(near_copies.document_key(docs).alias("example"), docs["doc_id"].alias("node"))
    pairs = nodes.selectExpr("node as a").join(nodes.selectExpr("node as b"), F.expr("a < b")).withColumn("votes", F.expr("if(a = 1, 2L, 1L)"))
    links = near_copies.confirmed_links(docs, nodes, near_copies.store(pairs, "pairs"))
    assert {r.node: r.root for r in components(links).collect()} == dict.fromkeys(range(2, 62), 2)
    assert sum(c.count() for c in compared) <= 60 + 4 * 60


def test_repeated_rows_and_empty_table(documents):
    rows = [(4, "a b"), (4, "a b"), (None, "a b"), (4, "other"), (None, None)]
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_groups(documents(rows)).collect())
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4), (4, 4)]
    assert near_groups(documents([])).collect() == []


def test_one_row_stays_of_a_group_with_one_id_or_none(documents):
    base = [f"w{i}" for i in range(100)]
    other = [f"v{i}" for i in range(100)]
    rows = [(7, " ".join([*base, end])) for end in "abc"] + [(None, " ".join([*other, end])) for end in "abc"]
    assert sorted(r.doc_id or 0 for r in without_near_copies(documents(rows)).collect()) == [0, 7]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 800), (5, 5)], "a long, b long"))
    for task_links in (1000, 120):
        found = {r.node: r.root for r in components(links, task_links).collect()}
        assert found == {**dict.fromkeys(range(300), 0), 900: 800, 800: 800}
