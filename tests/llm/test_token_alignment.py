"""Alignments against a plain walk over the tokens of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm.byte_bpe import byte_characters
from lakeload.llm.pair_table import PerfectHash
from lakeload.llm.token_alignment import BYTE_LEVEL_FILE, NUMBERS, TokenizerPair, token_alignments


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(spark)


def tokens_of(texts, library):
    """Ids and bytes of both tokenizers per text, none where they do not give it back."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}

    def piece(i):
        token = library.id_to_piece(i)
        return bytes([int(token[3:5], 16)]) if library.is_byte(i) else token.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = [(i, piece(i)) for i in library.encode(text or "")]
        whole = (" " + (text or "")).encode()
        yield (a, b) if text and all(b"".join(t for _, t in x) == whole for x in (a, b)) else ([], [])


def walked(a, b):
    """Links as pairs of ids, and the groups as text."""
    links, groups, x, y, i, j = [], [[[], []]], 0, 0, 0, 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = x + len(a[i][1]), y + len(b[j][1])
        if end_a <= end_b:
            groups[-1][0].append(a[i][0])
            i, x = i + 1, end_a
        if end_b <= end_a:
            groups[-1][1].append(b[j][0])
            j, y = j + 1, end_b
        if end_a == end_b:
            groups.append([[], []])
    return links, ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups[:-1])


def expected(texts, library):
    tokens = list(tokens_of(texts, library))
    found = [walked(a, b) for a, b in tokens]
    counts, highest = Counter(link for links, _ in found for link in links), Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (len(a), len(b), text.count("|"), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), text)
        for (a, b), (links, text) in zip(tokens, found)
    ]


def odd_texts(library):
    pick = random.Random(4)
    parts = [" ", "  ", "\n", "\n\n", " \n", "\t", "\x1c", "\xa0", "　", "7", "2024", "é", "日本", "👩‍👧", "\x00", "'s", "<|endoftext|>", "<s>", "ﬁ"]
    piece = lambda: library.id_to_piece(pick.randrange(300, 32000)).replace("▁", " ")
    made = ["".join(piece() if pick.random() < 0.6 else pick.choice(parts) for _ in range(20)) for _ in range(800)]
    return [None, "", " ", "   ", "\n", "a ", "a ▁ b", "x" * 30_000, " " * 3_000, "word " * 20_000, *made]


@pytest.mark.parametrize("slice_pairs", [2_000_000, 3_000])
def test_alignments_match_a_plain_walk(documents, pair, slice_pairs):
    library = pair.load().second.library
    texts = odd_texts(library)
    found = {r.doc_id: (*(r[n] for n in NUMBERS), r.groups) for r in token_alignments(documents(texts), pair, slice_pairs).collect()}
    for i, row in enumerate(expected(texts, library), 1):
        assert found[i] == row, repr((texts[i - 1] or "")[:80])


def test_repeated_rows_missing_ids_and_clashing_columns(documents, pair):
    rows = [(4, "two words"), (4, "two words"), (None, "two"), (None, None)]
    docs = documents(rows).withColumns({c: F.lit(7) for c in ("n_a", "pair", "n", "groups", "count_sum")})
    found = sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in token_alignments(docs, pair).collect())
    assert found == [(0, 0, 0), (0, 1, 3), (4, 2, 5), (4, 2, 5)]
    assert token_alignments(documents([]), pair).collect() == []
    assert token_alignments(documents([None, "▁"]), pair).select("n_a", "groups").distinct().collect() == [(0, "")]


def test_perfect_hash_places_every_key_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**40, 100_000))
    table = PerfectHash(keys)
    known, at = table.find(keys)
    assert known.all() and np.array_equal(np.sort(at), np.arange(len(keys)))
    assert np.array_equal(table.keys[at], keys)
    assert not table.find(keys + 2**41)[0].any()
