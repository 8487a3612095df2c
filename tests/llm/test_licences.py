"""Licence notices: the pruned scan equals comparing every passage to every template."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeload.llm.licences import LEAST_DICE, TEMPLATES, Scanner, licence_finder, word_pairs


def test_pruning_loses_nothing():
    pick, scanner = random.Random(8), Scanner(TEMPLATES, LEAST_DICE)
    words = [w for _, text in TEMPLATES for w in text.split()]
    for _ in range(3000):
        passage = pick.choice(TEMPLATES)[1].split()
        for _ in range(pick.randrange(4)):
            passage.insert(pick.randrange(len(passage) + 1), pick.choice(words))
        passage = " ".join(passage).upper()
        mine = word_pairs(passage)
        every = [(2 * len(mine & p) / (len(mine) + len(p)), name) for name, text in TEMPLATES if (p := word_pairs(text))]
        best = min(every, key=lambda f: (-f[0], f[1]))
        found = scanner.best(passage)
        assert (found and found[1:]) == (best if best[0] >= LEAST_DICE else None)


def test_passages_in_texts(documents):
    texts = [None, "", "\n\n", "Some prose.\nReleased under the MIT licence.\nMore.", "x\n\nThis work is licensed under\nthe GNU General Public License, version 3.\n\ny", "license " * 20_000, "all rights reserved"]
    rows = documents(texts).select("doc_id", licence_finder()(F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [[(p.start, p.end, p.licence) for p in r.p] for r in rows] == [[], [], [], [], [(3, 3 + len(texts[4].strip("xy\n")), "GPL-3.0")], [], [(0, 19, "Proprietary")]]
    assert documents([]).select(licence_finder()(F.col("text"))).collect() == []


def test_notices_within_longer_passages():
    mit, gpl = (next(t for name, t in TEMPLATES if name == n and t.startswith(start)) for n, start in (("MIT", "Permission"), ("GPL-3.0", "is free")))
    bsd = next(t for name, t in TEMPLATES if name == "BSD-3-Clause" and len(t) > 99)
    # Made-up owners and programs.
    cases = [
        ("Copyright (c) 2020 Jane Doe. All rights reserved.", ["Proprietary"]),
        ("A tool for maps. It is licensed under CC BY-SA 4.0, as are its parts, and was written in spring.", ["CC-BY-SA-4.0"]),
        ("# A tool for maps.\n# This work is licensed under the GNU General\n# Public License, version 2. It draws\n# rivers.", ["GPL-2.0"]),
        (f"MIT License\n\nCopyright 2020 Jane Doe\n\n{mit[:200]}\n{mit[200:]}\n\nThe above notice stays.", ["MIT"]),
        (f"/* Mapper {gpl} It comes without warranty. */", ["GPL-3.0"]),
        (f"Mapper. {bsd} It comes as it is.", ["BSD-3-Clause"]),
        ("All rights reserved.\nAll rights reserved.", ["Proprietary", "Proprietary"]),
        (f"All rights reserved.\n{bsd[:200]}\n{bsd[200:]}", ["BSD-3-Clause"]),
        ("All of the rights were reserved for the licensed software under the old version.", []),
    ]
    scanner = Scanner(TEMPLATES, LEAST_DICE)
    assert [[p["licence"] for p in scanner.scan(text)] for text, _ in cases] == [names for _, names in cases]
