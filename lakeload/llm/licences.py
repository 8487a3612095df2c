"""Licence scans: passages compared to licence templates by the Dice coefficient.

A passage is a line, or a block of lines between empty ones. Its normalised words give
a set of word pairs, and so do a template's. Twice the common pairs by the sum of both
sizes is the Dice coefficient, which cannot reach a threshold when the sizes differ too much:
most templates are ruled out for a passage by its number of words alone.

A notice within a longer passage, or wrapped over lines of one, is found as a run of words.
Such a run has so many pairs of its template that one of the template's rare pairs is always
among them: only around those are runs compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import read_table, whole_text

LEAST_DICE = 0.8
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_GNU = (
    "is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; "
    "either version {} of the License, or (at your option) any later version."
)
# Notices and licence texts by which texts state their licence, with the licence's SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Proprietary", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("GPL-2.0", _GNU.format("General Public", "2")),
    ("GPL-3.0", _GNU.format("General Public", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public", "3")),
]

_COMMON = frozenset("a all and any are by following for in is it list may must of or that the this to under use with you".split())
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def word_pairs(text: str) -> set[tuple[str, str]]:
    """Distinct pairs of neighbouring normalised words, ends of the text included."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return set(zip(words, words[1:])) if len(words) > 2 else set()


class Scanner:
    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        made = ((len(pairs), name, pairs) for name, text in templates if (pairs := word_pairs(text)))
        self.templates = sorted(made, key=lambda t: t[:2])
        self.sizes, self.least = [t[0] for t in self.templates], least
        self.ratio = least / (2 - least) - 1e-9  # sizes right at the bound stay in
        self.pairs = {pair for t in self.templates for pair in t[2]}
        # A passage of n words has at most n + 1 pairs; a word has one character at least.
        self.shortest = 2 * (min(self.sizes, default=0) * self.ratio - 1) - 1
        # A run alike enough lacks fewer pairs of a template than these rare ones are.
        self.rare: dict[tuple[str, str], list[int]] = {}
        for i, (size, _, pairs) in enumerate(self.templates):
            inner = sorted((p for p in pairs if all(p)), key=lambda p: (sum(w in _COMMON for w in p), p))
            for pair in inner[: size - ceil(size * self.ratio) + 1]:
                self.rare.setdefault(pair, []).append(i)

    def best(self, passage: str) -> tuple[int, float, str] | None:
        """The most similar template, the first by name among equals: common pairs, dice, licence."""
        if len(passage) < self.shortest:
            return None
        # Repeated words add no pairs, so only the distinct ones bound the size.
        pairs = word_pairs(passage)
        first = bisect_left(self.sizes, len(pairs) * self.ratio)
        last = bisect_right(self.sizes, len(pairs) / self.ratio)
        if first == last or pairs.isdisjoint(self.pairs):
            return None
        found = [(common := len(pairs & t[2]), 2 * common / (len(pairs) + t[0]), t[1]) for t in self.templates[first:last]]
        best = min(found, key=lambda f: (-f[1], f[2]))
        return best if best[1] >= self.least else None

    def runs(self, text: str) -> list[tuple[int, int, str, float]]:
        """Runs of words that are alike to a template: start, end, licence, dice. Of those that
        overlap, the one with the most pairs in common stays."""
        words = _WORD.findall(text.lower())
        if self.rare.keys().isdisjoint(zip(words, words[1:])):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        found, done = [], {}
        for at, pair in enumerate(zip(words, words[1:])):
            for i in self.rare.get(pair, ()):
                # Each first word is tried once for a template.
                longest = int(self.templates[i][0] / self.ratio)
                for first in range(max(at + 2 - longest, done.get(i, 0)), at + 1):
                    if run := self._run(words, first, i, longest):
                        found.append((*run, first, i))
                done[i] = at + 1
        taken, kept = bytearray(len(words)), []
        for common, dice, last, first, i in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[4])):
            if not any(taken[first : last + 1]):
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                kept.append((places[first][0], places[last][1], self.templates[i][1], dice))
        return kept

    def _run(self, words: list[str], first: int, i: int, longest: int) -> tuple[int, float, int] | None:
        """The best run from a first word on: common pairs, dice, last word."""
        size, _, pairs = self.templates[i]
        begins = ("", words[first]) in pairs
        if not begins and tuple(words[first : first + 2]) not in pairs:
            return None
        best, seen, common = None, set(), int(begins)
        for last in range(first + 1, min(first + longest, len(words))):
            pair = (words[last - 1], words[last])
            if pair not in seen:
                seen.add(pair)
                common += pair in pairs
            both = common + ((words[last], "") in pairs)
            dice = 2 * both / (len(seen) + 2 + size)
            if dice >= self.least and (best is None or (dice, both) > (best[1], best[0])):
                best = (both, dice, last)
        return best

    def scan(self, text: str) -> list[dict]:
        """Passages that state a licence, apart from each other, in order. Of a block and its
        lines, those with the most pairs in common stay, the more similar ones among equals."""
        rows, at, lines, block, within = [], 0, 0, 0, []
        for line in [*text.split("\n"), ""]:
            if line:
                if best := self.best(line):
                    within.append((best, at, at + len(line)))
                lines += 1
            else:
                if lines > 1 and (best := self.best(text[block : at - 1])):
                    if not within or best[:2] > max(w[0][:2] for w in within):
                        within = [(best, block, at - 1)]
                rows += within
                lines, block, within = 0, at + 1, []
            at += len(line) + 1
        starts = [start for _, start, _ in rows]
        found = [{"start": start, "end": end, "licence": name, "dice": dice} for (_, dice, name), start, end in rows]
        for start, end, licence, dice in self.runs(text):
            # The last passage that begins before the run's end is the only one it may touch.
            before = bisect_left(starts, end)
            if not before or rows[before - 1][2] <= start:
                found.append({"start": start, "end": end, "licence": licence, "dice": dice})
        return sorted(found, key=lambda r: (r["start"], r["end"]))


def licence_finder(templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE):
    """A column function: passages of a text that state a licence, as an array of (start, end,
    licence, dice). ``templates``: (licence, text) pairs."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("licence", pa.string()), ("dice", pa.float64())]))

    def run(texts: pa.Array) -> pa.Array:
        scan = Scanner(templates, least).scan
        return pa.array((scan(t.as_py() or "") for t in texts), kind)

    def apply(text: Column) -> Column:
        return F.arrow_udf(run, "array<struct<start:int,end:int,licence:string,dice:double>>")(text)

    return apply


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document: doc_id, n_passages, licences (distinct, sorted),
    passages. Missing and empty texts state none."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", licence_finder()(whole_text(docs["text"])).alias("passages"))
    names = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["licence"])))
    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"), names.alias("licences"), "passages")
