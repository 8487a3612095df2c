"""Personal data: exact patterns, and a conditional random field for what they miss.

E-mail addresses, IP addresses, card numbers and international phone numbers have fixed
patterns. Numbers written in other ways (local phone numbers, identity numbers) look much like
dates, prices or versions; a linear-chain conditional random field tells them apart by how
their digits are grouped, by their neighbours, and by words before them such as "phone". It learns from a small labelled table and is decoded by Viterbi
for all number-like words of an Arrow batch together. Its spans are added where no pattern
matched; pattern spans always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import listed, read_table, whole_text

BASE_KINDS = ("email", "ip", "card", "phone")
LABELS = ("", "local_phone", "identity_number")
# Labelled examples: a label (none: not personal) and how such a value is written, with words
# before it that tell what it is. All made up.
EXAMPLES = [
    *(
        (LABELS[1], text)
        for text in (
            "(389) 555-5010", "389-555-5010", "389 555 5010", "389.555.5010", "555-5010", "(0389) 555 5010", "phone 555 5010", "phone 0389 555010", "phone 03895 55010",
            "phone number 0389-555-010", "tel 0389/555010", "tel 5550100", "tel 38 95 55 01", "telephone 3895550100", "telephone 0389-5550", "mobile 03895550100", "mobile 0389 55 50 10",
            "call 389 5550", "call 3895550100", "fax 0389-555010", "fax 55 50 100", "cell 389-5550-100", "contact 03895 550100",
        )
    ),
    *(
        (LABELS[2], text)
        for text in (
            "078-05-1120", "078 05 1120", "id 078-051-120", "id number 07805112", "identity number 0780511201", "ssn 078051120", "ssn 078.05.1120", "social security 078051120",
            "passport 078051120", "passport number 07805112", "taxpayer 07 805 112",
        )
    ),
    *(
        (LABELS[0], text)
        for text in (
            "2019-01-02", "02.01.2019", "02/01/2019", "12:30", "12:30:59", "$12.50", "12.50", "2.0", "1.2.3", "7", "42", "365", "2019", "10000", "1,200,000", "15%", "1990-1995", "3-4",
            "10-20", "a1", "b2b", "item-7", "#12", "1st", "0.75", "100-200", "12 34", "1 2 3", "555 2019", "20 000 000", "20190102", "123456", "1234567", "12345678", "123456789", "1234567890",
            "12345678901", "1234567812345678", "3.14159265", "978-0-306-40615", "1920x1080", "2019-01-02T12:30:59Z", "0a1b22c3d4e5", "f00d4a11", "AB12CD34", "x86_64", "id a1b2c3d4", "phone b2b", "+1", "12-34-56", "1234-5678", "123.456.789", "part no 389-555-5010", "part no 555-5010",
            "part number 078-05-1120", "part 3895550100", "order 389-555-5010", "order number 3895550100", "order no 078051120", "invoice 0389-555010", "invoice number 03895550100",
            "item 0389 555010", "model 389-5550", "serial number 0389-555-010", "version 389.555.5010", "page 389", "about 5550100", "the 3895550100", "of 5 550 100", "in 2019", "to 078051120",
            "phone 7", "phone 2019", "phone 12:30", "call 2019-01-02", "call 15", "tel 12.50", "mobile 42", "id 7", "id 42", "passport 2019", "number 5550100", "number 7", "no 3895550100", "no 42",
        )
    ),
]
MOST_EXAMPLES = 10_000

_MARKS = "\"'<>[]{},;:!?*|"
_DATA = re.compile(r"[0-9]\S*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CUE = re.compile(r"[^\W\d_]+")
_FORM = re.compile(r"[0-9]+|[^\W\d_]+")
# Digits and what may separate them in phone and identity numbers.
_PLAIN = re.compile(r"[(]?[0-9][0-9()/.-]*")
# Characters before a number among which words may tell what it is.
CUE_REACH = 40
FEATURES = 11


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, order of the kind, kind, end) of the four patterns, in order."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, "email", domain.end()))
                done = domain.end()
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start():
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, "phone", m.end()))
    return sorted(found)


def number_runs(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit, without the marks around them, in runs of neighbours."""
    runs, last = [], -1
    for m in _DATA.finditer(text):
        start, end = m.start(), m.end()
        while start > last + 1 and start > 0 and not text[start - 1].isspace():
            start -= 1
        joined = last >= 0 and start - last < 3 and text[last:start].isspace()
        last = end
        while text[end - 1] in _MARKS or text[end - 1] == ".":
            end -= 1
        while text[start] in _MARKS:
            start += 1
        if joined:
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def words_before(text: str, start: int) -> list[str]:
    """The last three words, in lower case, of what stands right before a place on its line."""
    return _CUE.findall(text[max(start - CUE_REACH, 0) : start].rpartition("\n")[2].lower())[-3:]


def form(word: str) -> str:
    """How a word is written: the lengths of its groups of digits, and what separates them."""
    return _FORM.sub(lambda m: str(len(m[0])) if m[0][0].isdigit() else "a", word)


def word_features(words: list[str], before: list[str]) -> list[list[str]]:
    """Per word FEATURES features: its form and those of its neighbours, how many digits there
    are in the run, and the words before the run."""
    forms = ["<", *map(form, words), ">"]
    digits = [sum(c.isdigit() for c in w) for w in words]
    total = sum(digits)
    size = "few" if total < 6 else "some" if total < 16 else "many"
    plain = [_PLAIN.fullmatch(w) is not None for w in words]
    cues = ["", "", "", *before][-3:]
    run = [f"n{total}{all(plain)}", *(f"w{c}" for c in cues), *(f"w{c}|{size}|{all(plain)}" for c in cues)]
    return [[f"0{b}", f"-{a}|{b}", f"+{b}|{c}", f"={p}", *run] for a, b, c, p in zip(forms, forms[1:], forms[2:], plain)]


class Field:
    """A linear-chain conditional random field over the words of a run."""

    def __init__(self, examples: list[tuple[str, str]], rounds: int = 100, rate: float = 0.3, decay: float = 1e-5) -> None:
        """``examples``: (label, value with words before it); learns from single values and from
        all pairs of those without such words."""
        split = [(LABELS.index(label), *self._parts(value)) for label, value in examples]
        alone = [e for e in split if not e[1]]
        runs = [[e] for e in split for _ in range(len(alone) // 4 + 1)] + [[a, b] for a, b in product(alone, alone)]
        sequences = [[(w, label) for label, _, words in run for w in words] for run in runs]
        features = [word_features([w for w, _ in s], run[0][1]) for s, run in zip(sequences, runs)]
        self.index = {f: i for i, f in enumerate(sorted({f for s in features for word in s for f in word}))}
        size, length = len(self.index), max(map(len, sequences))
        self.weights, self.steps = np.zeros((size + 1, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
        at = np.full((len(sequences), length, FEATURES), size)
        gold, there = np.zeros((len(sequences), length), int), np.zeros((len(sequences), length), bool)
        for i, (s, words) in enumerate(zip(sequences, features)):
            at[i, : len(s)] = [[self.index[f] for f in word] for word in words]
            gold[i, : len(s)], there[i, : len(s)] = [label for _, label in s], True
        truth = np.eye(len(LABELS))[gold] * there[:, :, None]
        past, past_steps = np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)
        for _ in range(rounds):
            marginal, moves = self._expected(self.weights[at].sum(axis=2), there)
            error = (truth - marginal) / len(sequences)
            slope = -decay * self.weights
            for k in range(len(LABELS)):
                slope[:, k] += np.bincount(at.ravel(), np.repeat(error[:, :, k].ravel(), FEATURES), size + 1)
            seen = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
            # Rare features learn as fast as frequent ones.
            past += slope**2
            self.weights += rate * slope / np.sqrt(past)
            slope = (seen - moves) / len(sequences) - decay * self.steps
            past_steps += slope**2
            self.steps += rate * slope / np.sqrt(past_steps)
            self.weights[size] = 0

    @staticmethod
    def _parts(value: str) -> tuple[list[str], list[str]]:
        """The words before a value, and the value's own, which have digits."""
        words = value.split()
        return [w for w in words if not _DATA.search(w)], [w for w in words if _DATA.search(w)]

    def _expected(self, score: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities per word, and expected label steps, by forward and backward sums."""
        n, length, _ = score.shape
        step = np.exp(self.steps)
        local = np.exp(score - score.max(axis=2, keepdims=True))
        ahead, back = np.zeros_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = ahead[:, t - 1] @ step * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        moves = np.zeros_like(step)
        for t in range(length - 2, -1, -1):
            follow = (back[:, t + 1] * local[:, t + 1]) @ step.T
            back[:, t] = np.where(there[:, t + 1, None], follow / follow.sum(axis=1, keepdims=True), 1.0)
            both = ahead[:, t, :, None] * step * (local[:, t + 1] * back[:, t + 1])[:, None, :]
            moves += (both / both.sum(axis=(1, 2), keepdims=True) * there[:, t + 1, None, None]).sum(axis=0)
        marginal = ahead * back
        return marginal / marginal.sum(axis=2, keepdims=True) * there[:, :, None], moves

    def decode(self, runs: list[list[str]], before: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each run, by Viterbi over runs of like length together.
        ``before``: the words before each run."""
        labels: list = [None] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        unknown, find = len(self.index), self.index.get
        for first in range(0, len(order), 512):
            group = order[first : first + 512]
            length = len(runs[group[-1]])
            score = np.zeros((len(group), length, len(LABELS)))
            for k, i in enumerate(group):
                places = [[find(f, unknown) for f in word] for word in word_features(runs[i], before[i])]
                score[k, : len(places)] = self.weights[places].sum(axis=1)
            best, came = score[:, 0], np.zeros((len(group), length, len(LABELS)), int)
            for t in range(1, length):
                # Beyond its end a run only keeps its label.
                within = np.array([len(runs[i]) > t for i in group])[:, None, None]
                total = best[:, :, None] + np.where(within, self.steps, np.where(np.eye(len(LABELS), dtype=bool), 0, -1e9))
                came[:, t], best = total.argmax(axis=1), total.max(axis=1) + score[:, t]
            path = np.zeros((len(group), length), int)
            path[:, -1] = best.argmax(axis=1)
            for t in range(length - 1, 0, -1):
                path[:, t - 1] = came[np.arange(len(group)), t, path[:, t]]
            for k, i in enumerate(group):
                labels[i] = path[k, : len(runs[i])]
        return labels


def all_spans(texts: list[str], field: Field) -> list[list[tuple[int, int, str, int]]]:
    """Pattern spans of each text and those that the field adds, in order."""
    result, runs, owner = [pattern_spans(t) for t in texts], [], []
    for i, text in enumerate(texts):
        for run in number_runs(text):
            runs.append(run)
            owner.append(i)
    words = [[texts[i][a:b] for a, b in run] for i, run in zip(owner, runs)]
    before = [words_before(texts[i], run[0][0]) for i, run in zip(owner, runs)]
    added: dict[int, list] = {}
    for i, run, labels in zip(owner, runs, field.decode(words, before)):
        first = 0
        for k in range(1, len(run) + 1):
            if k == len(run) or labels[k] != labels[first]:
                if labels[first]:
                    added.setdefault(i, []).append((run[first][0], 3 + int(labels[first]), LABELS[labels[first]], run[k - 1][1]))
                first = k
    for i, spans in added.items():
        base, at = result[i], 0
        ends = np.maximum.accumulate([s[3] for s in base]) if base else []
        free = []
        for span in spans:
            at = int(np.searchsorted(ends, span[0], "right"))
            if at == len(base) or base[at][0] >= span[3]:
                free.append(span)
        result[i] = sorted(base + free)
    return result


def span_finder(spark: SparkSession, examples: DataFrame):
    """A column function: all spans of a text as an array of (start, order, kind, end).

    ``examples``: label, value; at most 10,000 rows are learned from.
    """
    rows = examples.select("label", "value").orderBy("label", "value").limit(MOST_EXAMPLES).collect()
    shared = spark.sparkContext.broadcast(Field([(r.label, r.value) for r in rows]))
    kind = pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                rows += all_spans([t.as_py() or "" for t in texts[at : at + 500]], shared.value)
            yield pa.array([[dict(zip(("start", "order", "kind", "end"), s)) for s in row] for row in rows], pa.list_(kind))

    def apply(text: Column) -> Column:
        return F.arrow_udf(run, "array<struct<start:int,order:int,kind:string,end:int>>")(text)

    return apply


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document. Missing texts have none."""
    docs = read_table(spark, root, "documents")
    find = span_finder(spark, spark.createDataFrame(EXAMPLES, "label string, value string"))
    found = docs.select("doc_id", find(whole_text(docs["text"])).alias("found"))
    base = F.filter("found", lambda s: s["order"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
