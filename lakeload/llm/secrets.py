"""Secrets in texts: regular expressions behind a trigram inverted index.

From each rule's expression follow trigrams that every match must contain, as alternatives
of sets (``api_?key`` needs api, pik, ike, key, or api, pi_, i_k, _ke, key). The index lists the
documents of each trigram; intersecting the lists of a set gives the candidates that the
expression is then run on. Texts that can be candidates are kept beside the index, so the
others are never moved. A rule without such trigrams runs on every text.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import ascii_lower, document_key, listed, read_table, store, whole_text


@dataclass(frozen=True)
class Rule:
    """An expression, and how long its ``group`` must be at least for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 18)
# Runs are found whole, so asking for 16 characters at once drops the same short ones.
HEX = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Published formats of keys and tokens that the three general rules miss or cut short.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[A-Za-z0-9._%+-]+:[^\s/:@]+@"),
)

UNKNOWN = "\0"
MOST_ALTERNATIVES = 64


def literals(tree) -> list[str]:
    """What a parsed expression can match, in lower case, with UNKNOWN for the parts that
    are not a few fixed characters."""
    made = [""]
    for kind, value in tree:
        match str(kind):
            case "LITERAL":
                found = [chr(value).lower()]
            case "IN" if len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
                found = [chr(v).lower() for _, v in value]
            case "BRANCH":
                found = [x for branch in value[1] for x in literals(branch)]
            case "SUBPATTERN":
                found = literals(value[-1])
            case "MAX_REPEAT" if value[:2] == (0, 1):
                found = ["", *literals(value[2])]
            case "MAX_REPEAT" if value[0] >= 1:
                found = [x + UNKNOWN for x in literals(value[2])]
            case _:
                found = [UNKNOWN]
        if len(made) * len(found) > MOST_ALTERNATIVES:
            found = [UNKNOWN]
        made = [a + b for a, b in product(made, dict.fromkeys(found))]
    return made


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams; a match contains all of at least one set. Empty: no such sets."""
    sets = []
    for text in literals(re._parser.parse(pattern)):
        grams = {part[i : i + 3] for part in text.split(UNKNOWN) for i in range(len(part) - 2)}
        if not grams:
            return []
        sets.append(sorted(grams))
    return sets


def build_index(docs: DataFrame, sets: list[list[str]]) -> DataFrame:
    """For every document, in lower case, which trigrams of the sets it has: doc, trigrams, text;
    stored. The text is missing where no set is complete."""
    texts = docs.select(document_key(docs).alias("doc"), whole_text(docs["text"]).alias("text"))
    wanted = sorted({gram for grams in sets for gram in grams})
    texts = texts.withColumn("lower", ascii_lower(F.col("text")))
    present = [F.when(F.contains("lower", F.lit(gram)), F.lit(gram)) for gram in wanted]
    texts = texts.withColumn("trigrams", F.array_compact(F.array(*present)))
    # A set that contains another one adds nothing.
    fewest = [grams for grams in sets if not any(set(other) < set(grams) for other in sets)]
    complete = [reduce(and_, [F.array_contains("trigrams", gram) for gram in grams]) for grams in fewest]
    return store(texts.select("doc", "trigrams", F.when(reduce(or_, complete, F.lit(False)), F.col("text")).alias("text")), "index")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules whose trigrams a document has: doc, rules. Documents without any are absent."""
    queries = [(r.kind, i, gram, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.pattern)) for gram in grams]
    terms = index.sparkSession.createDataFrame(queries, "kind string, choice int, trigram string, needed long")
    postings = index.select("doc", F.explode("trigrams").alias("trigram")).distinct()
    met = postings.join(terms, "trigram").groupBy("doc", "kind", "choice", "needed").agg(F.count("*").alias("met"))
    return met.where("met = needed").groupBy("doc").agg(F.collect_set("kind").alias("rules"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever and however often it is used."""
    return F.transform(F.array(value), use)[0]


def totals(lengths: Column, start: Column) -> Column:
    """What comes before each length, counted from ``start``."""
    added = F.aggregate(lengths, F.array(start), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
    return F.slice(added, 1, F.size(lengths))


def places(lengths: Column) -> Column:
    """What comes before each length. Appending copies an array, so a long one is added up in
    pieces of about the root of its size."""

    def within(lengths: Column, piece: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(1), F.size(lengths), piece), lambda i: F.slice(lengths, i, piece))
        sums = lambda p: F.transform(p, lambda part: F.aggregate(part, F.lit(0), lambda a, n: a + n))
        return bound(pieces, lambda p: F.flatten(F.zip_with(p, totals(sums(p), F.lit(0)), totals)))

    return bound(lengths, lambda n: bound(F.ceil(F.sqrt(F.size(n))).cast("int"), lambda piece: within(n, piece)))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule, leftmost first and apart from each other, as an array of
    (start, order, kind, end) in characters.

    What lies between the matches gives their places: splitting by the same expression cuts
    the text exactly there.
    """
    pattern = F.lit(rule.pattern)
    whole, tested = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    cut = F.arrays_zip(F.split(text, rule.pattern).alias("before"), whole.alias("whole"), tested.alias("tested"))
    # The last piece has no match after it.
    rows = F.transform(
        cut, lambda r: F.struct(F.char_length(r["before"]).alias("before"), F.coalesce(F.char_length(r["whole"]), F.lit(0)).alias("whole"), F.char_length(r["tested"]).alias("tested"))
    )

    def span(row: Column, at: Column) -> Column:
        start = at + row["before"]
        made = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), (start + row["whole"]).alias("end"))
        return F.when(row["tested"] >= rule.least, made)

    spans = bound(rows, lambda r: F.zip_with(r, places(F.transform(r, lambda x: x["before"] + x["whole"])), span))
    return F.filter(spans, lambda s: s.isNotNull())


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of all rules per document: doc_id, spans (array of start, order, kind, end; by
    start, then in the order of the rules). Missing texts have none; every row of ``docs``
    gives a row.

    Rules without trigrams run where the texts are read. For the others only texts kept
    beside the index are fetched.
    """
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    text = F.col("text")
    texts = docs.select(document_key(docs).alias("doc"), whole_text(docs["text"]).alias("text"))
    read = [F.when(text.rlike(r.pattern), spans_of(text, r, i)).otherwise(none) for i, r in enumerate(rules) if r.kind not in indexed]
    everywhere = texts.select("doc", F.concat(none, *read).alias("spans"))
    behind = tuple(r for r in rules if r.kind in indexed)
    index = build_index(docs, [grams for r in behind for grams in trigram_query(r.pattern)])
    found = candidates(index, behind).withColumnRenamed("doc", "found_doc")
    # Missing ids are equal here.
    fetched = index.where("text IS NOT NULL").join(found, F.col("doc") == F.col("found_doc"))
    due = [F.when(F.array_contains("rules", r.kind), spans_of(text, r, i)).otherwise(none) for i, r in enumerate(rules) if r.kind in indexed]
    fetched = fetched.select("found_doc", F.concat(none, *due).alias("more")).where(F.size("more") > 0)
    # Rows repeated with id and text have the same spans.
    fetched = fetched.groupBy("found_doc").agg(F.first("more").alias("more"))
    both = everywhere.join(fetched, F.col("doc") == F.col("found_doc"), "left")
    return both.select("doc.doc_id", F.array_sort(F.concat("spans", F.coalesce("more", none))).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(read_table(spark, root, "documents"))

    def of(orders: range) -> Column:
        return F.filter("spans", lambda s: (s["order"] >= orders.start) & (s["order"] < orders.stop))

    return found.select(
        "doc_id",
        *[F.size(of(range(i, i + 1))).cast("long").alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(listed(of(range(len(BASE_RULES)))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
