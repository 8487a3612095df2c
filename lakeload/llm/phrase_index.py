"""Benchmark decontamination with a positional inverted index of the training texts.

The index lists, for every term that the test texts use, the documents and word positions
where it occurs. A phrase is found by intersecting the lists of a few terms that cover it,
each moved back by the term's place in the phrase, starting from the rarest. Terms are runs
of up to four words, so that phrases of very frequent words have short lists too.

Everything runs as DataFrame operations. A document is known by its id and the hash of its
text, so repeated ids with other texts stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.corpus import ascii_lower, document_key, read_table, store, whole_text

# Words are runs of digits, letters and everything beyond ASCII; a-z after lower-casing.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
RUN_WORDS = 4
# A document is contaminated from this share of its words on: one in twenty.
CONTAMINATED_ONE_IN = 20


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(whole_text(text)), BETWEEN_WORDS), "")


def run_at(words: Column, at: Column, run: int) -> Column:
    """The term of ``run`` words from position ``at`` (0 first) on."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(run)])


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc, term, at) of all occurrences of ``terms`` (term, run) in ``docs``.

    Repeated rows are listed once. The terms are those of the test texts; Spark broadcasts
    them where their stored size allows it, and no text is shuffled then.
    """
    runs = [r.run for r in terms.select("run").distinct().orderBy("run").limit(RUN_WORDS).collect()]
    words = docs.select(document_key(docs).alias("doc"), words_of(docs["text"]).alias("words"))
    parts = []
    for run in runs:
        starts = F.when(F.size("words") >= run, F.sequence(F.lit(0), F.size("words") - run))
        found = words.select("doc", F.posexplode(F.transform(starts, lambda i: run_at(F.col("words"), i, run))).alias("at", "term"))
        parts.append(found.join(terms.where(F.col("run") == run).select("term"), "term", "left_semi"))
    if not parts:
        return words.select("doc", F.lit(0).alias("at"), F.lit(0).cast("long").alias("term")).where("false")
    index = parts[0]
    for part in parts[1:]:
        index = index.unionByName(part)
    return store(index.distinct(), "postings")


def covering_terms(phrases: DataFrame) -> DataFrame:
    """``phrases`` (phrase, words) as terms that together cover all of their words.

    Columns: phrase, length, run, step, term; every phrase has the same number of rows.
    """
    length = F.size("words")
    steps = F.transform(
        F.sequence(F.lit(0), F.lit((WINDOW_WORDS - 1) // RUN_WORDS)), lambda i: F.greatest(F.lit(0), F.least(i * RUN_WORDS, length - RUN_WORDS))
    )
    rows = phrases.select("phrase", "words", length.alias("length"), F.explode(steps).alias("step"))
    term = F.coalesce(*[F.when(F.col("length") == n, run_at(F.col("words"), F.col("step"), n)) for n in range(1, RUN_WORDS)], run_at(F.col("words"), F.col("step"), RUN_WORDS))
    return rows.select("phrase", "length", F.least("length", F.lit(RUN_WORDS)).alias("run"), "step", term.alias("term"))


def phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """All places where phrases of up to 13 words occur: doc, phrase, start, length.

    ``phrases``: phrase (a key), words (array, not empty).
    """
    cover = store(covering_terms(phrases), "cover")
    index = build_index(docs, store(cover.select("term", "run").distinct(), "terms"))
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarest = Window.partitionBy("phrase").orderBy("postings", "step", "term")
    ranked = cover.join(counts, "term", "left").withColumn("postings", F.coalesce("postings", F.lit(0)))
    ranked = store(ranked.withColumn("rank", F.row_number().over(rarest)), "ranked")
    first = ranked.where("rank = 1").select("term", "phrase", "length", "step")
    found = index.join(first, "term").select("doc", "phrase", "length", (F.col("at") - F.col("step")).alias("start"))
    for rank in range(2, (WINDOW_WORDS - 1) // RUN_WORDS + 2):
        following = ranked.where(F.col("rank") == rank).select("phrase", "term", "step")
        wanted = found.join(following, "phrase").withColumn("at", F.col("start") + F.col("step"))
        found = wanted.join(index, ["doc", "term", "at"], "left_semi").select("doc", "phrase", "length", "start")
    return found


def proximity_matches(docs: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """Documents in which all words of a phrase stand within ``within`` words of text, in any
    order: doc, phrase. Looks only around the occurrences of each phrase's rarest word."""
    words = phrases.select("phrase", F.explode(F.array_distinct("words")).alias("word"))
    words = store(words.select("phrase", F.xxhash64("word").alias("term"), F.lit(1).alias("run")), "words")
    index = build_index(docs, words.select("term", "run").distinct())
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarest = Window.partitionBy("phrase").orderBy("postings", "term")
    ranked = words.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest))
    ranked = ranked.withColumn("terms", F.count("*").over(Window.partitionBy("phrase")))
    anchors = index.join(ranked.where("rank = 1").select("term", "phrase", "terms"), "term")
    # Each anchor looks into its own stretch of the text and the two beside it.
    stretch = F.floor(F.col("at") / within)
    anchors = anchors.select("doc", "phrase", "terms", F.col("at").alias("anchor"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    others = index.join(words.select("term", "phrase"), "term").withColumn("stretch", stretch)
    near = anchors.join(others, ["doc", "phrase", "stretch"]).where(F.abs(F.col("at") - F.col("anchor")) < within)
    near = near.groupBy("doc", "phrase", "terms", "anchor").agg(F.collect_list(F.struct("at", "term")).alias("near"))

    def complete(first: Column) -> Column:
        inside = F.filter("near", lambda x: (x["at"] >= first["at"]) & (x["at"] < first["at"] + within))
        return F.size(F.array_distinct(F.transform(inside, lambda x: x["term"]))) == F.col("terms")

    return near.where(F.exists("near", complete)).select("doc", "phrase").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of passages of the benchmark.

    Every 13 consecutive words of an item are a phrase to look for, an item of fewer words is
    one phrase, an item without words none. A document word inside any occurrence is hit.
    Columns: doc_id, text_key, n_words, n_hit, items (sorted ids of the items found),
    contaminated; one row per row of ``docs``. Missing texts have no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(benchmark["text"]).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = items.select(
        "item_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.slice("words", i + 1, length))).alias("words")
    )
    windows = store(windows.distinct().withColumn("phrase", F.sha2(F.concat_ws(" ", "words"), 256)), "windows")
    found = store(phrase_matches(docs, windows.select("phrase", "words").distinct()), "found")

    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("doc").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("doc", "start", "length").distinct()
    spans = spans.withColumn("fresh", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0)))))
    hits = spans.groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("doc", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
    named = named.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    every = docs.select(document_key(docs).alias("doc"), F.size(words_of(docs["text"])).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return every.join(hits.join(named, "doc"), "doc", "left").select(
        "doc.doc_id",
        "doc.text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words hit and benchmark items found, for every document."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all of their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select(F.struct("doc_id", "text_key").alias("doc"))
    bad = store(bad.distinct(), "contaminated")
    return docs.join(bad, document_key(docs) == bad["doc"], "left_anti")
