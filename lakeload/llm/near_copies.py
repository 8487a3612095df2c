"""Near copies with an LSH forest over MinHash signatures.

Documents with the same set of five-word shingles are one node. Each tree of the forest
sorts all nodes by eight values of their signature, taken in an order of its own. Nodes that
share a prefix there, a region, are likely to be alike: the candidates of a node are its
neighbours in that order, which have the longest common prefix with it whatever depth its
region needs, and the first node of the region. A region of thousands of near copies so
gives a few candidates per node, not all pairs.

What these leave apart is compared next. In every region that still has several parts, all
nodes meet the most linked one, which joins the separate copies of one original. The nodes
of regions that stay open then meet by their rarest shingles: two texts that are alike enough
must share one of those, whatever else they have in common, so passages that many documents
share do not bring them together. This last step is exact and loses no link.

Candidates are compared on their full shingle sets, best supported first and a few per node
at a time. One that joins two nodes already known to be connected need not be compared, all
others are. So a large group takes a few comparisons per node, not all of its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from lakeload.llm.components import components
from lakeload.llm.corpus import document_key, frugal, keep_rows, read_table, store, whole_text

SHINGLE_WORDS = 5
ALIKE_PERCENT = 75
# Two texts 75 % alike share no region of any tree in fewer than one of ten million cases.
TREES, DEPTH, LEAST_PREFIX, NEIGHBOURS = 32, 8, 3, 2
# Values of a signature. Its sketch has four bits of each; of two texts 75 % alike, 76.6 % of them
# agree. Texts are only compared if this many do: five standard deviations less. Of two texts that
# share a passage and are 45 % alike, so many agree in one of fifty cases.
VALUES, LEAST_EQUAL = 128, 74
# Byte pairs of a sketch.
SKETCH = VALUES // 4
# Candidates per node in the second round of comparisons.
SECOND_ROUND = 4
MEMO_WORDS = 400_000
# Shingles with at least this part of all occurrences are told apart by how common they are.
SHINGLE_SHARE = 2**19
# Nodes with one rare shingle that a task holds; more of them are compared block by block.
BLOCK = 4096

SET = StructType().add("n", LongType()).add("low", LongType()).add("high", LongType()).add("signature", BinaryType())

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORDS: dict[bytes, int] = {}
_RANDOM = np.random.default_rng(1)
_MULTIPLIERS = _RANDOM.integers(0, 2**32, VALUES, np.uint32) | np.uint32(1)
# The places in the signature by which each tree sorts.
ORDERS = [sorted(_RANDOM.permutation(VALUES)[:DEPTH].tolist(), key=lambda i: (i * 37) % VALUES) for _ in range(TREES)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def forget_words() -> None:
    _WORDS.clear()


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; A-Z in lower case. A text of
    fewer words is one shingle, one without words has none."""
    known, codes = _WORDS, []
    for word in text.encode("utf-8", "replace").lower().split():
        code = known.get(word)
        if code is None:
            code = xxhash.xxh3_64_intdigest(word)
            if len(known) >= MEMO_WORDS:
                known.clear()
            if len(word) <= 64:
                known[word] = code
        codes.append(code)
    word, n = np.array(codes, np.uint64), len(codes)
    if not n:
        return word
    span = min(n, SHINGLE_WORDS)
    total = np.full(n - span + 1, span, np.uint64)
    for i in range(span):
        total = mixed(total * _ODD + word[i : n - span + 1 + i])
    return np.unique(total)


def signature(found: np.ndarray) -> bytes:
    """The smallest of the shingles under each of VALUES orders, cut to one byte pair."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 256):
        least = np.minimum(least, (short[i : i + 256, None] * _MULTIPLIERS).min(axis=0))
    return (mixed(least * _ODD) >> np.uint64(48)).astype("<u2").tobytes()


@F.arrow_udf(SET)
def set_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, 128-bit identity and signature of each text's shingle set."""
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    for texts in frugal(batches, forget_words):
        rows = []
        for text in texts:
            found = shingles(text.as_py())
            low, high = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (found, mixed(found + _ODD)))
            rows.append((len(found), low, high, signature(found) if len(found) else None))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n", "low", "high", "signature"])


@F.arrow_udf(BooleanType())
def alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two texts share enough shingles, on their full sets."""

    def compare(a: str, b: str) -> bool:
        x, y = shingles(a), shingles(b)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= ALIKE_PERCENT * (len(x) + len(y) - both)

    for first, second in frugal(batches, forget_words):
        yield pa.array([compare(a.as_py(), b.as_py()) for a, b in zip(first, second)], pa.bool_())


def close(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether enough values of two sketches agree, row by row."""
    other = first ^ second
    other |= other >> 2
    other |= other >> 1
    return np.bitwise_count(other & 0x1111).sum(axis=1) <= VALUES - LEAST_EQUAL


@F.arrow_udf(BooleanType())
def promising(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether enough values of two sketches agree."""
    return pa.array(close(*(np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, SKETCH) for s in (first, second))))


@F.arrow_udf(ArrayType(BinaryType()))
def paths(signatures: pa.Array) -> pa.Array:
    """Per signature its path in each tree: DEPTH values in the tree's order, then the sketch."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, VALUES)
    low = values & 15
    sketch = low[:, ::4] | low[:, 1::4] << 4 | low[:, 2::4] << 8 | low[:, 3::4] << 12
    data = np.concatenate([values[:, np.array(ORDERS)], np.repeat(sketch[:, None], TREES, axis=1)], axis=2)
    width, count = 2 * data.shape[2], len(values) * TREES
    flat = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(np.arange(0, (count + 1) * width, width, dtype=np.int32)), pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, count + 1, TREES, dtype=np.int32)), flat)


def prefix_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among rows (tree, path, node) sorted by tree and path."""
    width = DEPTH + SKETCH
    path, node, lead = np.zeros((0, width + 1), np.uint16), np.zeros(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint16).reshape(-1, width)
        carried = len(node)
        path = np.concatenate([path, np.column_stack([batch["tree"].to_numpy().astype(np.uint16), new])])
        node = np.concatenate([node, batch["node"].to_numpy()])
        sketch = path[:, DEPTH + 1 :]
        pairs = []
        for step in range(1, NEIGHBOURS + 1):
            near = (path[step:, : LEAST_PREFIX + 1] == path[:-step, : LEAST_PREFIX + 1]).all(axis=1)
            near[: max(carried - step, 0)] = False
            near[near] = close(sketch[:-step][near], sketch[step:][near])
            pairs.append((node[:-step][near], node[step:][near]))
        # The smallest node of each region, which may have begun in the batch before.
        new_region = np.ones(len(node), bool)
        new_region[1:] = (path[1:, : LEAST_PREFIX + 1] != path[:-1, : LEAST_PREFIX + 1]).any(axis=1)
        region = np.cumsum(new_region) - 1
        least = np.lexsort((node, region))[np.flatnonzero(new_region)]
        leads, lead_sketch = node[least], sketch[least]
        if carried and region[carried - 1] == region[carried] and lead[0] < leads[region[carried]]:
            leads[region[carried]], lead_sketch[region[carried]] = lead
        near = close(sketch[carried:], lead_sketch[region[carried:]])
        pairs.append((node[carried:][near], leads[region[carried:]][near]))
        lead = leads[-1], lead_sketch[-1]
        path, node = path[-NEIGHBOURS:], node[-NEIGHBOURS:]
        a, b = (np.concatenate(x) for x in zip(*pairs))
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def voted(pairs: DataFrame) -> DataFrame:
    """Distinct pairs: a, b, votes (how often they came)."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("votes"))


def forest_candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that are close in some tree: a, b, votes (how often)."""
    rows = nodes.select("node", F.posexplode(paths("signature")).alias("tree", "path")).select("tree", "path", "node")
    ordered = rows.repartitionByRange("tree", "path", "node").sortWithinPartitions("tree", "path", "node")
    return voted(ordered.mapInArrow(prefix_neighbours, "a long, b long"))


def confirmed_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Links between nodes that are alike, enough of them to connect all that are: a, b.

    ``pairs`` join parts that the ``known`` links leave apart. Each round compares the best
    supported candidates between parts not yet connected: one for each node at first, then
    a few, then many for each two parts, until none is left.
    """
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "example"), "node")
    texts = docs.select(document_key(docs).alias("example"), whole_text(docs["text"]).alias("text"))
    links, left = None, pairs
    several = F.pmod(F.xxhash64("a"), F.lit(SECOND_ROUND))
    many = F.pmod(F.xxhash64("a", "b"), F.lit(2**20))
    rounds = chain([["b"], ["b", several]], repeat(["part_a", "part_b", many]))
    if not left.isEmpty():
        texts = store(texts.join(involved, "example").select("node", "text"), "texts")
    while not left.isEmpty():
        best = left.groupBy(*next(rounds)).agg(F.max(F.struct("votes", "a", "b")).alias("best")).select("best.a", "best.b")
        chosen = store(best, "chosen")
        compared = chosen
        for side in ("a", "b"):
            compared = compared.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
        found = store(compared.where(alike("text_a", "text_b")).select("a", "b").distinct(), "alike")
        links = found if links is None else links.unionByName(found)
        part = components(links if known is None else links.unionByName(known))
        left = left.select("a", "b", "votes").join(chosen, ["a", "b"], "left_anti")
        for side in ("a", "b"):
            left = left.join(part.select(F.col("node").alias(side), F.col("root").alias(f"part_{side}")), side, "left")
            left = left.withColumn(f"part_{side}", F.coalesce(f"part_{side}", side))
        left = store(left.where("part_a != part_b").withColumns({"part_a": F.least("part_a", "part_b"), "part_b": F.greatest("part_a", "part_b")}), "left")
    return links if links is not None else pairs.select("a", "b")


def open_regions(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows (region, node, sketch) of regions that links do not connect, with each node's part."""
    part = components(links).withColumnRenamed("root", "part")
    rows = rows.select("region", "node", "sketch").join(part, "node", "left").withColumn("part", F.coalesce("part", "node"))
    several = rows.groupBy("region").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    return store(rows.join(several.select("region"), "region"), "regions")


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, as bytes."""
    for batch in frugal(batches, forget_words):
        found = pa.array([shingles(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], batch["part"], found], ["node", "part", "shingles"])


def shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code, n = np.unique(np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["shingle", "n"])


def overlap_needed(sizes: np.ndarray) -> np.ndarray:
    """Shingles that two sets must share to be alike, by the sum of their sizes."""
    return -(-ALIKE_PERCENT * sizes // (100 + ALIKE_PERCENT))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Those shingles of each set of which one that is alike must have one: shingle, node,
    part, size, place (how many of the set are rarer).

    Any one order of all shingles will do; rare ones first make few sets meet.
    """
    counts = store(sets.mapInArrow(shingle_counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most SHINGLE_SHARE rows.
    common = counts.where((F.col("n") > 1) & (F.col("n") * SHINGLE_SHARE >= total)).toPandas().sort_values("shingle")
    shared = sets.sparkSession.sparkContext.broadcast((common["shingle"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = shared.value
        for batch in batches:
            rows = []
            for node, part, data in zip(*(batch[c].to_pylist() for c in ("node", "part", "shingles"))):
                codes = np.frombuffer(data, np.int64)
                often = np.zeros(len(codes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    often = np.where(known[at] == codes, n[at], 0)
                # A partner has at least ALIKE_PERCENT of the set.
                first = np.lexsort((codes, often))[: len(codes) + 1 + (-ALIKE_PERCENT * len(codes) // 100)]
                rows.append((codes[first], *(np.full(len(first), x) for x in (node, part, len(codes))), np.arange(len(first))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["shingle", "node", "part", "size", "place"])

    return sets.mapInArrow(rarest, "shingle long, node long, part long, size long, place long")


def apart_but_close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs in different parts that may be alike by the places of a shingle that they share,
    among rows (group, side, node, part, size, place) sorted by group. Rows of one side do not
    meet, but for side -1."""
    rows = None
    for batch in chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            new = [batch[c].to_numpy() for c in ("group", "side", "node", "part", "size", "place")]
            rows = new if rows is None else [np.concatenate(x) for x in zip(rows, new)]
        if rows is None:
            return
        # The last group may go on in the next batch.
        end = len(rows[0]) if batch is None else int(np.searchsorted(rows[0], rows[0][-1]))
        group, side, node, part, size, place = (x[:end] for x in rows)
        rows = [x[end:] for x in rows]
        first, step, left = np.arange(end), 1, size - place
        while True:
            first = first[first < end - step]
            first = first[group[first] == group[first + step]]
            if not len(first):
                break
            x = first[(part[first] != part[first + step]) & ((side[first] < 0) | (side[first] != side[first + step]))]
            # The sets share nothing rarer than this shingle, or meet there as well.
            x = x[np.minimum(left[x], left[x + step]) >= overlap_needed(size[x] + size[x + step])]
            if len(x):
                a, b = node[x], node[x + step]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            step += 1


def pairs_left(docs: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """All pairs of nodes of open regions that are in different parts and may be alike: a, b,
    votes (how many rare shingles they share).

    Nodes with one shingle that fill several blocks are dealt out as pairs of blocks, so no
    task holds all of them.
    """
    texts = docs.select(document_key(docs).alias("example"), whole_text(docs["text"]).alias("text"))
    apart = rows.select("node", "part").distinct().join(nodes.select("node", "example"), "node")
    # Of rows repeated with id and text, one is read.
    apart = texts.join(apart, "example").groupBy("node", "part").agg(F.first("text").alias("text"))
    sets = store(apart.mapInArrow(shingle_sets, "node long, part long, shingles binary"), "shingles")
    rare = store(rare_shingles(sets), "rare")
    meeting = rare.groupBy("shingle").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("part").alias("least"), F.max("part").alias("most"))
    dealt = rare.join(meeting.where("least != most").select("shingle", "blocks"), "shingle")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    side = F.when(F.col("block") == F.col("other"), F.lit(-1)).otherwise(F.col("block")).cast("long").alias("side")
    dealt = dealt.select(group, side, "node", "part", "size", "place").repartition("group").sortWithinPartitions("group")
    return voted(dealt.mapInArrow(apart_but_close, "a long, b long"))


def all_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that connect all nodes which share a region and are alike: a, b."""
    links = confirmed_links(docs, nodes, store(forest_candidates(nodes), "pairs"))
    places = nodes.select("node", F.posexplode(paths("signature")).alias("tree", "path"))
    region = F.xxhash64("tree", F.substring("path", 1, 2 * LEAST_PREFIX)).alias("region")
    rows = open_regions(places.select(region, "node", F.substring("path", 2 * DEPTH + 1, 2 * SKETCH).alias("sketch")), links)
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    hubs = rows.join(linked, "node", "left").groupBy("region").agg(F.max(F.struct(F.coalesce("n_links", F.lit(0)), "node", "part", "sketch")).alias("hub"))
    hubs = store(hubs.select("region", F.col("hub.node").alias("a"), F.col("hub.part").alias("part_a"), F.col("hub.sketch").alias("sketch_a")), "hubs")
    met = rows.join(hubs, "region").where("part != part_a").where(promising("sketch", "sketch_a"))
    met = met.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
    links = links.unionByName(confirmed_links(docs, nodes, store(voted(met), "pairs"), links))
    rows = open_regions(rows, links)
    return links.unionByName(confirmed_links(docs, nodes, store(pairs_left(docs, nodes, rows), "pairs"), links))


def rank(key: str) -> Column:
    """Order of the rows of a group: by id, missing ones last, then by text."""
    return F.struct(F.col(f"{key}.doc_id").isNull().alias("no_id"), F.col(f"{key}.doc_id"), F.col(f"{key}.text_key"))


def near_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by near copies, one row per row of ``docs``.

    Columns: doc_id, text_key, n_shingles, component_id (the smallest id that links lead
    to), kept (whether the row has the group's smallest id and, among those, the smallest
    text_key). Texts without words, missing ones among them, are linked with nothing: their
    component is their own id, and all are kept.
    """
    found = docs.select(document_key(docs).alias("key"), set_of(whole_text(docs["text"])).alias("set"))
    found = store(found.select("key", "set.*"), "sets")
    identity = ["n", "low", "high"]
    nodes = found.where("n > 0").groupBy(*identity).agg(F.min("key").alias("example"), F.min(rank("key")).alias("first"), F.min("signature").alias("signature"))
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = all_links(docs, nodes)
    rooted = nodes.select(*identity, "node", "first").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("chosen"))
    groups = rooted.join(smallest, "root").select(*identity, "chosen")
    return found.join(groups, identity, "left").select(
        "key.doc_id",
        "key.text_key",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("chosen.doc_id")).otherwise(F.col("key.doc_id")).alias("component_id"),
        ((F.col("n") == 0) | rank("key").eqNullSafe(F.col("chosen"))).alias("kept"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document its group of near copies, and whether its id is the one that stays."""
    groups = near_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id and text key,
    with all of its columns. Texts without words all stay, once for each id."""
    groups = near_groups(docs).where("kept")
    chosen = groups.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    return keep_rows(docs, store(chosen, "kept"))
