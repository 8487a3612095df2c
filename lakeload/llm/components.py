"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.corpus import store

# Links that one task joins up in its memory (some tens of MB).
TASK_LINKS = 2_000_000


def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, each node linked to the smallest node they lead it to."""
    parts = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    nodes, at = np.unique(np.concatenate([np.concatenate(x) for x in zip(*parts)]), return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Smallest node reachable from each linked node: node, root.

    ``links``: a, b (long). Tasks first join up the links that they hold. If there were
    several, every node passes its smallest neighbour on to the larger ones, then to the
    smaller ones, and so on until nothing changes. Only minima are gathered per node, never
    its neighbours.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        tasks = -(-now[0] // task_links)
        if tasks <= 1 or now == before:
            break
        before = now
        local = edges.coalesce(tasks).mapInArrow(joined_up, "a long, b long")
        both = local.unionByName(local.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = store(small.unionByName(lowest.select("a", F.col("root").alias("b"))).distinct(), "links")
    if tasks <= 1:
        edges = store(edges.coalesce(1).mapInArrow(joined_up, "a long, b long"), "roots")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
