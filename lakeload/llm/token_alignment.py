"""How the tokens of two tokenizers overlap, and how often each pair does in the corpus.

Both tokenizers see each text after a space, as bytes. Where a token of either ends at the
same byte, the text falls into groups. Two tokens are linked where their bytes overlap.

No token of either crosses from a word to the white space after it, so words are aligned
once for all texts that a task holds at a time. The first pass gathers how often each pair
of ids is linked. The distinct pairs get a minimal perfect hash, and the tasks' counts are
summed up in a tree, as dense vectors that the hash indexes. The second pass aligns the
texts again and looks the pairs up.

What is sent to all tasks is bounded: beyond SLICE_PAIRS distinct pairs, the pairs are dealt
out by their second id and the second pass is made once for each part.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lakeload.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from lakeload.llm.corpus import read_table, store, whole_text
from lakeload.llm.pair_table import PerfectHash
from lakeload.llm.piece_model import SPACE, PieceModel, SharedPieceModel

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# Bytes of text whose words a task aligns at a time, and words that it encodes in one call.
TEXT_SHARE, CALL_WORDS = 6_000_000, 200
# Distinct pairs that all tasks hold at a time (some tens of MB).
SLICE_PAIRS = 2_000_000
# Partial sums of the pair counts, and how many of them are added at a time.
LEAVES, FAN = 64, 8

# A word with the white space before it, which begins with a space or a line feed.
split_words = re.compile(rf".[^ \n]*(?:(?<=[\s{SPACE}])[ \n][^ \n]*)*", re.DOTALL).findall
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligned:
    """Words with the ids of both tokenizers, linked: each link's word and pair of ids."""

    def __init__(self, words: Sequence[str], pair: LoadedPair) -> None:
        self.shown = pair.shown
        self.a, self.b = a, b = pair.encode(words)
        self.end_a, self.end_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
        self.end = np.cumsum([len(word) if word.isascii() else len(word.encode()) for word in words])
        # Both are in order, so this merges them; an end of both tokenizers comes twice.
        ends = np.sort(np.concatenate([self.end_a, self.end_b]), kind="stable")
        again = np.diff(ends, prepend=0) == 0
        self.links, self.groups = ends[~again], ends[again]
        self.word = np.searchsorted(self.end, self.links)
        self.pair = a[np.searchsorted(self.end_a, self.links)] * len(pair.size_b) + b[np.searchsorted(self.end_b, self.links)]

    def numbers(self) -> list[np.ndarray]:
        """Per word: tokens of each tokenizer, groups, links."""
        return [np.diff(np.searchsorted(ends, self.end, "right"), prepend=0) for ends in (self.end_a, self.end_b, self.groups, self.links)]

    def texts(self) -> list[str]:
        """Per word: the ids of its groups as text."""
        # Tokens by group, those of the first tokenizer before the other's.
        side = np.concatenate([2 * np.searchsorted(self.groups, self.end_a), 2 * np.searchsorted(self.groups, self.end_b) + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([self.a, self.b])[order]
        after = np.where(np.diff(side, append=side[-1] + 1) == 0, 0, 1 + side % 2)
        shown = self.shown[after, ids].tolist()
        last = sum(np.searchsorted(ends, self.end, "right") for ends in (self.end_a, self.end_b)).tolist()
        return ["".join(shown[i:j]) for i, j in zip([0, *last], last)]


class LoadedPair:
    """Both tokenizers in one process, with the number of bytes of each of their tokens."""

    def __init__(self, byte_level: str, second: PieceModel) -> None:
        self.second = second
        names, merges = (json.loads(byte_level)["model"][key] for key in ("vocab", "merges"))
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        if any(names[a + b] != names[merges[0][0] + merges[0][1]] + i for i, (a, b) in enumerate(merges)):
            raise ValueError("the ids do not follow the order of the merges")
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {bytes(byte_of[c] for c in name): i for name, i in names.items()}
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(token) for token in ranks]
        library = second.library
        tokens = (library.id_to_piece(i).replace(SPACE, " ") for i in range(library.vocab_size()))
        self.size_b = np.array([1 if library.is_byte(i) else len(token.encode()) for i, token in enumerate(tokens)])
        # Each id as text with what may follow it.
        ids = range(max(len(self.size_a), len(self.size_b)))
        self.shown = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for all words in turn."""
        # White space at the end of a text depends on what follows.
        ends = {i for i, word in enumerate(words, 1) if word[-1].isspace()}
        cuts = sorted({*range(0, len(words), CALL_WORDS), len(words), *ends})
        texts = ["".join(words[i:j]) for i, j in zip(cuts, cuts[1:])]
        return tuple(
            np.fromiter(chain.from_iterable(ids), np.int64) for ids in (map(self.first.encode_ordinary, texts), self.second.encode(texts))
        )


_LOADED: dict[str, LoadedPair] = {}


class TokenizerPair:
    """Sends a byte-level BPE (a JSON file of the tokenizers library) and a sentencepiece model
    to the executors; each Python worker loads them once."""

    def __init__(self, spark: SparkSession, byte_level: str | None = None, pieces: str | None = None) -> None:
        """Paths of the two vocabulary files, by default those in the folder TOKENIZER_DIR."""
        with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
            data = file.read()
        self.pieces = SharedPieceModel(spark, pieces)
        self.key = hashlib.sha256(data.encode()).hexdigest() + self.pieces.key
        self.data = spark.sparkContext.broadcast(data)

    def load(self) -> LoadedPair:
        if self.key not in _LOADED:
            _LOADED[self.key] = LoadedPair(self.data.value, self.pieces.load())
        return _LOADED[self.key]


def words_of(text: str | None) -> list[str]:
    """The text after a space, cut before the white space that follows a word. None for texts
    with the character that stands for spaces: the tokens do not give such a text back."""
    return split_words(" " + text) if text and SPACE not in text else []


def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows in runs with a bounded length of text, and their texts."""
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(lengths // TEXT_SHARE)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            part = batch.slice(start, end - start)
            yield part, part["text"].to_pylist()


def linked_pairs(docs: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """How often ids are linked: pair, n. A pair comes once for each share of the texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = tokenizer_pair.load()
        for _, texts in shares(batches):
            words = Counter(word for text in texts for word in words_of(text))
            if words:
                aligned = Aligned(list(words), loaded)
                pair, at = np.unique(aligned.pair, return_inverse=True)
                n = np.bincount(at, np.array(list(words.values()))[aligned.word]).astype(np.int64)
                yield pa.record_batch({"pair": pair, "n": n})

    return docs.select("text").mapInArrow(gather, "pair long, n long")


class PairCounts:
    """The counts of one part of the pairs, and which are the highest of their second id."""

    def __init__(self, places: PerfectHash, counts: np.ndarray, ids: int) -> None:
        self.places, self.counts = places, counts
        highest = np.zeros(ids, np.int64)
        np.maximum.at(highest, places.keys % ids, counts)
        self.best = counts == highest[places.keys % ids]


def summed(pairs: DataFrame, places: PerfectHash) -> np.ndarray:
    """The pairs' counts by place in the hash, added up in a tree of partial sums."""
    shared = pairs.sparkSession.sparkContext.broadcast(places)

    def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            known, at = shared.value.find(batch["pair"].to_numpy())
            np.add.at(counts, at, batch["n"].to_numpy()[known])
        yield pa.record_batch({"node": pa.array([TaskContext.get().partitionId()], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors["counts"])
        return pa.table({"node": pa.array([vectors["node"][0].as_py() // FAN], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    nodes, vectors = LEAVES, pairs.coalesce(LEAVES).mapInArrow(leaf, "node int, counts binary")
    while nodes > 1:
        vectors = vectors.groupBy(F.floor(F.col("node") / FAN).alias("parent")).applyInArrow(add, "node int, counts binary")
        nodes = -(-nodes // FAN)
    return np.frombuffer(vectors.first()["counts"], np.int64)


def token_alignments(docs: DataFrame, tokenizer_pair: TokenizerPair, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """The tokens of two tokenizers aligned in every whole text, one row per row of ``docs``.

    Columns: doc_id; n_a and n_b (tokens of each); n_groups; n_links; n_best (links whose pair
    has the highest count of its second id, ties included); count_sum (the counts of all
    links' pairs); groups (ids as ``a1,a2|b1;a3|b2,b3``). Texts that are missing, empty or
    not given back by their tokens have no tokens: zeros and an empty text. Ids may be
    missing or repeated, repeated rows count each; other columns are not read.
    """
    spark = docs.sparkSession
    pairs = store(linked_pairs(docs.select(whole_text(docs["text"]).alias("text")), tokenizer_pair), "pairs")
    ids = len(tokenizer_pair.load().size_b)
    parts = max(1, -(-pairs.select("pair").distinct().count() // slice_pairs))
    found = docs.select("doc_id", whole_text(docs["text"]).alias("text"), *(F.lit(0).cast("long").alias(n) for n in NUMBERS))
    for part in range(parts):
        here = pairs.where(F.pmod(F.xxhash64(F.col("pair") % ids), F.lit(parts)) == part)
        places = PerfectHash(here.select("pair").distinct().toArrow()["pair"].to_numpy())
        if not len(places.keys):
            continue
        shared = spark.sparkContext.broadcast(PairCounts(places, summed(here, places), ids))
        if part:
            found = store(found, "aligned")
        found = counted(found, tokenizer_pair, shared)
    if "groups" not in found.columns:
        found = found.withColumn("groups", F.lit(""))
    return found.select("doc_id", *NUMBERS, "groups")


def counted(docs: DataFrame, tokenizer_pair: TokenizerPair, shared) -> DataFrame:
    """``docs`` aligned, with the counts in ``shared`` added to n_best and count_sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded, counts = tokenizer_pair.load(), shared.value
        for rows, texts in shares(batches):
            split = [words_of(text) for text in texts]
            ends = np.cumsum([0, *map(len, split)])
            places = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
            numbers, groups = np.zeros((len(NUMBERS), len(texts)), np.int64), [""] * len(texts)
            if places:
                aligned = Aligned(list(places), loaded)
                known, at = counts.places.find(aligned.pair)
                word, found = aligned.word[known], aligned.texts()
                sums = [np.bincount(word, values[at], len(places)).astype(np.int64) for values in (counts.best, counts.counts)]
                at = np.fromiter(map(places.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
                for i, each in enumerate([*aligned.numbers(), *sums]):
                    numbers[i] = np.diff(np.append(0, np.cumsum(each[at]))[ends])
                text_of = dict(zip(places, found)).__getitem__
                groups = ["".join(map(text_of, words))[:-1] for words in split]
            for i in (4, 5):
                numbers[i] += rows[NUMBERS[i]].to_numpy()
            columns = [rows["doc_id"], rows["text"], *numbers, pa.array(groups, pa.string())]
            yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "text", *NUMBERS, "groups"])

    schema = StructType([docs.schema["doc_id"]]).add("text", StringType())
    for name in NUMBERS:
        schema = schema.add(name, LongType())
    return docs.select("doc_id", "text", *NUMBERS).mapInArrow(run, schema.add("groups", StringType()))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Per document how the tokens of the two vocabularies in TOKENIZER_DIR align."""
    aligned = token_alignments(read_table(spark, root, "documents"), TokenizerPair(spark))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *NUMBERS, digest.alias("groups_sha256"))
