"""Language-model scores by context-tree weighting, beside a plain word-count score.

Each byte is eight binary decisions. For every decision and every context of zero to five
bytes before it there is a Krichevsky-Trofimov estimate; context-tree weighting mixes the
estimates of all depths by how well each predicted the training texts. Every context of the
training texts counts, however rare, so the model grows with the text.

The model stays spread over the cluster. Contexts that end in the same two bytes are one
branch of the tree, and tasks weigh whole branches. Only what the branches add up to for the
last byte, at most 256 by 255 decisions, is joined in one place. Texts are scored in blocks
of some 16 MB: each block asks for the distinct byte runs it has, not for every position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import held_out, read_table, store, whole_text

FOLDS, HELD_OUT_FOLD = 7, 2
# Bytes of the longest context, and of the contexts at the root of a branch.
DEPTH, BRANCH = 5, 2
BLOCK_BYTES = 2**24
# Byte runs that a task weighs, about; a branch is never divided.
TASK_RUNS = 2**18
# Words with at least this part of all tokens are looked up in each task, others by a join.
WORD_SHARE = 2**20
# Longer words are hashed one by one.
SHORT_WORD = 64
# Short texts are taken together up to this size: array steps then cost little for each.
PART_BYTES = 2**15
# Stands for the end of a text among the words; no word contains a space.
END = b" "

_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_END_CODE = xxhash.xxh3_64_intdigest(END) - 2**63
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Other numbers for other numbers, with all bits of each spread over the result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def eight_bytes(data: bytes, n: int) -> np.ndarray:
    """The eight bytes from each of the first n places on as one number, the first byte lowest."""
    return np.ndarray(n, "<u8", data, strides=(1,))


def word_codes(*texts: bytes) -> np.ndarray:
    """64-bit hashes of the words of each text in lower case, then that of its end."""
    data = b" ".join(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    start, end = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    length, pieces = end - start, eight_bytes(data + bytes(8), len(data) + 1)
    code = mixed_bits(length.astype(np.uint64) * _ODD)
    for done in range(0, SHORT_WORD, 8):
        more = np.flatnonzero(length > done)
        if not len(more):
            break
        piece = pieces[start[more] + done] & _FIRST_BYTES[np.minimum(length[more] - done, 8)]
        code[more] = mixed_bits((code[more] ^ piece) * _ODD)
    for i in np.flatnonzero(length > SHORT_WORD):
        code[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(code.view(np.int64), ends, _END_CODE)


class Places:
    """Finds codes among distinct known ones by a hash table.

    A slot of the table has the last code that falls there; the others have a table of their own.
    """

    def __init__(self, codes: np.ndarray, level: int = 0) -> None:
        self.codes, place = codes, np.arange(len(codes))
        self.odd, self.shift = np.uint64(int(_ODD) * (4 * level + 1) % 2**64), np.uint64(62 - len(codes).bit_length())
        self.table = np.zeros(2 ** (64 - int(self.shift)), np.int32)
        slot = self._slots(codes)
        self.table[slot] = place
        self.others = place[self.table[slot] != place]
        self.rest = Places(codes[self.others], level + 1) if len(self.others) else None

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        code = codes.view(np.uint64)
        return (((code ^ (code >> np.uint64(29))) * self.odd) >> self.shift).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each code, and whether it is known; if not, the place means nothing."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = self.table.take(self._slots(codes)).astype(np.int64)
        known = self.codes.take(at) == codes
        if self.rest:
            left = np.flatnonzero(~known)
            place, known[left] = self.rest.find(codes[left])
            at[left] = self.others[place]
        return at, known


def plain_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def byte_runs(*texts: bytes) -> np.ndarray:
    """Every byte of each text, and a zero for its end, with its context as one number: the byte
    lowest, the one before it highest, then those further back. Before the start there are zeros."""
    before = bytes(DEPTH)
    data = before + (b"\0" + before).join(texts) + b"\0"
    window = eight_bytes(data + bytes(7 - DEPTH), len(data) - DEPTH)
    context, byte = (window << np.uint64(8)) & _FIRST_BYTES[DEPTH + 1], (window >> np.uint64(8 * DEPTH)) & np.uint64(255)
    code = (context | byte).view(np.int64)
    if len(texts) == 1:
        return code
    # The zeros between two texts are no bytes of either.
    own = np.ones(len(code), bool)
    ends = np.cumsum([len(t) + 1 + DEPTH for t in texts[:-1]])
    own[(ends[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return code[own]


def in_parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in their order, some PART_BYTES at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def tally(codes: Callable[..., np.ndarray], texts: list[bytes], learned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of the texts and how often they occur, zero if nothing is learned from them."""
    code, n = np.unique(np.concatenate([codes(*part) for part in in_parts(texts)]), return_counts=True)
    return code, n if learned else np.zeros_like(n)


def summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sum of their counts."""
    code, n = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
    return code[first], np.add.reduceat(n[order], first)


def counted(texts: pa.Table) -> pa.Table:
    """What a block of texts has: distinct words of those to learn from and distinct byte runs
    of all, with how often they occur in those to learn from."""
    block, size = texts["block"][0].as_py(), 0
    found: dict[bool, list] = {True: [], False: []}
    waiting: dict[bool, list] = {}
    for i, (text, learn) in enumerate(zip(texts["text"], texts["learn"].to_pylist()), 1):
        data = plain_bytes(text.as_py())
        size += len(data) + 1
        waiting.setdefault(learn, []).append(data)
        if size >= 2**21 or i == len(texts):
            for learned, some in waiting.items():
                found[False].append(tally(byte_runs, some, learned))
                if learned:
                    found[True].append(tally(word_codes, some, learned))
            waiting, size = {}, 0
    parts = []
    for is_word, pieces in found.items():
        if pieces:
            code, n = summed(*zip(*pieces))
            parts.append(pa.table({"block": np.full(len(code), block), "is_word": np.full(len(code), is_word), "code": code, "n": n}))
    return pa.concat_tables(parts)


def log_gamma(x: np.ndarray) -> np.ndarray:
    far = x + 6
    series = (far - 0.5) * np.log(far) - far + 0.9189385332046727 + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    return series - np.log(x * (x + 1) * (x + 2)) - np.log((x + 3) * (x + 4) * (x + 5))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to so many zeros and ones."""
    found = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    return np.where(zeros + ones > 0, found, 0.0)


def weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of a context, from its own estimate and the product of the
    contexts one byte longer, and the share of its own estimate in it."""
    return np.logaddexp(own, longer) - np.log(2), 1 / (1 + np.exp(np.clip(longer - own, -500, 500)))


def mixed(state: tuple, zeros: np.ndarray, ones: np.ndarray, share: np.ndarray) -> tuple:
    """One context further: the probability of a one so far, the weight left for longer
    contexts, and the last estimate, which gets that weight where no longer context is known."""
    sofar, left, last = state
    seen, one = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1.0)
    return np.where(seen, sofar + left * share * one, sofar), np.where(seen, left * (1 - share), left), np.where(seen, one, last)


class Decisions:
    """The decisions of one level (0: the highest bit) in all contexts of some branches.

    ``key`` has the decision and its context for each byte run, in order. ``depths`` has for
    every depth, longest contexts first: where each context begins in ``key``, its zeros and
    ones, the share of its own estimate, and its weighted log probability.
    """

    def __init__(self, code: np.ndarray, n: np.ndarray, level: int) -> None:
        """``code``: distinct byte runs in order; ``n``: their counts."""
        decision = (1 << level) | ((code & 255) >> (8 - level))
        self.order = np.argsort(decision.astype(np.uint8), kind="stable")
        self.key = ((decision << (8 * DEPTH)) | (code >> 8))[self.order]
        self.one = ((code >> (7 - level)) & 1)[self.order] == 1
        n = n[self.order].astype(np.float64)
        self.depths: list[tuple] = []
        for depth in range(DEPTH, BRANCH - 1, -1):
            context = self.key >> (8 * (DEPTH - depth))
            first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            ones = np.add.reduceat(n * self.one, first)
            zeros = np.add.reduceat(n, first) - ones
            weighted, share = log_kt(zeros, ones), np.ones(len(first))
            if self.depths:
                longer = np.add.reduceat(self.depths[-1][4], np.searchsorted(self.depths[-1][0], first))
                weighted, share = weigh(weighted, longer)
            self.depths.append((first, zeros, ones, share, weighted))

    def last_byte(self) -> np.ndarray:
        """Decision and last byte of the context of each branch, as one number."""
        return self.key[self.depths[-1][0]] >> (8 * (DEPTH - 1))

    def probability(self, trunk: tuple) -> np.ndarray:
        """Of each byte run's own bit, in the order of ``key``."""
        state, before = tuple(x[self.last_byte()] for x in trunk), None
        for first, zeros, ones, share, _ in reversed(self.depths):
            if before is not None:
                shorter = np.searchsorted(before, first, "right") - 1
                state = tuple(x[shorter] for x in state)
            state, before = mixed(state, zeros, ones, share), first
        sofar, left, last = state
        one = (sofar + left * last)[np.searchsorted(before, np.arange(len(self.key)), "right") - 1]
        return np.where(self.one, one, 1 - one)


def in_order(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    code, n = runs["code"].to_numpy(), runs["n"].to_numpy()
    order = np.argsort(code)
    return code[order], n[order]


def branch_sums(runs: pa.Table) -> pa.Table:
    """What whole branches add up to for each decision and last byte: place, zeros, ones, weighted."""
    code, n = in_order(runs)
    parts = []
    for level in range(8):
        made = Decisions(code, n, level)
        _, zeros, ones, _, weighted = made.depths[-1]
        place, at = np.unique(made.last_byte(), return_inverse=True)
        parts.append(pa.table({"place": place, **{k: np.bincount(at, v) for k, v in (("zeros", zeros), ("ones", ones), ("weighted", weighted))}}))
    return pa.concat_tables(parts)


def trunk_state(place: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> tuple:
    """Mix of the contexts of no and of one byte, for every decision and last byte."""
    filled = np.zeros((3, 256 * 256))
    filled[:, place] = zeros, ones, weighted
    zeros, ones, longer = filled.reshape(3, 256, 256)
    weighted, share = weigh(log_kt(zeros, ones), longer)
    all_zeros, all_ones = zeros.sum(axis=1, keepdims=True), ones.sum(axis=1, keepdims=True)
    _, first_share = weigh(log_kt(all_zeros, all_ones), weighted.sum(axis=1, keepdims=True))
    state = mixed((np.zeros((256, 1)), np.ones((256, 1)), np.full((256, 1), 0.5)), all_zeros, all_ones, first_share)
    return tuple(x.ravel() for x in mixed(state, zeros, ones, share))


def run_costs(runs: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each byte run after the others: code, cost.

    ``runs``: distinct codes with their number in the training texts, which may be zero.
    """
    tasks = 1 + runs.count() // TASK_RUNS
    runs = runs.withColumn("task", F.pmod(F.xxhash64(F.shiftright("code", 8 * (DEPTH + 1 - BRANCH))), F.lit(tasks)))
    sums = runs.groupBy("task").applyInArrow(branch_sums, "place long, zeros double, ones double, weighted double")
    sums = sums.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toPandas()
    shared = runs.sparkSession.sparkContext.broadcast(trunk_state(*(sums[c].to_numpy() for c in sums)))

    def costs(rows: pa.Table) -> pa.Table:
        code, n = in_order(rows)
        total = np.zeros(len(code))
        for level in range(8):
            made = Decisions(code, n, level)
            total[made.order] += np.log10(made.probability(shared.value))
        return pa.table({"code": code, "cost": total})

    return runs.groupBy("task").applyInArrow(costs, "code long, cost double")


def scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Every document's log10 probabilities, learned from the texts of the rows that ``learn`` says.

    Columns: doc_id, n_tokens (words and one end), n_known (of them seen in training),
    train_tokens, base_score (word counts with one added), score (context tree), bits_per_byte
    (code length by the tree, the end counted as a byte). Missing texts count as empty, and
    have an end only. Without training texts all is unknown.
    """
    spark = docs.sparkSession
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    texts = docs.select(block, "doc_id", whole_text(F.col("text")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = texts.select("block", "text", "learn").groupBy("block").applyInArrow(counted, "block long, is_word boolean, code long, n long")
    counts = store(counts, "counts")
    words = store(counts.where("is_word").groupBy("code").agg(F.sum("n").alias("n")), "words")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = counts.where("not is_word").select("block", "code", "n")
    costs = run_costs(store(runs.groupBy("code").agg(F.sum("n").alias("n")), "runs"))
    # At most WORD_SHARE words.
    common = words.where(F.col("n") * WORD_SHARE >= tokens).toPandas().sort_values("code")
    shared = spark.sparkContext.broadcast((common["code"].to_numpy(np.int64), np.log10(common["n"].to_numpy(np.float64) + 1)))

    def scored(texts: pa.Table, costs: pa.Table) -> pa.Table:
        codes, logs = shared.value
        order = np.argsort(costs["code"].to_numpy())
        words, runs, cost = Places(codes), Places(costs["code"].to_numpy()[order]), costs["cost"].to_numpy()[order]
        columns: list[list] = [[] for _ in range(6)]
        for part in in_parts([plain_bytes(t.as_py()) for t in texts["text"]]):
            code, n_bytes = word_codes(*part), np.array([len(t) for t in part])
            at, found = words.find(code)
            # A text's last code is that of its end.
            last = np.flatnonzero(code == _END_CODE)
            first = np.r_[0, last[:-1] + 1]
            log = np.zeros(len(code))
            log[found] = logs[at[found]]
            # The block asked for all of its runs, so each is known.
            score = np.add.reduceat(cost.take(runs.find(byte_runs(*part))[0]), np.r_[0, np.cumsum(n_bytes + 1)[:-1]])
            known = np.add.reduceat(found.astype(np.int64), first)
            n_tokens = last - first + 1
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_tokens - known)], pa.int32()), pa.array(code[~found]))
            for column, values in zip(columns, (n_bytes, n_tokens, known, np.add.reduceat(log, first), score, rare)):
                column.append(pa.array(values) if isinstance(values, np.ndarray) else values)
        return pa.table([texts["doc_id"], *map(pa.chunked_array, columns)], ["doc_id", "n_bytes", "n_tokens", "known", "logs", "score", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    asked = runs.select("block", "code").join(costs, "code").groupBy("block")
    result = texts.select("block", "doc_id", "text").groupBy("block").cogroup(asked)
    result = result.applyInArrow(scored, f"doc_id {id_type}, n_bytes long, n_tokens long, known long, logs double, score double, rare array<long>")
    result = store(result.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = result.select("row", F.explode("rare").alias("code")).join(words, "code")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    unseen = float(np.log10(tokens + vocabulary + 1))
    return result.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * unseen).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from all but the held-out fold."""
    out = held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    found = scores(read_table(spark, root, "documents"), ~out)
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
