"""Byte-level BPE: texts to token ids and back, with character offsets.

A vocabulary is a file of ranks (base64 token, rank). The driver reads it, works out which
pair of tokens each rank merges, and broadcasts both (a few MB whatever the corpus size).
Tasks encode Arrow batches: the ``tokenizers`` model sees the bytes of each piece as the
printable characters of the byte table, and what it returns for a chunk of text is
remembered, since a corpus repeats its words.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout that
training loaders map into memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import read_table, whole_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Remembered chunks of text per worker, and the longest chunk worth remembering.
MEMO_CHUNKS, MEMO_LENGTH = 400_000, 48


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible and
    not a space, else the next free character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[rank] for rank in range(len(tokens))]


def merged_pairs(tokens: list[bytes]) -> list[tuple[int, int]]:
    """The two tokens that each longer token is merged from, in order of rank.

    Merging a token's own bytes with the lower ranks only leaves exactly these two.
    """
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pairs = []
    for limit, token in enumerate(tokens):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [ranks.get(a + b, limit) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best >= limit:
                break
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            pairs.append((ranks[parts[0]], ranks[parts[1]]))
    return pairs


class Encoder:
    """Encodes whole texts; one per Python worker, so that its memory outlives a task."""

    def __init__(self, tokens: list[bytes], pairs: list[tuple[int, int]]) -> None:
        from tokenizers.models import BPE

        self.table = dict(enumerate(byte_characters()))
        names = [token.decode("latin-1").translate(self.table) for token in tokens]
        self.model = BPE(
            vocab={name: i for i, name in enumerate(names)},
            merges=[(names[a], names[b]) for a, b in pairs],
            ignore_merges=True,
        )
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        # White space on both sides of a space: there a space does not start a piece.
        self.run_of_spaces = re.compile(r"\s (?:\s|\Z)").search
        self.known: dict[str, bytes] = {}

    def chunk(self, text: str) -> bytes:
        ids = [
            token.id
            for piece in self.pieces(text)
            for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.table))
        ]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.run_of_spaces(text):
            return self.chunk(text)
        # Elsewhere every space starts a piece, so the text may be cut before it.
        first, *rest = text.split(" ")
        known, out = self.known, [self.chunk(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self.chunk(" " + word)
                if len(word) <= MEMO_LENGTH:
                    if len(known) >= MEMO_CHUNKS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


_ENCODERS: dict[str, Encoder] = {}


class Vocabulary:
    """A vocabulary as column functions: ``encode``, ``decode``, ``decode_text``, ``offsets``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """``path``: the rank file, or by default the 50k one in the folder TOKENIZER_DIR."""
        tokens = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        self.shared = spark.sparkContext.broadcast((tokens, merged_pairs(tokens)))
        self.key = hashlib.sha256(b"\0".join(tokens)).hexdigest()

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text, without special tokens; none for a missing text."""
        shared, key = self.shared, self.key

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if key not in _ENCODERS:
                _ENCODERS[key] = Encoder(*shared.value)
            encode = _ENCODERS[key].encode
            for texts in batches:
                yield pa.array((encode(t.as_py() or "") for t in texts), pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for; any run of ids has some, also one
        that starts or ends within a character."""
        return self._decoded(ids, False)

    def decode_text(self, ids: Column) -> Column:
        """As ``decode``, as text: U+FFFD stands for a character cut by the ends of the run."""
        return self._decoded(ids, True)

    def _decoded(self, ids: Column, as_text: bool) -> Column:
        shared = self.shared

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            piece = shared.value[0].__getitem__
            for packed in batches:
                found = (b"".join(map(piece, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed)
                if as_text:
                    yield pa.array((b.decode("utf-8", "replace") for b in found), pa.string())
                else:
                    yield pa.array(found, pa.binary())

        return F.arrow_udf(run, "string" if as_text else "binary")(ids)

    def offsets(self, text: Column, ids: Column) -> Column:
        """Per token the first character and the one after the last, as two arrays. Tokens
        that share a character of several bytes each cover the whole of it."""
        shared = self.shared

        def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            lengths = np.array([len(token) for token in shared.value[0]])
            for texts, packed in batches:
                rows = []
                for t, p in zip(texts, packed):
                    data = np.frombuffer((t.as_py() or "").encode(), np.uint8)
                    character = np.cumsum((data & 0xC0) != 0x80) - 1
                    size = lengths[np.frombuffer(p.as_py() or b"", "<u4")]
                    end = np.cumsum(size)
                    rows.append({"first": character[end - size], "after": character[end - 1] + 1})
                yield pa.array(rows, pa.struct([("first", pa.list_(pa.int32())), ("after", pa.list_(pa.int32()))]))

        return F.arrow_udf(run, "first array<int>, after array<int>")(text, ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every document's id with its packed token ids and the bytes they decode to.

    Columns: doc_id, token_ids, decoded. A missing or empty text has no tokens; repeated
    rows are encoded once each; other columns of ``docs`` are not read.
    """
    encoded = docs.select("doc_id", vocabulary.encode(whole_text(docs["text"])).alias("token_ids"))
    return encoded.select("doc_id", "token_ids", vocabulary.decode(F.col("token_ids")).alias("decoded"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and checksums of the ids and of the decoded bytes, per document."""
    tokens = encode_documents(read_table(spark, root, "documents"), Vocabulary(spark))
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
