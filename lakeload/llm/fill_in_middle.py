"""Documents rearranged so that a model learns to fill in their middle.

Two places between lines, drawn from the document's id, cut it into prefix, middle and
suffix, which are written in another order with a marker before each.

The places are found without walking each text anew. A rolling hash over the last bytes
ends a chunk wherever it takes certain values, so passages that documents share fall into
the same chunks. Each Python worker keeps where the lines of a chunk end, by the chunk's
whole content; adding up the chunks of a document leads to the chunk with a given line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import read_table, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes that the rolling hash covers, and its values that end a chunk: one in 512.
WINDOW, CHUNK_BITS = 16, 9
FACTOR = 0x9E3779B1
# Bytes of chunks that a worker remembers, and the longest chunk worth it.
MEMORY_BYTES, MEMORY_CHUNK = 32_000_000, 8_192

_BYTE_CODES = np.random.default_rng(1).integers(0, 2**32, 256, np.uint32)

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Arrangement:
    """``seed`` of the draws; percentage of texts that are rearranged (``rate``), and of
    those, how many have the suffix first (``suffix_first``)."""

    seed: int = 7
    rate: int = 100
    suffix_first: int = 50


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text's bytes end. Whether one ends depends on the WINDOW bytes
    before that place only."""
    code, span, factor = _BYTE_CODES[data], 1, FACTOR
    while span < WINDOW:
        code[span:] = code[span:] + code[:-span] * np.uint32(factor)
        span, factor = 2 * span, factor * factor % 2**32
    ends = np.flatnonzero(code >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


class ChunkMemory:
    """Per chunk: the places after its line ends, its characters, and whether it has a marker."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[np.ndarray, int, bool]] = {}
        self.held = 0

    def find(self, chunk: bytes) -> tuple[np.ndarray, int, bool]:
        found = self.known.get(chunk)
        if found is None:
            ends = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1
            found = ends, characters(chunk), has_marker(chunk)
            if len(chunk) <= MEMORY_CHUNK:
                self.held += len(chunk)
                if self.held > MEMORY_BYTES:
                    self.known.clear()
                    self.held = len(chunk)
                self.known[chunk] = found
        return found


def has_marker(data: bytes) -> bool:
    return any(marker.encode() in data for marker in (PREFIX, SUFFIX, MIDDLE))


class CountedText:
    """A text as the chunks that it consists of."""

    def __init__(self, text: str, memory: ChunkMemory) -> None:
        self.data = text.encode()
        ends = chunk_ends(np.frombuffer(self.data, np.uint8))
        self.starts = [0, *ends[:-1].tolist()]
        self.chunks = [memory.find(self.data[start:end]) for start, end in zip(self.starts, ends.tolist())]
        self.lines = np.cumsum([len(line_ends) for line_ends, _, _ in self.chunks])
        self.characters = np.cumsum([0, *(n for _, n, _ in self.chunks)])
        self.n = int(self.lines[-1]) + (not self.data.endswith(b"\n"))

    def marked(self) -> bool:
        """Whether a marker is in a chunk or across the end of one."""
        return any(chunk[2] for chunk in self.chunks) or any(has_marker(self.data[max(at - 2, 0) : at + 2]) for at in self.starts)

    def after(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first lines, so many as ``line``."""
        if line == 0:
            return 0, 0
        if line > self.lines[-1]:
            return len(self.data), int(self.characters[-1])
        i = int(np.searchsorted(self.lines, line))
        line_ends, start = self.chunks[i][0], self.starts[i]
        end = start + int(line_ends[line - int(self.lines[i]) - 1])
        return end, int(self.characters[i]) + characters(self.data[start:end])


def rearranged(text: Column, doc_id: Column, arrangement: Arrangement = Arrangement()) -> Column:
    """A struct: n (lines), form (plain, psm or spm), prefix_chars, middle_chars, output.

    psm puts prefix, suffix, middle in this order, spm suffix, prefix, middle. A text that is
    missing or empty or has one of the markers stays as it is: plain, without the lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{arrangement.seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        memory = ChunkMemory()
        for texts, *drawn in batches:
            rows = []
            for text, first, second, third, fourth in zip(texts.to_pylist(), *(d.to_pylist() for d in drawn)):
                if not text:
                    rows.append({"n": 0, "form": "plain", "output": ""})
                    continue
                counted = CountedText(text, memory)
                n = counted.n
                if counted.marked() or third % 100 >= arrangement.rate:
                    rows.append({"n": n, "form": "plain", "output": text})
                    continue
                (a, before), (b, until) = (counted.after(line) for line in sorted((first % (n + 1), second % (n + 1))))
                prefix, middle, suffix = (part.decode() for part in (counted.data[:a], counted.data[a:b], counted.data[b:]))
                form = "spm" if fourth % 100 < arrangement.suffix_first else "psm"
                parts = (PREFIX + prefix, SUFFIX + suffix) if form == "psm" else (SUFFIX + suffix, PREFIX + prefix)
                output = "".join((*parts, MIDDLE, middle))
                rows.append({"n": n, "form": form, "prefix_chars": before, "middle_chars": until - before, "output": output})
            yield pa.array(rows, RESULT_TYPE)

    return F.arrow_udf(run, RESULT)(whole_text(text), *draws)


RESULT_TYPE = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    split = {"psm": SUFFIX, "spm": PREFIX}
    first, rest = {}, {}
    for name, marker in split.items():
        first[name], rest[name] = (F.split_part(body, F.lit(marker), F.lit(i)) for i in (1, 2))
    second = {name: F.split_part(part, F.lit(MIDDLE), F.lit(1)) for name, part in rest.items()}
    middle = {name: F.split_part(part, F.lit(MIDDLE), F.lit(2)) for name, part in rest.items()}
    psm = F.concat(first["psm"], middle["psm"], second["psm"])
    spm = F.concat(second["spm"], middle["spm"], first["spm"])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(docs: DataFrame, arrangement: Arrangement = Arrangement()) -> DataFrame:
    """Every whole text rearranged, one row per row: doc_id and the columns of ``rearranged``.

    Rows with the same id are cut by the same draws; a missing id has draws of its own.
    Other columns of ``docs`` are not read.
    """
    return docs.select("doc_id", rearranged(docs["text"], docs["doc_id"], arrangement).alias("made")).select("doc_id", "made.*")


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with checksums of the output and of the text
    rebuilt from it."""
    made = rearranged_documents(read_table(spark, root, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
