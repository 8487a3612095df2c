"""A sentencepiece BPE vocabulary on executors, and where texts can be cut without changing
their tokens."""

from __future__ import annotations

import hashlib
import os
import re

import sentencepiece
from pyspark.sql import SparkSession

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Unlike any other text, one that begins with a line feed keeps its tokens whatever follows.
GUARD = "\n"

_LOADED: dict[str, PieceModel] = {}


class PieceModel:
    """A vocabulary that neither normalises texts nor has tokens with a space after other
    characters or with a line feed. The usual BPE models with byte fallback are of this kind."""

    def __init__(self, data: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        library = self.library
        special = (library.is_byte, library.is_control, library.is_unknown, library.is_unused)
        tokens = [library.id_to_piece(i) for i in range(library.vocab_size()) if not any(kind(i) for kind in special)]
        self.joined = {c for token in tokens if len(token) > 1 for c in token} - {SPACE}
        sample = "ﬁ  x ½ "
        if library.normalize(sample) != SPACE + sample.replace(" ", SPACE) or GUARD in self.joined or any(SPACE in t.lstrip(SPACE) for t in tokens):
            raise ValueError("the vocabulary normalises texts or has tokens across words")
        self.guard = len(library.encode(GUARD))

    def words(self) -> re.Pattern:
        """Pieces of a text that no token crosses: spaces with the letters after them, and
        every character that is in no longer token by itself."""
        joined = "".join(map(re.escape, sorted(self.joined)))
        return re.compile(f"[ {SPACE}]*[{joined}]+|[ {SPACE}]+|[^{joined} {SPACE}]")

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Token ids of parts of texts, without the space that the library adds to a text."""
        return [ids[self.guard :] for ids in self.library.encode([GUARD + part for part in parts], num_threads=1)]


class SharedPieceModel:
    """Sends the model file's content to the executors; each Python worker loads it once."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """``path``: the model file, or by default the one in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
            data = file.read()
        self.key = hashlib.sha256(data).hexdigest()
        self.data = spark.sparkContext.broadcast(data)

    def load(self) -> PieceModel:
        if self.key not in _LOADED:
            _LOADED[self.key] = PieceModel(self.data.value)
        return _LOADED[self.key]
