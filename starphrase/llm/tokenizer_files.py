"""Tokenizer files, read once on the driver and parsed once per worker."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_FILE_BYTES = 64 * 2**20

_tokenizer_cache: dict[str, Tokenizer | SentencePieceProcessor] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer. Its ``version`` is a digest of the file content and the library version."""

    library: str
    version: str
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read and broadcast a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in LIBRARY_BY_SUFFIX or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model tokenizer of at most {MAX_FILE_BYTES} bytes"
            )
        library = LIBRARY_BY_SUFFIX[file.suffix]
        content = file.read_bytes()
        version = hashlib.sha256(
            f"{library} {metadata.version(library)} ".encode() + content
        ).hexdigest()
        return cls(library, version, spark.sparkContext.broadcast(content))

    def settings(self) -> dict[str, Any]:
        """Return the parsed config of a ``.json`` tokenizer, or an empty dict for other formats."""
        return json.loads(self.content.value) if self.library == "tokenizers" else {}

    def load(self) -> Tokenizer | SentencePieceProcessor:
        """Return the underlying tokenizer, cached per process, with truncation and padding disabled."""
        if self.version not in _tokenizer_cache:
            _tokenizer_cache[self.version] = self._parse()
        return _tokenizer_cache[self.version]

    def _parse(self) -> Tokenizer | SentencePieceProcessor:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content.value)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
