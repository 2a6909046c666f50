"""Tokenizer files, read once on the driver and loaded once per Python worker."""

import os
from dataclasses import dataclass
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.sources.filesystem import Location, StoragePath


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast contents of a tokenizer file, so executors do not need access to the file itself."""

    content: Broadcast
    is_sentencepiece: bool

    @classmethod
    def read(cls, spark: SparkSession, path: Location) -> "Vocabulary":
        """Read a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``)."""
        if not os.fspath(path).endswith((".json", ".model")):
            raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
        content = spark.sparkContext.broadcast(StoragePath(spark, path).read_bytes())
        return cls(content, os.fspath(path).endswith(".model"))

    def load(self) -> SentencePieceProcessor | Tokenizer:
        """Load the underlying tokenizer with truncation and padding disabled."""
        return _load(self.content.value, self.is_sentencepiece)


def get_tokenizer_path(filename: str) -> str:
    """Return the URI of a file in the local directory specified by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


@lru_cache(maxsize=2)
def _load(content: bytes, is_sentencepiece: bool) -> SentencePieceProcessor | Tokenizer:
    if is_sentencepiece:
        return SentencePieceProcessor(model_proto=content)
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
