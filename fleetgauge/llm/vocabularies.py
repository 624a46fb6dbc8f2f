"""Read the vocabulary files of public tokenizers from any file system that Spark can reach."""

import base64
import os

from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fleetgauge.sources import folders

# The symbol that SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local ``$TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_sentencepiece_model(spark: SparkSession, path: str) -> ModelProto:
    """Read a SentencePiece ``.model`` file."""
    return ModelProto.FromString(folders.read_bytes(spark, path))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in folders.read_bytes(spark, path).splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}
