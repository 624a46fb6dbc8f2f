import os

import pytest

from fleetgauge.llm.queries import BYTE_RANKS, PIECE_MODEL


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
    )


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{PIECE_MODEL}"


@pytest.fixture(scope="session")
def byte_ranks(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{BYTE_RANKS}"
