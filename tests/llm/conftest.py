"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return the reference encoder that the token operators must match."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
