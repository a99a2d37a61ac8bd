import os

import pytest

from flatmart.llm import defaults


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def byte_bpe(tokenizer_dir):
    return defaults.load_byte_bpe(tokenizer_dir)


@pytest.fixture(scope="session")
def unigram_model(tokenizer_dir):
    return defaults.load_unigram_model(tokenizer_dir)
