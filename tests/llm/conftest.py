"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from chalkline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
