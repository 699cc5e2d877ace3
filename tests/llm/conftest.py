"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from guestlist.llm.subwords import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of the 1,000-document sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token IDs by encoding the full text with the tokenizer library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
