"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tarnflow.llm.vocabulary import DEFAULT_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default vocabulary with the tokenizers library as the reference for token IDs."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
