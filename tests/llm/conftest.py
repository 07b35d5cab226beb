import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lakeload.llm.tokens import DEFAULT_TOKENIZER_FILE, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of(tokenizer_dir):
    """Return a function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
