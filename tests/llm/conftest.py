import os

import pytest
from tokenizers import Tokenizer

from shelfwise.llm.tokens import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def tokenize():
    """Return a function that encodes a whole text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )

    def encode(text, plain_specials=True):
        tokenizer.encode_special_tokens = plain_specials
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode
