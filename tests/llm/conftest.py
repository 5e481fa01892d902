import pytest
from tokenizers import Tokenizer

from starcast.llm.queries import TOKENIZER
from starcast.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
