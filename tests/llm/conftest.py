import os

import pytest
from tokenizers import Tokenizer

from shopmill.llm.common.tokens import Encoding
from shopmill.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizers' files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encoding(spark, tokenizer_dir):
    return Encoding.from_file(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}", end_id=2)


@pytest.fixture(scope="session")
def encode(encoding):
    """Return a reference encoder that calls `tokenizers` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
