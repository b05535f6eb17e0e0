"""Reference tokenizer fixture for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from quayside.llm.pretokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token ids directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
