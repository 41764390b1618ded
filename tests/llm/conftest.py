import pytest
from tokenizers import Tokenizer

from panelspark.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that maps a full text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
