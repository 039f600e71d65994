"""Tokenizer fixtures shared by the token count, packing and pipeline tests."""

import pytest
import tokenizers

from inventmap.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes a whole text to token IDs directly with the tokenizers library."""
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
