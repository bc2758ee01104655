import os

import pytest

from partyframe.llm.segments import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a public tokenizer's filename to its path."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file
