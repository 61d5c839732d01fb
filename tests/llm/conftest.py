import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from claimforge.llm.bpe import DEFAULT_VOCABULARY, WordBpe


@pytest.fixture(scope="session")
def tokenizer() -> WordBpe:
    return WordBpe()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
