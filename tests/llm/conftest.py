import pytest
from tokenizers import Tokenizer

from tenorline.llm.queries import WORD_TOKENIZER_FILE
from tenorline.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a reference encoder that gets a whole text's token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
