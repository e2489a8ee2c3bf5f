import pytest
from tokenizers import Tokenizer

from rosterlens.llm.queries import BYTE_TOKENIZER
from rosterlens.llm.tokenizer import TextEncoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def encoder():
    return TextEncoder(resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes text without chunking and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text, end_id=1: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
