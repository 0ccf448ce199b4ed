import base64
from pathlib import Path

import pytest
import tiktoken

from countywatch.llm.byte_pairs import PRE_TOKEN_PATTERN, VOCABULARY_FILE, Vocabulary
from countywatch.llm.corpus import resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path():
    return resolve_tokenizer_path(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def vocabulary(ranks_path):
    return Vocabulary(Path(ranks_path).read_bytes())


@pytest.fixture(scope="session")
def encode_whole(ranks_path):
    """Return a reference tiktoken encoder that tokenizes each text without chunking."""
    token_rank_pairs = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary
