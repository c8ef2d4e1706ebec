"""Document and tokenizer fixtures shared by the LLM operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wellspark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="session")
def sample_rows(small_source) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs for the 200 sample documents."""
    table = pq.read_table(f"{small_source}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
