"""Fixtures that compute reference token IDs directly with the tokenizers library."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tripflow.llm.queries import WORD_TOKENIZER_FILE
from tripflow.llm.tokenizer import vocabulary_file


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_TOKENIZER_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def stored_ids(library_ids, data_dir) -> dict[int, list[int]]:
    documents = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: library_ids(row["text"]) for row in documents.to_pylist()}
