"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from subsight.llm.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder backed by the Hugging Face ``tokenizers`` library."""
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
    )
    reference.encode_special_tokens = True
    return lambda text: reference.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
