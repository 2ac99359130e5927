"""Sample corpus fixture for comparisons with brute-force implementations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Docs


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> Docs:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
