import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Return documents with nulls, blank and long texts, duplicate ids and rows, and conflicting column names."""
    return documents(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_docs(sample) -> list[dict]:
    return pq.read_table(sample / "documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
