from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyard.llm import queries
from tallyard.llm.tokenizer import TokenizerFile
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with extra columns whose names collide with operator columns."""
    path = tmp_path_factory.mktemp("odd") / "documents.parquet"
    pq.write_table(with_clashing_columns(EDGE_CASE_ROWS), path)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.fixture(scope="session")
def byte_tokenizer() -> TokenizerFile:
    return TokenizerFile.read(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> TokenizerFile:
    return TokenizerFile.read(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> TokenizerFile:
    return TokenizerFile.read(queries.PIECE_MODEL)
