"""Small document datasets and helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` pseudorandom words determined by `seed`."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices("klmnoprstu", k=5)) for _ in range(n_words))


EDGE_CASE_ROWS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "said twice in the very same row"),
    (4, "said twice in the very same row"),
    (5, "one id"),
    (5, "but two texts"),
    (None, "a text without an id"),
    (None, None),
    (6, "a text without an id"),
    (7, "Grüße, İstanbul, 東京 \N{PARTY POPPER}\0 <|endoftext|>\u00a0 end"),
    (-8, generate_text(8, 60_000)),
    (2**63 - 1, "x" * 30_000),
]

# Column names that the operators use internally or return, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc words hash content digest rank start length ids names secrets licenses kept keep_id "
    "component_id n_tokens toxicity assessment encoded repeat rejected _0 a.b"
).split()

# Texts built from the fragments on which tokenizers are most likely to differ.
tricky_texts = strategies.lists(
    strategies.sampled_from(
        [*"aA1'.,!<| \n\t\r\v\x1f\0\x85\u00a0\u2003\u3000\u0301éßΣ東▁\N{PARTY POPPER}"]
        + ["  ", "     ", "'s", "'ll", " the", "ing", "<|endoftext|>", "<s>"]
    ),
    max_size=25,
).map("".join)


def to_arrow_table(rows: Iterable[Document]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows))


def with_clashing_columns(rows: list[Document]) -> pa.Table:
    table = to_arrow_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    return table


def collect_annotations(result_df: DataFrame, *added_columns: str) -> list[tuple]:
    """Collect (doc_id, text, *added_columns) from an operator's output on `EDGE_CASE_ROWS`.

    Also assert that each input row is returned exactly once and all other columns are unchanged.
    """
    table = result_df.toArrow()
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name not in added_columns
    ]
    assert sorted(table.column_names) == sorted(
        ["doc_id", "text", *passthrough_columns, *added_columns]
    )
    assert all(set(table[name].to_pylist()) == {"own"} for name in passthrough_columns)
    rows = list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", *added_columns)))
    )
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    return rows


def empty_at_runtime(docs_df: DataFrame) -> DataFrame:
    """Filter out every row with a predicate that the optimizer cannot evaluate at planning time."""
    return docs_df.filter("length(text) = 987654321")


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement on the documents in `data_dir`, using an in-memory DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
