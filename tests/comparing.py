"""Helpers for comparing Spark results with their reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.queries.expected import build_sql
from tallyard.sources.schemas import INPUT_SCHEMAS


def sql_table(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-memory DuckDB that has a view on every input table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in sql_table(data_dir, statement).columns))
    )


def expected(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of one of the library's reference SQL queries."""
    return sql_table(data_dir, build_sql(query_name))


def to_multiset(table: pa.Table, columns: Sequence[str]) -> Counter:
    """Return the rows as a multiset, rounding doubles to 12 digits as sums are order-dependent."""
    values = [table[name].to_pylist() for name in columns]
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in zip(*values)
    )


def assert_same_rows(
    actual_table: pa.Table, expected_table: pa.Table, ignoring: Sequence[str] = ()
) -> None:
    """Assert equal types and rows, in any order, for the actual columns not in `ignoring`."""
    columns = [name for name in actual_table.column_names if name not in ignoring]
    assert {name: actual_table[name].type for name in columns} == {
        name: expected_table[name].type for name in columns
    }
    actual_rows = to_multiset(actual_table, columns)
    expected_rows = to_multiset(expected_table, columns)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not (
        extra or missing
    ), f"{columns}: surplus {extra[:3]}, missing {missing[:3]}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default all) of a small DataFrame as sorted tuples, nulls last.

    Decimals are converted to floats so that tests can use plain literals.
    """
    collected = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns or "*").collect()
    ]
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])
