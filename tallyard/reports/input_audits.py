"""Checks of the not-null and uniqueness constraints that jobs assume for input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyard.sources.schemas import REQUIRED_COLUMNS, UNIQUE_KEYS
from tallyard.sources.tables import Tables


def input_integrity(tables: Tables) -> DataFrame:
    """Return the number of violating rows for each table and rule.

    A rule is either "required" (a non-null column) or "unique" (a unique key). When rows share
    a key, all but one count as violations.
    """
    null_checks = (
        _count_missing_values(name, tables[name]) for name in REQUIRED_COLUMNS
    )
    uniqueness_checks = (
        _count_duplicate_keys(name, tables[name]) for name in UNIQUE_KEYS
    )
    return reduce(DataFrame.unionByName, [*null_checks, *uniqueness_checks])


def _finding_struct(
    table: str, rule: str, columns: str, n_violations: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(rule).alias("rule"),
        lit(columns).alias("column_names"),
        count("*").alias("n_rows"),
        n_violations.alias("n_breaches"),
    )


def _count_missing_values(table: str, df: DataFrame) -> DataFrame:
    findings = [
        _finding_struct(table, "required", name, count_if(isnull(name)))
        for name in REQUIRED_COLUMNS[table]
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def _count_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    key = UNIQUE_KEYS[table]
    n_duplicates = count("*") - count_distinct(struct(*key))
    finding = _finding_struct(table, "unique", ", ".join(key), n_duplicates)
    return df.agg(finding.alias("finding")).select("finding.*")
