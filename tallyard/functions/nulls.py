"""Null checks and nulls-last sort keys for use in aggregations."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, struct


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def nulls_last(*keys: Column | str) -> Column:
    """Build a struct that sorts by the given keys in order, each ascending with nulls last."""
    fields = []
    for i, key in enumerate(keys):
        column = col(key) if isinstance(key, str) else key
        fields += [column.isNull().alias(f"missing_{i}"), column.alias(f"key_{i}")]
    return struct(*fields)
