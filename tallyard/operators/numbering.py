"""Assign row numbers and document numbers without sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyard.session import get_shuffle_partitions

ROWS_PER_SLICE = 100_000
_HASH_BITS = 31


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    group_size: str,
    name: str,
    sort_last: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a column `name` with consecutive row numbers per group, starting at 1.

    Rows are ordered by a hash of `id_cols`. Each group is split into equal hash ranges (slices),
    which are numbered independently and offset by the total size of the preceding slices. The
    result therefore does not depend on the number of slices.

    Args:
        keys: Grouping columns.
        id_cols: Columns that uniquely identify a row within its group.
        group_size: Column holding the group's row count, constant within the group. It only
            determines the number of slices, so an estimate is sufficient.
        sort_last: Predicate for a small number of rows to number last, ordered by `id_cols`.
        n_rows: Total row count, if known. Caps the slice size at one shuffle partition's share.
    """
    row_hash = shiftrightunsigned(xxhash64(*id_cols), 64 - _HASH_BITS)
    sort_cols = [row_hash]
    if sort_last is not None:
        row_hash = when(sort_last, 2**_HASH_BITS - 1).otherwise(row_hash)
        sort_cols = [row_hash, sort_last]
    partition_size = (
        math.ceil(n_rows / get_shuffle_partitions(df.sparkSession))
        if n_rows
        else ROWS_PER_SLICE
    )
    n_slices = greatest(
        ceil(col(group_size) / min(partition_size, ROWS_PER_SLICE)), lit(1)
    )
    slice_keys = [*keys, "_slice"]
    # Using every column as a tiebreaker prevents column pruning in the slice size branch. Both
    # branches then have an identical shuffle, so Spark reuses it and computes the input once.
    tiebreakers = [
        *id_cols,
        *(column for column in df.columns if column not in (*keys, *id_cols)),
    ]
    numbered = df.withColumn(
        "_slice", shiftright(row_hash * n_slices, _HASH_BITS)
    ).withColumn(
        name,
        row_number().over(
            Window.partitionBy(*slice_keys).orderBy(*sort_cols, *tiebreakers)
        ),
    )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_keys = [f"_of_{key}" for key in slice_keys]
    offsets = (
        numbered.groupBy(*slice_keys)
        .agg(F.max(name).alias("_size"), F.max(n_slices).alias("_n_slices"))
        .filter(col("_n_slices") > 1)
        .select(*slice_keys, F.sum("_size").over(offset_window))
        .toDF(*offset_keys, "_offset")
    )
    join_condition = [
        col(left).eqNullSafe(col(right)) for left, right in zip(slice_keys, offset_keys)
    ]
    return (
        numbered.join(offsets, join_condition, "left")
        .withColumn(name, col(name) + coalesce("_offset", lit(0)))
        .drop("_slice", "_offset", *offset_keys)
    )


def assign_unique_numbers(
    df: DataFrame, keys: Sequence[str], name: str, n_buckets: int
) -> DataFrame:
    """Assign a unique non-negative number to each row identified by `keys`.

    Rows are hashed into buckets, and bucket k uses the numbers equal to k modulo `n_buckets`, so
    buckets need no coordination. Like a cached database sequence, this leaves gaps: more buckets
    increase parallelism but skip more numbers.
    """
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn(name, row_index * n_buckets + bucket)
