"""Lookup joins that stay parallel when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyard.functions.nulls import nulls_last
from tallyard.session import get_shuffle_partitions

SALTS_PER_PARTITION = 8
_KEY_HASH = "_key_hash"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets Spark split hot keys across tasks.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle and no later step
    relies on their partitioning. A lookup that was just grouped by the keys breaks the first
    condition, and a subsequent join on the same keys breaks the second, silently leaving the hot
    key in one task. Adding a hash of the keys as an extra join key forces dedicated shuffles.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    for key in keys:
        if row_types[key] != lookup_types[key]:
            raise TypeError(
                f"cannot join {key} of type {row_types[key]} to {lookup_types[key]}"
            )
    key_hash = xxhash64(*keys)
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = lookup.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def join_large(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `join_lookup` without broadcasting, for a lookup that grows with the item catalog."""
    return join_lookup(rows, hint_shuffle_join(lookup), keys, how)


def hint_shuffle_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup with few rows per key.

    Spark estimates a table by its compressed size, so it would otherwise collect a million items
    on the driver to broadcast them, for every join of every run and batch.
    """
    return lookup.hint("shuffle_hash")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    large: bool = False,
) -> DataFrame:
    """Run an inner `join_lookup`, salting hot keys based on their known row counts.

    A hot key's rows are distributed over as many salts as needed, and its lookup row is replicated
    for each. Each salt targets a fixed fraction of all rows. At any data volume, fewer than
    `SALTS_PER_PARTITION` keys per shuffle partition can exceed that fraction, which bounds the
    broadcast list of hot keys without truncating it.

    Args:
        lookup: One row per key, with the key's row count in the column named by `size`. It is read
            more than once, so it should be materialised.
        spread_by: A high-cardinality column of `rows`, hashed to assign the salt.
        large: Never broadcast the lookup, as in `join_large`.
    """
    key_counts = lookup.withColumn("_size", col(size))
    return _join_on_salts(rows, lookup, keys, key_counts, spread_by, large=large)


def join_auto_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Count rows per key, scanning only the key columns, then join as in `join_salted`."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_size"))
    return _join_on_salts(rows, lookup, keys, key_counts, spread_by, how)


def _join_on_salts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    spread_by: str,
    how: str = "inner",
    large: bool = False,
) -> DataFrame:
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    rows_per_salt = math.ceil(
        (key_counts.agg(F.sum("_size")).first()[0] or 1) / total_salts
    )
    key_hash = xxhash64(*keys)
    hot_keys = (
        key_counts.filter(col("_size") > rows_per_salt)
        .select(
            key_hash.alias(_KEY_HASH),
            ceil(col("_size") / rows_per_salt).alias("_n_salts"),
        )
        .groupBy(_KEY_HASH)
        .agg(F.max("_n_salts").alias("_n_salts"))
    )
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn(_KEY_HASH, key_hash).join(
            broadcast(hot_keys), _KEY_HASH, "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(_KEY_HASH, "_n_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    join_fn = join_large if large else join_lookup
    return join_fn(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending with nulls last.

    Using an aggregation reduces each key before the shuffle and also supports streaming.
    """
    values = struct(*(name for name in rows.columns if name not in keys))
    first_rows = rows.groupBy(*keys).agg(
        min_by(values, nulls_last(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def add_up(stored: DataFrame, increments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns of `stored` per key across both inputs, ignoring nulls."""
    totals = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return (
        stored.unionByName(increments.select(*stored.columns))
        .groupBy(*keys)
        .agg(*totals)
    )
