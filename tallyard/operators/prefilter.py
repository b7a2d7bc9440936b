"""Bloom-style prefilter that avoids shuffling wide rows when only a few will match a join.

The lookup keys are hashed into a fixed-size bitmap, which is broadcast. A row whose bit is unset
cannot match. False positives increase as the bitmap fills and must be removed by a subsequent
exact join, so the prefilter affects a job's cost but never its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The broadcast bitmap has at most one row per 64-bit word.
BITMAP_WORDS = 2**21


def split_by_keys(
    df: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for `lookup_keys` and definite non-matches."""
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(BITMAP_WORDS)).alias("_word")
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = lookup_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = bit_get("_bits", bit_index).eqNullSafe(1)
    return probed.filter(is_set).drop("_word", "_bits"), probed.filter(~is_set).drop(
        "_word", "_bits"
    )


def prefilter_by_keys(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `lookup_keys`, plus possible false positives."""
    return split_by_keys(df, lookup_keys, key)[0]
