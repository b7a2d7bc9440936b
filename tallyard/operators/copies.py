"""Deduplicate feed rows. Comparisons are null-safe, and strings must match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tallyard.operators.prefilter import prefilter_by_keys, split_by_keys
from tallyard.sources.schemas import FEED_SCHEMA, TRANSACTION_CONTENT_COLUMNS

# Rows that differ in these columns cannot be duplicates.
FINGERPRINT_COLUMNS = ("content_hash", "tran_date")


def with_content_hash(feed: DataFrame) -> DataFrame:
    """Add content_hash, which is the same for all duplicates of a transaction."""
    return feed.withColumn("content_hash", xxhash64(*TRANSACTION_CONTENT_COLUMNS))


def find_duplicate_hashes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return `FINGERPRINT_COLUMNS` values shared by a batch row and another batch or stored row."""
    combined = batch.select(*FINGERPRINT_COLUMNS, lit(True).alias("arrived")).union(
        stored.select(*FINGERPRINT_COLUMNS, lit(False))
    )
    is_duplicate = (F.max("arrived") & (count("*") > 1)).alias("repeated")
    return (
        combined.groupBy(*FINGERPRINT_COLUMNS)
        .agg(is_duplicate)
        .filter("repeated")
        .select(*FINGERPRINT_COLUMNS)
    )


def deduplicate_batch(
    batch: DataFrame, stored: DataFrame, duplicate_hashes: DataFrame
) -> DataFrame:
    """Deduplicate the batch, keeping the lowest tran_id and dropping transactions already stored.

    Both `batch` and `stored` must have content_hash. Only candidate duplicates are shuffled and
    compared in full. This uses a single aggregation, so duplicates are combined map-side.

    Args:
        duplicate_hashes: The result of `find_duplicate_hashes` for both inputs. It is read more
            than once, so it should be materialised.
    """
    candidates, unique_rows = split_by_keys(batch, duplicate_hashes, "content_hash")
    stored_candidates = prefilter_by_keys(stored, duplicate_hashes, "content_hash")
    combined = candidates.withColumn("known", lit(False)).unionByName(
        stored_candidates.withColumns({"tran_id": lit(None), "known": lit(True)})
    )
    # Group by the hash first so the sort avoids comparing two dozen columns one by one.
    transactions = combined.groupBy("content_hash", *TRANSACTION_CONTENT_COLUMNS).agg(
        F.min("tran_id").alias("tran_id"), F.max("known").alias("known")
    )
    return (
        transactions.filter(~col("known"))
        .select(*FEED_SCHEMA)
        .union(unique_rows.select(*FEED_SCHEMA))
    )
