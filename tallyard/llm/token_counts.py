"""Cached token counting that encodes each distinct text only once.

The cache is a Parquet table of (content_digest, n_tokens), partitioned by tokenizer_version. It
is append-only with immutable entries, so a failed or repeated run cannot corrupt it.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, unhex

from tallyard.llm.batches import apply_text_kernel
from tallyard.llm.documents import join_findings, document_key, text_or_empty
from tallyard.llm.tokenizer import TokenizerFile
from tallyard.operators.joins import join_salted
from tallyard.sources.files import FileSystem
from tallyard.sources.scratch import Scratch, materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_version string"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add an `n_tokens` column, encoding each cache miss once and appending it to the cache.

    Counts match the tokenizer's library, excluding BOS and EOS tokens; null or empty text counts
    as 0. Every input row is returned exactly once, including duplicates and rows without an id.

    Args:
        cache_dir: Shared directory, created if missing. Supports only one writer at a time.
        normalise: Applied to each text before hashing and counting.
    """
    spark = docs.sparkSession
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    keyed_texts = docs.select(document_key(docs), content.alias("text"))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(tokenizer.encode(texts)).cast(pa.int64())

    with Scratch(spark) as scratch:
        digest = unhex(sha2(text_or_empty(), 256)).alias("content_digest")
        digests = scratch.keep(keyed_texts.select("doc", digest).distinct())
        unique_digests = scratch.keep(
            digests.groupBy("content_digest").agg(
                F.min("doc").alias("doc"), count("*").alias("n_docs")
            )
        )
        cache_misses = unique_digests.join(
            read_cache(spark, cache_dir, tokenizer), "content_digest", "anti"
        )
        # Join on the document key, since many duplicate texts can share one digest.
        uncached_texts = keyed_texts.join(
            scratch.keep(cache_misses), "doc"
        ).dropDuplicates(["doc"])
        uncached_texts.select(
            "content_digest",
            apply_text_kernel(count_batch_tokens, "bigint").alias("n_tokens"),
            lit(tokenizer.version).alias("tokenizer_version"),
        ).write.parquet(cache_dir, mode="append", partitionBy="tokenizer_version")

        cached_counts = unique_digests.drop("doc").join(
            read_cache(spark, cache_dir, tokenizer), "content_digest"
        )
        counts = join_salted(
            digests, scratch.keep(cached_counts), ["content_digest"], "n_docs", "doc"
        )
        return join_findings(
            docs, materialize(counts.select("doc", "n_tokens"), "token-counts")
        )


def read_cache(
    spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile
) -> DataFrame:
    """Read the cached counts for this tokenizer version, one row per content_digest."""
    FileSystem(spark, cache_dir).make_folder(cache_dir)
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    version_entries = entries.filter(col("tokenizer_version") == tokenizer.version)
    return version_entries.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
