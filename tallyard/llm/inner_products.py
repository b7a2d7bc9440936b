"""Exact top-k inner product search, within a block of vectors and across Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, exists, forall, isnotnull

from tallyard.llm.batches import map_batches

PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
PAIR_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
QUERY_BATCH_SIZE = 128

ArrowData = pa.Table | pa.RecordBatch


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero embedding per vec_id, keeping the maximum among duplicates."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = exists("embedding", lambda value: value != 0)
    valid = df.filter(isnotnull("vec_id") & is_finite & is_non_zero)
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    return valid.groupBy(vec_id).agg(F.max("embedding").alias("embedding"))


def to_embedding_matrix(rows: ArrowData, n_dimensions: int) -> np.ndarray:
    """Convert the embeddings to a float64 matrix, zero-padding shorter ones."""
    lengths = np.asarray(pc.list_value_length(rows["embedding"]))
    matrix = np.zeros((len(lengths), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return matrix


def find_top_k_pairs(
    queries: ArrowData,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    allowed: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's top k allowed vectors, excluding itself. Ties go to the smaller id.

    A matrix product selects the candidates. Its rounding error depends on the block, so candidates
    are rescored with a fixed summation order, giving equal vectors identical scores in any block.
    """
    query_ids = np.asarray(queries["vec_id"])
    query_matrix = to_embedding_matrix(queries, vectors.shape[1])
    allowed = allowed & (query_ids[:, None] != ids)
    if len(ids) > k:
        approx_scores = np.where(allowed, query_matrix @ vectors.T, -np.inf)
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vectors).max()
        allowed &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )

    query_idx, vector_idx = np.nonzero(allowed)
    scores = np.zeros(len(query_idx))
    for query_coords, vector_coords in zip(query_matrix.T, vectors.T):
        scores += query_coords[query_idx] * vector_coords[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]],
        PAIR_ARROW_SCHEMA,
    )


def merge_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Merge scored pairs, which may contain duplicates, into each query's top k."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = pairs.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, n_dimensions: int, k: int
) -> DataFrame:
    """Find the exact top k for a few queries by brute force, as the ground truth for recall."""

    def search_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = block["vec_id"].to_numpy()
        matrix = to_embedding_matrix(block, n_dimensions)
        for query_batch in queries.to_batches(QUERY_BATCH_SIZE):
            yield find_top_k_pairs(query_batch, ids, matrix, k)

    return merge_top_k(
        map_batches(vectors.select("vec_id", "embedding"), search_block, PAIR_SCHEMA), k
    )
