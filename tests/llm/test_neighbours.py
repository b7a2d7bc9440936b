"""Test approximate nearest-neighbour search against brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.llm import neighbours, queries
from tallyard.llm.hilbert import hilbert_keys
from tallyard.llm.neighbours import nearest_neighbours
from tests.comparing import rows


def compute_recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Return recall@k using every 20th vector as a query, asserting valid scores and ranks."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in query_results] == sorted(
            {
                (-scores[row.vec_id], row.vec_id)
                for row in query_results
                if row.vec_id != query_id
            }
        )
        hits += [row.vec_id in expected_ids for row in query_results]
    return np.mean(hits)


@pytest.mark.parametrize(("n_axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert compute_recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.9


def test_small_window_meets_recall_on_clusters_with_varying_norms(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(151, 32))[np.arange(6000) % 151]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = (vectors + rng.normal(0, 0.02, vectors.shape)) * rng.uniform(
        2.7, 3, (6000, 1)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=10, n_probes=64
    ).collect()
    assert compute_recall(results, vectors, 10) >= 0.9 and results[0].window < 100


def test_handles_queries_skewed_to_one_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    duplicates_df = spark.range(60).selectExpr(
        "id AS vec_id", "array(0.1D, 0.7D) AS embedding"
    )
    result_df = nearest_neighbours(
        duplicates_df,
        duplicates_df.selectExpr("vec_id", "array(1D, 0D) embedding"),
        2,
        2,
    )
    assert result_df.count() == 120 and rows(result_df.select("score").distinct()) == [
        (0.1,)
    ]


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        "vec_id long, embedding array<float>",
    ).selectExpr("*", "1 score", "2 is_query", "3 keys")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert [row[:4] for row in rows(result_df)] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    single_row_df = vectors_df.filter("vec_id = 1")
    empty_df = vectors_df.filter("vec_id = 0")
    assert nearest_neighbours(single_row_df, single_row_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).dtypes == result_df.dtypes
