"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Spark range-partitions all vectors and queries by their keys on several Hilbert curves, which
gives each a position on every curve. A query is scored against the vectors within a window of
its position, and the top-k results from all its windows are merged.

The required window size depends on the data: small for clustered vectors, large for vectors
spread uniformly over many dimensions. It is therefore calibrated against brute-force results for
a sample of the queries (the probes).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from tallyard.llm.batches import map_batches
from tallyard.llm.documents import literal_table
from tallyard.llm.hilbert import HilbertCurves, project_to_sphere
from tallyard.llm.inner_products import (
    PAIR_SCHEMA,
    PAIR_ARROW_SCHEMA,
    QUERY_BATCH_SIZE,
    find_top_k_pairs,
    exact_neighbours,
    to_embedding_matrix,
    merge_top_k,
    get_valid_vectors,
)
from tallyard.sources.scratch import Scratch, materialize

# Each task holds one block of a curve's vectors and roughly the same number of queries.
BLOCK_ROWS = 4096

_POINT_KEYS = ["vec_id", "is_query"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_curves: int = 16,
    target_recall: float = 0.95,
    sample_size: int = 4096,
    n_probes: int = 128,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Returns query_id, rank, vec_id, score, window and probe_recall.

    Both inputs need vec_id and embedding; other columns are dropped. The score is the exact inner
    product, ties go to the smaller vec_id, and a query never matches its own id. If there are
    fewer than k candidates, all are returned. Rows are ignored if their id is null, or their
    embedding is null, zero or has a null or non-finite component. Duplicate ids are deduplicated
    by keeping the greatest embedding, and short embeddings are zero-padded.

    Args:
        target_recall: Fraction of the probes' true neighbours that the window must cover. In the
            output, probe_recall is the achieved recall and window is the width on either side.
        sample_size: Maximum number of vectors used to fit the curve grids. All are indexed.
        n_probes: Maximum number of queries also evaluated by brute force.
    """
    combined = get_valid_vectors(vectors).withColumn("is_query", lit(False))
    combined = combined.unionByName(
        get_valid_vectors(queries).withColumn("is_query", lit(True))
    )
    with Scratch(vectors.sparkSession) as scratch:
        points = scratch.keep(combined)
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        n_dimensions, radius, has_queries = points.agg(
            F.max(size("embedding")),
            F.max(when(~col("is_query"), sqrt(squared_norm))),
            F.max("is_query"),
        ).first()
        if radius is None or not has_queries:
            pairs, window, recall = (
                literal_table(vectors.sparkSession, [], PAIR_SCHEMA),
                0,
                1.0,
            )
        else:
            keys = scratch.keep(
                _compute_curve_keys(points, n_dimensions, radius, n_curves, sample_size)
            )
            index = scratch.keep(points.join(_positions(keys, scratch), _POINT_KEYS))
            required_windows = _measure_required_windows(
                index, n_dimensions, k, n_probes
            )
            window = max(
                int(np.quantile(required_windows, target_recall, method="higher")),
                k + 1,
            )
            recall = float(np.mean(required_windows <= window))
            pairs = _search_windows(index, n_dimensions, k, window, scratch)
        metrics = {"window": lit(window).cast("bigint"), "probe_recall": lit(recall)}
        return materialize(merge_top_k(pairs, k).withColumns(metrics), "neighbours")


def _sample_points(points: DataFrame, n_rows: int) -> DataFrame:
    return points.orderBy(xxhash64("vec_id")).limit(n_rows)


def _compute_curve_keys(
    points: DataFrame, n_dimensions: int, radius: float, n_curves: int, sample_size: int
) -> DataFrame:
    def project(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return project_to_sphere(
            to_embedding_matrix(rows, n_dimensions),
            np.asarray(rows["is_query"]),
            radius,
        )

    sample = _sample_points(points.filter(~col("is_query")), sample_size).toArrow()
    curves = HilbertCurves.fit(project(sample), n_curves)

    def compute_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = pa.FixedSizeListArray.from_arrays(
            curves.keys(project(batch)).ravel(), n_curves
        )
        yield batch.select(_POINT_KEYS).append_column(
            "keys", keys.cast(pa.list_(pa.int64()))
        )

    return map_batches(
        points, compute_keys, "vec_id bigint, is_query boolean, keys array<bigint>"
    )


def _positions(keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each point's position on every curve.

    A position is the running count of non-query vectors over the concatenated curves. Ties on the
    key are broken by a hash, so even duplicate vectors spread across many range partitions.
    """
    sort_keys = ["curve", "key", xxhash64("vec_id"), *_POINT_KEYS]
    entries = keys.select(*_POINT_KEYS, posexplode("keys").alias("curve", "key"))
    partitioned = scratch.keep(
        entries.repartitionByRange(*sort_keys).withColumn("range", spark_partition_id())
    )
    n_vectors = count_if(~col("is_query"))
    partition_sizes = dict(
        sorted(partitioned.groupBy("range").agg(n_vectors).collect())
    )
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets = literal_table(
        keys.sparkSession,
        (
            {"range": partition_id, "offset": offset}
            for partition_id, offset in partition_offsets
        ),
        "range int, offset bigint",
    )
    position = col("offset") + n_vectors.over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return (
        partitioned.join(broadcast(offsets), "range")
        .withColumn("position", position)
        .groupBy(*_POINT_KEYS)
        .agg(sort_array(collect_list("position")).alias("positions"))
    )


def _measure_required_windows(
    index: DataFrame, n_dimensions: int, k: int, n_probes: int
) -> np.ndarray:
    """For each true neighbour of a probe, return the smallest window covering it on any curve."""
    vectors = index.filter(~col("is_query"))
    probes = _sample_points(index.filter("is_query"), n_probes).toArrow()
    exact = exact_neighbours(vectors, probes, n_dimensions, k)
    rows = (
        vectors.join(broadcast(exact), "vec_id")
        .select("query_id", "positions")
        .collect()
    )
    probe_pos = dict(zip(probes["vec_id"].to_pylist(), probes["positions"].to_pylist()))
    return np.array(
        [np.abs(np.subtract(probe_pos[probe], pos)).min() for probe, pos in rows] or [0]
    )


def _search_windows(
    index: DataFrame, n_dimensions: int, k: int, window: int, scratch: Scratch
) -> DataFrame:
    """Return each query's top-k pairs from every curve block that overlaps its window."""
    entries = index.select(
        *_POINT_KEYS, "embedding", posexplode("positions").alias("curve", "at")
    )
    margin = when(col("is_query"), window).otherwise(0)
    first, last = (
        floor((col("at") + shift) / BLOCK_ROWS) for shift in (-margin, margin)
    )
    block_rows = entries.withColumn("block", explode(sequence(first, last)))

    # Salt blocks with many queries by replicating their vectors; skip blocks with no queries.
    n_salts = ceil(count("*") / BLOCK_ROWS).alias("n_lanes")
    salt_counts = scratch.keep(
        block_rows.filter("is_query").groupBy("curve", "block").agg(n_salts)
    )
    query_salt = array(pmod(xxhash64("vec_id"), col("n_lanes")))
    all_salts = sequence(lit(0), col("n_lanes") - 1)
    salts = when(col("is_query"), query_salt).otherwise(all_salts)

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        candidates = block.filter(pc.invert(block["is_query"]))
        ids, vector_pos = (candidates[name].to_numpy() for name in ("vec_id", "at"))
        matrix = to_embedding_matrix(candidates, n_dimensions)
        results = []
        for batch in block.filter(block["is_query"]).to_batches(QUERY_BATCH_SIZE):
            query_pos = batch["at"].to_numpy()
            span = slice(
                *np.searchsorted(
                    vector_pos, [query_pos[0] - window, query_pos[-1] + window + 1]
                )
            )
            in_window = np.abs(vector_pos[span] - query_pos[:, None]) <= window
            results.append(
                find_top_k_pairs(batch, ids[span], matrix[span], k, in_window)
            )
        return pa.Table.from_batches(results, PAIR_ARROW_SCHEMA)

    return (
        block_rows.join(salt_counts, ["curve", "block"])
        .withColumn("lane", explode(salts))
        .groupBy("curve", "block", "lane")
        .applyInArrow(search_block, PAIR_SCHEMA)
    )
