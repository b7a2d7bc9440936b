"""Find exact connected components within candidate clusters by comparing full shingle sets.

Nearly every cluster is small enough for a single task. Large clusters are split into blocks. The
first pass compares the first block with every block, which connects most near duplicates into one
component in linear time. The second pass compares the sets outside the largest component with
every block. A pair is therefore skipped only if its sets are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.llm.batches import map_batches, slice_by_size
from tallyard.llm.shingles import ShingleSets, find_component_roots
from tallyard.operators.components import connected_components
from tallyard.operators.joins import join_lookup
from tallyard.operators.prefilter import prefilter_by_keys
from tallyard.sources.scratch import Scratch

BLOCK_SETS = 512
BLOCK_SHINGLES = 400_000


def find_verified_components(
    candidates: DataFrame,
    texts: DataFrame,
    n_words: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return each candidate's set_id with the label of its connected component.

    Args:
        candidates: Columns cluster, set_id, n_shingles and doc (the set's source document).
        texts: Columns doc and text.
    """
    block_counts = candidates.groupBy("cluster").agg(_n_blocks().alias("n_blocks"))
    with_counts = scratch.keep(join_lookup(candidates, block_counts, ["cluster"]))
    with_text = (
        prefilter_by_keys(texts, with_counts, "doc")
        .join(with_counts, "doc")
        .dropDuplicates(["doc"])
    )
    members = scratch.keep(
        with_text.drop("doc").withColumn("block", _assign_block("n_blocks"))
    )
    is_large = col("n_blocks") > 1

    targets = members.withColumn("n_parties", lit(1))
    first_block = targets.filter(is_large & (col("block") == 0))
    first_pass = scratch.keep(_compare_blocks(targets, first_block, n_words, threshold))
    small_cluster_labels = first_pass.filter(~is_large).select(
        "set_id", col("root").alias("label")
    )
    if first_pass.filter(is_large).isEmpty():
        return small_cluster_labels

    target_roots = first_pass.filter(is_large & col("is_host"))
    component_sizes = target_roots.groupBy("cluster", "root").count()
    largest = component_sizes.groupBy("cluster").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    outside_largest = join_lookup(target_roots, largest, ["cluster", "root"], "anti")
    unresolved = scratch.keep(
        members.filter(is_large).join(outside_largest, "set_id", "semi")
    )
    probe_block_counts = unresolved.groupBy("cluster").agg(
        _n_blocks().alias("n_parties")
    )
    targets, probes = (
        join_lookup(df, probe_block_counts, ["cluster"]) for df in (members, unresolved)
    )
    second_pass = _compare_blocks(targets.filter(is_large), probes, n_words, threshold)

    edges = (
        first_pass.filter(is_large)
        .union(second_pass)
        .select("root", "set_id")
        .toDF("a", "b")
        .distinct()
    )
    return small_cluster_labels.union(
        connected_components(scratch.keep(edges), scratch)
    )


def _n_blocks() -> Column:
    return ceil(greatest(count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(n_blocks_col))


def _replicate_to_blocks(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _compare_blocks(
    targets: DataFrame, probes: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Compare each probe block (`party`) with each target block (`block`) in the same cluster.

    Returns every set in each block pair with its root: the first set of its component within that
    pair, with probes ordered before targets. `is_host` marks the target rows.
    """
    targets = targets.withColumn("party", _replicate_to_blocks("n_parties")).withColumn(
        "is_host", lit(True)
    )
    probes = probes.withColumn("block", _replicate_to_blocks("n_blocks")).withColumns(
        {"party": _assign_block("n_parties"), "is_host": lit(False)}
    )
    member = struct("is_host", "set_id", "cluster", "n_blocks", "text")
    block_pairs = (
        targets.unionByName(probes)
        .groupBy("cluster", "block", "party")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            F.sum(octet_length("text")).alias("n_bytes"),
        )
    )

    def assign_roots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(batch["n_bytes"]):
            groups = batch["members"][row_slice]
            members = pa.RecordBatch.from_struct_array(groups.flatten())
            sets, offsets = (
                ShingleSets.of(members["text"], n_words),
                groups.offsets.to_numpy(),
            )
            roots = [
                start
                + find_component_roots(
                    _build_adjacency_matrix(sets.between(start, end), threshold)
                )
                for start, end in pairwise(offsets - offsets[0])
            ]
            root_ids = members["set_id"].take(np.concatenate(roots))
            yield members.drop_columns("text").append_column("root", root_ids)

    schema = (
        "is_host boolean, set_id bigint, cluster bigint, n_blocks bigint, root bigint"
    )
    return map_batches(block_pairs.select("members", "n_bytes"), assign_roots, schema)


def _build_adjacency_matrix(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    overlap = sets.intersections()
    sizes = sets.sizes()
    return threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )
