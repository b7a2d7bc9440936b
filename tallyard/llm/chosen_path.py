"""Candidate generation for set similarity joins with Chosen Path.

Based on Christiani, Pagh and Sivertsen (2018). Each tree node samples 1 / threshold MinHash
positions on average and partitions its sets by their hash values at those positions. Two sets at
the threshold are therefore expected to share one node per level, while less similar sets quickly
diverge. Small nodes compare their sketches pairwise, and independent trees raise recall to the
target. Spark expands all nodes of all trees together, several levels (one stride) at a time.

A large node that retains more than half of its sets over a stride is a dense cluster of similar
sets that further branching would not split, so all its sets become candidates for each other.
Every other large node at least halves, so the trees terminate in a logarithmic number of strides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyard.llm.batches import map_batches
from tallyard.llm.shingles import find_component_roots
from tallyard.operators.prefilter import prefilter_by_keys
from tallyard.sources.scratch import Scratch

N_HASHES = 128

_TOKEN_BYTES = 2
_LEVELS_PER_STRIDE = 4
_PLANNED_LEVELS = 8


@dataclass(frozen=True)
class Forest:
    """A forest of Chosen Path trees for a given similarity threshold.

    Attributes:
        recall: Target probability of finding a pair that is exactly at the threshold and must
            share a node for two strides. Most pairs are more similar and reach a leaf after one.
        leaf_size: Maximum number of sets in a node for exhaustive pairwise comparison.
    """

    threshold: float
    recall: float = 0.995
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and the recall in (0, 1)"
            )

    @property
    def min_equal_tokens(self) -> int:
        """Minimum matching hashes between two sketches. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement()), (1 - self.recall) / 100)
        )

    @property
    def n_trees(self) -> int:
        """Minimum tree count for the target recall, from branching process survival probability."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        n_matches = np.arange(N_HASHES + 1)
        survival_prob = n_matches >= self.min_equal_tokens
        for _ in range(_PLANNED_LEVELS):
            fail_prob = 1 - survival_prob * n_matches / N_HASHES
            survival_prob = 1 - fail_prob**min_branches * (
                1 - extra_prob + extra_prob * fail_prob
            )
        match_pmf = self._agreement()
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def candidate_links(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges (a, b) that connect all candidate pairs among the (set_id, sketch) rows.

        Each node emits fewer edges than it has sets, rather than enumerating all pairs.
        """
        sketches = sets.select("set_id", "sketch")
        tree_ids = explode(sequence(lit(1), lit(self.n_trees)))
        paths = sketches.withColumn("node", tree_ids).withColumn(
            "parent_size", lit(math.inf)
        )
        is_leaf = col("size") <= self.leaf_size
        is_dense = ~is_leaf & (2 * col("size") > col("parent_size"))

        strides = [_find_shared_nodes(self._descend(paths), scratch)]
        # After one stride, most sets appear only in singleton nodes and can be pruned.
        sketches = scratch.keep(prefilter_by_keys(sketches, strides[0], "set_id"))
        while not (frontier := strides[-1].filter(~is_leaf & ~is_dense)).isEmpty():
            parents = frontier.select(
                "set_id", "node", col("size").alias("parent_size")
            )
            paths = scratch.keep(self._descend(parents.join(sketches, "set_id")))
            strides.append(_find_shared_nodes(paths, scratch))

        members = reduce(DataFrame.unionByName, strides)
        dense_edges = (
            members.filter(is_dense).select("first_id", "set_id").toDF("a", "b")
        )
        edges = self._compare_leaves(members.filter(is_leaf), sketches).union(
            dense_edges
        )
        return scratch.keep(_sparsify_edges(edges))

    def _agreement(self) -> np.ndarray:
        """Return the binomial PMF of the matching hash count for two sets at the threshold."""
        p, n = self.threshold, N_HASHES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _descend(self, paths: DataFrame) -> DataFrame:
        """Expand paths by one stride. A node's id is a hash of its path and seeds its sampling."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        uniform_draw = pmod(xxhash64("node"), lit(2**20)) / 2**20
        choices = sequence(
            lit(1), (uniform_draw < extra_prob).cast("int") + int(min_branches)
        )
        position = pmod(xxhash64("node", "choice"), lit(N_HASHES)).cast("int")
        hash_value = substring("sketch", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
        for _ in range(_LEVELS_PER_STRIDE):
            branches = paths.withColumn("choice", explode(choices))
            paths = branches.withColumn("node", xxhash64("node", "choice", hash_value))
        return paths.select("set_id", "node", "parent_size")

    def _compare_leaves(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compare sketches pairwise once per distinct leaf, as most leaves recur across trees."""
        leaves = members.groupBy("node").agg(
            sort_array(collect_list("set_id")).alias("ids")
        )
        leaf_sketches = (
            leaves.groupBy("ids")
            .agg(F.min("node").alias("node"))
            .select("node", explode("ids").alias("set_id"))
            .join(sketches, "set_id")
            .groupBy("node")
            .agg(sort_array(collect_list(struct("set_id", "sketch"))).alias("sets"))
        )
        min_matches = self.min_equal_tokens

        def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, packed = batch["sets"].values.flatten()
            hashes = np.frombuffer(b"".join(packed.to_pylist()), "<u2").reshape(
                -1, N_HASHES
            )
            roots = np.arange(len(ids))
            for start, end in pairwise(batch["sets"].offsets.to_pylist()):
                leaf = hashes[start:end]
                n_matches = (leaf[:, None] == leaf).sum(axis=2, dtype=np.uint8)
                roots[start:end] = start + find_component_roots(
                    n_matches >= min_matches
                )
            yield pa.record_batch([ids.take(roots), ids], ["a", "b"])

        return map_batches(leaf_sketches.select("sets"), kernel, "a bigint, b bigint")


def _find_shared_nodes(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Return paths ending in non-singleton nodes, with each node's size and minimum set_id."""
    nodes = paths.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("set_id").alias("first_id"),
        F.min("parent_size").alias("parent_size"),
    )
    shared_nodes = scratch.keep(nodes.filter(col("size") > 1))
    prefiltered_paths = prefilter_by_keys(
        paths.drop("parent_size"), shared_nodes, "node"
    )
    return scratch.keep(prefiltered_paths.join(shared_nodes, "node"))


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edge count while preserving connected components.

    Each b and its neighbours are linked to the minimum id among them. A member of a dense cluster
    has one neighbour per node, but shares those neighbours with the other members, so about one
    edge per set remains regardless of the number of trees.
    """
    neighbours = edges.groupBy("b").agg(collect_set("a").alias("partners"))
    star = array_append("partners", col("b"))
    star_edges = neighbours.select(array_min(star), explode(star)).toDF("a", "b")
    return star_edges.filter(col("a") != col("b")).distinct()
