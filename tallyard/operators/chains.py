"""Resolve parent-child chains of transfers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyard.functions.decimals import coalesce_zero
from tallyard.operators.joins import join_lookup
from tallyard.sources.scratch import Scratch


def transfer_chain_roots(headers: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each transfer's root and classify its chain as complete, broken or a cycle.

    Uses pointer jumping: each unresolved path is extended by the path of its next transfer, so
    the distance covered doubles every iteration. If an iteration resolves no paths, the remaining
    ones all lead into cycles. Resolved paths are not rewritten.
    """
    paths = headers.select(
        "tsf_no",
        struct(
            col("tsf_no").alias("root_no"), col("from_loc").alias("origin_loc")
        ).alias("reached"),
        lit(0).cast("bigint").alias("hops"),
        col("tsf_parent_no").alias("next_no"),
        when(isnull("tsf_parent_no"), "complete").alias("chain_state"),
    )
    is_resolved = isnotnull("chain_state")
    resolved_paths, prev_unresolved = [], None
    while (n_unresolved := paths.filter(~is_resolved).count()) not in (
        0,
        prev_unresolved,
    ):
        all_paths = reduce(DataFrame.unionByName, resolved_paths, paths)
        resolved_paths.append(paths.filter(is_resolved))
        paths = scratch.keep(_jump_pointers(paths.filter(~is_resolved), all_paths))
        prev_unresolved = n_unresolved

    return reduce(DataFrame.unionByName, resolved_paths, paths).select(
        "tsf_no",
        when(is_resolved, col("reached.root_no")).alias("root_no"),
        when(is_resolved, col("reached.origin_loc")).alias("origin_loc"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        coalesce("chain_state", lit("cycle")).alias("chain_state"),
    )


def _jump_pointers(unresolved_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_paths = all_paths.select(
        col("tsf_no").alias("next_no"), struct("*").alias("onward")
    )
    state = when(isnull("onward"), "broken").otherwise(col("onward.chain_state"))
    return join_lookup(unresolved_paths, next_paths, ["next_no"], "left").select(
        "tsf_no",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + coalesce_zero(col("onward.hops") + 1)).alias("hops"),
        col("onward.next_no").alias("next_no"),
        state.alias("chain_state"),
    )
