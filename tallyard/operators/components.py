"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

In each pass every node merges into the node with the lowest hash within a few links of it. That
shrinks the graph by a constant factor, so even a long chain takes only a logarithmic number of
passes. A hub's neighbours only ever meet in aggregates and splittable joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyard.operators.joins import join_lookup
from tallyard.sources.scratch import Scratch

# With a reach of one link, a hub would absorb only some of its neighbours in each pass.
_MAX_HOPS = 3


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every node of the links (a, b) a label that it shares with exactly its component."""
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        merges.append(scratch.keep(_find_merge_targets(links, seed=len(merges))))
        links = scratch.keep(_contract_edges(links, merges[-1]))

    labels = merges.pop()
    for merged in reversed(merges):
        labels = join_lookup(
            merged, labels.toDF("label", "final"), ["label"], "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return labels


def _find_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """For each node, the label of the best-ranked node within reach, which may be itself."""
    ends = explode(array("a", "b"))
    neighbours = links.withColumn("node", ends).select("node", ends.alias("neighbour"))
    rank = xxhash64(lit(seed), "neighbour").alias("rank")
    offers = neighbours.withColumn(
        "target", struct(rank, col("neighbour").alias("label"))
    )
    for _ in range(_MAX_HOPS - 1):
        known = offers.groupBy("node").agg(F.min("target")).toDF("neighbour", "target")
        offers = join_lookup(neighbours, known, ["neighbour"])
    return offers.groupBy("node").agg(F.min("target")["label"].alias("label"))


def _contract_edges(links: DataFrame, merged: DataFrame) -> DataFrame:
    """The distinct links that remain between different merged nodes."""
    for end in ("a", "b"):
        links = join_lookup(links, merged.toDF(end, f"new_{end}"), [end])
    ends = ("new_a", "new_b")
    between = links.filter(col("new_a") != col("new_b"))
    return between.select(
        least(*ends).alias("a"), greatest(*ends).alias("b")
    ).distinct()
