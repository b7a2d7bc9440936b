"""Graph operations on packs and their components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import UNROUNDED, coalesce_zero, sum_or_zero
from tallyard.operators.components import connected_components
from tallyard.operators.joins import join_lookup
from tallyard.operators.netting import LOCATION_KEY
from tallyard.sources.scratch import Scratch

# Cycle detection does not expand packs whose out-degree (nested pack count) exceeds this limit.
_WIDEST_SHORTCUT = 32


def get_pack_edges(catalog: DataFrame) -> DataFrame:
    """Return the distinct, non-null (pack_no, component, pack_qty) edges of buyer packs."""
    packs = catalog.filter(col("pack_type") == codes.BUYER_PACK)
    edges = packs.select(col("item").alias("pack_no"), inline("pack_components"))
    return edges.withColumnRenamed("item", "component").dropna().distinct()


def compute_component_movements(
    open_positions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute net movements per location and component, expanding buyer packs by one level."""
    edges = get_pack_edges(catalog).withColumnRenamed("pack_no", "item")
    direct_units = sum_or_zero(when(isnull("component"), col("net_units")))
    pack_units = coalesce_zero(F.sum(col("net_units") * col("pack_qty"))).cast(
        UNROUNDED
    )
    return (
        join_lookup(open_positions, edges, ["item"], "left")
        .groupBy(*LOCATION_KEY, coalesce("component", "item").alias("item"))
        .agg(direct_units.alias("direct_units"), pack_units.alias("pack_units"))
        .withColumn(
            "total_units", (col("direct_units") + col("pack_units")).cast(UNROUNDED)
        )
    )


def nested_pack_explosion(catalog: DataFrame, scratch: Scratch) -> DataFrame:
    """Expand buyer packs to their leaf items; a pack that reaches a cycle gets one cyclic row.

    Cyclic packs are detected first, ignoring quantities. For the rest, each iteration replaces
    every nested pack with its current expansion, doubling the depth covered. Fully expanded packs
    are set aside and not materialized again.
    """
    edges = get_pack_edges(catalog)
    packs = edges.select(col("pack_no").alias("component"), lit(True).alias("nested"))
    initial_paths = join_lookup(edges, packs.distinct(), ["component"], "left").select(
        "pack_no",
        "component",
        isnotnull("nested").alias("nested"),
        col("pack_qty").cast("double").alias("qty"),
        lit(1).alias("depth"),
    )
    direct_paths = scratch.keep(_merge_paths(initial_paths))
    cyclic_packs = _find_cyclic_packs(
        direct_paths.filter("nested").select("pack_no", "component"), scratch
    )

    paths = join_lookup(direct_paths, cyclic_packs, ["pack_no"], "anti")
    resolved = []
    while not (
        pending_packs := paths.filter("nested").select("pack_no").distinct()
    ).isEmpty():
        all_paths = reduce(DataFrame.unionByName, resolved, paths)
        resolved.append(join_lookup(paths, pending_packs, ["pack_no"], "anti"))
        unresolved = join_lookup(paths, pending_packs, ["pack_no"], "semi")
        paths = scratch.keep(_expand_nested_packs(unresolved, all_paths))

    leaves = reduce(DataFrame.unionByName, resolved, paths).select(
        "pack_no",
        col("component").alias("leaf_item"),
        col("qty").alias("total_qty"),
        "depth",
        lit(False).alias("cyclic"),
    )
    return leaves.unionByName(
        cyclic_packs.withColumn("cyclic", lit(True)), allowMissingColumns=True
    )


def _find_cyclic_packs(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find packs that are part of a cycle or can reach one, using path doubling.

    Each iteration replaces an edge with edges to its target's successors, which drops edges to
    sink nodes. Edges to a pack with a high out-degree are left as is until that pack becomes a sink;
    otherwise overlapping cycles would produce a complete graph. The search has converged once
    an iteration passes in which no pack loses its last edge.
    """
    out_degrees = edges.groupBy("pack_no").count()
    prev_count = None
    while (pack_count := out_degrees.count()) not in (0, prev_count):
        hubs = out_degrees.filter(col("count") > _WIDEST_SHORTCUT).select("pack_no")
        next_hops = join_lookup(edges, hubs, ["pack_no"], "anti").union(
            hubs.select("*", "pack_no")
        )
        extended = join_lookup(
            edges, next_hops.toDF("component", "inner"), ["component"]
        )
        edges = scratch.keep(
            extended.select("pack_no", col("inner").alias("component")).distinct()
        )
        out_degrees = edges.groupBy("pack_no").count()
        prev_count = pack_count
    return out_degrees.select("pack_no")


def _merge_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("pack_no", "component", "nested").agg(
        F.sum("qty").alias("qty"), F.max("depth").alias("depth")
    )


def _expand_nested_packs(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    child_paths = all_paths.select(
        col("pack_no").alias("component"),
        struct("component", "nested", "qty", "depth").alias("inner"),
    )
    expanded = join_lookup(paths.filter("nested"), child_paths, ["component"]).select(
        "pack_no",
        "inner.component",
        "inner.nested",
        (col("qty") * col("inner.qty")).alias("qty"),
        (col("depth") + col("inner.depth")).alias("depth"),
    )
    return _merge_paths(paths.filter(~col("nested")).unionByName(expanded))


def pack_families(catalog: DataFrame, scratch: Scratch) -> DataFrame:
    """Group all items and components into families: connected components over all pack types."""
    raw_edges = catalog.select(
        col("item").alias("a"), explode("pack_components.item").alias("b")
    )
    edges = raw_edges.dropna()
    nodes = catalog.select("item").union(edges.select("b")).distinct()
    labels = connected_components(edges, scratch).withColumnRenamed("node", "item")
    members = scratch.keep(
        nodes.join(labels, "item", "left").withColumn(
            "label", coalesce("label", "item")
        )
    )
    families = members.groupBy("label").agg(
        F.min("item").alias("family_id"), count("*").alias("family_size")
    )
    return join_lookup(members, families, ["label"]).drop("label")
