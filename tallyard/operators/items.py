"""Item lookups and filters based on the item master and the supplier list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero
from tallyard.operators.joins import join_large

HIERARCHY = ("dept", "item_class", "subclass")


def flag_count() -> Column:
    """Count the flags that mark a catalog row as a commission item."""
    return coalesce_zero(
        array_size(F.filter("comm_flags", lambda flag: flag == codes.YES))
    )


def commission_items(catalog: DataFrame) -> DataFrame:
    """Return the items sold on commission, with their hierarchy and n_flags."""
    with_flag_counts = catalog.select("item", *HIERARCHY, flag_count().alias("n_flags"))
    return with_flag_counts.filter(col("n_flags") > 0)


def filter_commission_items(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to commission items without duplicating rows, regardless of the booked hierarchy."""
    return join_large(df, commission_items(catalog).select("item"), ["item"], "semi")


def attach_item_hierarchy(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the item hierarchy columns, which are null for items missing from the catalog."""
    return join_large(df, catalog.select("item", *HIERARCHY), ["item"], "left")


def _in_primary_country() -> Column:
    return col("primary_country_ind") == codes.YES


def primary_supplier_rows(sources: DataFrame) -> DataFrame:
    """Return the sources of primary suppliers in any country. An item can have several, or none."""
    return sources.filter(col("primary_supp_ind") == codes.YES)


def primary_sources(sources: DataFrame) -> DataFrame:
    """Return sources with both a primary supplier and country; each produces a transfer line."""
    return primary_supplier_rows(sources).filter(_in_primary_country())


def filter_with_primary_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the rows whose item has a primary source."""
    return join_large(
        df, primary_sources(sources).select("item").distinct(), ["item"], "semi"
    )


def filter_missing_primary_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the rows whose item is null or has no primary source."""
    return join_large(
        df, primary_sources(sources).select("item").distinct(), ["item"], "anti"
    )


def summarise_primary_sources(sources: DataFrame) -> DataFrame:
    """Return one row per item with a primary supplier, even if several sources are marked primary.

    supplier_id is the lowest of the item's n_suppliers primary suppliers, and supp_pack_size comes
    from the first of its n_sources `primary_sources`, ordered by supplier and origin country.
    """
    source_order = when(_in_primary_country(), struct("supplier", "origin_country_id"))
    return (
        primary_supplier_rows(sources)
        .groupBy("item")
        .agg(
            F.min("supplier").alias("supplier_id"),
            count_distinct("supplier").alias("n_suppliers"),
            count_if(_in_primary_country()).alias("n_sources"),
            min_by("supp_pack_size", source_order).alias("supp_pack_size"),
        )
    )


def attach_primary_supplier(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add supplier_id (null without a primary supplier) and n_sources (0 without a source)."""
    source_summary = summarise_primary_sources(sources).select(
        "item", "supplier_id", "n_sources"
    )
    return join_large(df, source_summary, ["item"], "left").withColumn(
        "n_sources", coalesce_zero("n_sources")
    )


def primary_pack_size(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join to each item's primary sources; unmatched rows drop, multiple matches fan out."""
    pack_sizes = primary_sources(sources).drop(
        "primary_supp_ind", "primary_country_ind"
    )
    return join_large(df, pack_sizes, ["item"])


def item_primary_source(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join every catalog item and its hierarchy to `summarise_primary_sources`."""
    joined = catalog.select("item", *HIERARCHY).join(
        summarise_primary_sources(sources), "item", "left"
    )
    return joined.fillna(0, ["n_suppliers", "n_sources"])
