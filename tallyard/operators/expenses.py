"""Per-unit expenses, such as duty, freight and fees, that are added to a supplier's cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    transform,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import QUANTITY, UNROUNDED
from tallyard.operators.joins import join_large

# The expense codes that make up each bucket. Any other code, MCDTY included, is not counted.
BUCKETS = {
    "est_dty": ("NCDTY",),
    "est_exc": ("MCEXC", "NCEXC"),
    "est_exp": ("MCEXP", "NCEXP"),
    "est_own": ("MCOWT", "NCOWT"),
    "est_ots": ("MCOTS", "NCOTS"),
    "est_trans_c": ("MCTRANS_C", "NCTRANS_C"),
    "est_pkg": ("MCPKG", "NCPKG"),
    "est_gst": ("MCGST", "NCGST"),
    "est_otr": ("MCOTR", "NCOTR"),
    "est_ambalaza_c": ("MCAMBALAZA_C", "NCAMBALAZA_C"),
    "est_import_t": ("MCIMPORT_T", "NCIMPORT_T"),
    "est_fee1": ("MCFEE1", "NCFEE1"),
    "est_fee2": ("MCFEE2", "NCFEE2"),
}
COUNTED_CODES = [code for bucket in BUCKETS.values() for code in bucket]


def explode_packs(catalog: DataFrame) -> DataFrame:
    """Map each expense-eligible item to the items (exp_item) whose expenses apply to it.

    A buyer pack maps to its direct components, and any other item to itself. The flag is part of
    the deduplication key, so a pack whose attributes produce both flag values lists each
    component twice and is charged twice.
    """
    is_pack = col("pack_type").eqNullSafe(codes.BUYER_PACK)

    def derive_flag(attribute: Column) -> Column:
        is_flagged = ~is_pack | attribute["uda_value"].isin(
            *codes.FLAGGED_ATTRIBUTE_VALUES
        )
        return when(is_flagged, codes.YES).otherwise(codes.NO)

    # An item has one catalog row, so its arrays can be deduplicated without a shuffle.
    expense_attributes = F.filter(
        "item_attributes", lambda attr: attr.uda_id == codes.EXPENSE_ATTRIBUTE
    )
    return (
        catalog.withColumn(
            "flag", explode(array_distinct(transform(expense_attributes, derive_flag)))
        )
        .withColumn(
            "part", explode_outer(when(is_pack, array_distinct("pack_components")))
        )
        .select(
            "item",
            when(is_pack, col("part.item")).otherwise(col("item")).alias("exp_item"),
            when(is_pack, col("part.pack_qty"))
            .otherwise(1)
            .cast(QUANTITY)
            .alias("pack_qty"),
            "flag",
        )
    )


def _join_component_expenses(
    catalog: DataFrame, expenses: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join each `explode_packs` row to its exp_item's expense totals, one row per supplier.

    Pre-aggregating avoids a per-expense join fan-out for components used in many packs.
    """
    unit_expenses = expenses.groupBy(col("item").alias("exp_item"), "supplier").agg(
        *agg_exprs
    )
    return join_large(explode_packs(catalog), unit_expenses, ["exp_item"])


def expense_buckets(catalog: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sum expenses per item and supplier into one unrounded column per bucket.

    An expense adds its value times the quantity to its own bucket and 0 to all others. A bucket
    is therefore null only if it contains all of the expenses and each has a null value or quantity.
    """
    unit_aggs, total_aggs = [], []
    for name, expense_codes in BUCKETS.items():
        in_bucket = col("expense_code").isin(*expense_codes).eqNullSafe(True)
        unit_aggs.append(
            F.sum(when(in_bucket, col("est_exp_value")).otherwise(0)).alias(name)
        )
        unit_aggs.append(F.max(when(~in_bucket, 0)).alias(f"{name}_from_others"))
        charge = coalesce(col(name) * col("pack_qty"), f"{name}_from_others")
        total_aggs.append(F.sum(charge).cast(UNROUNDED).alias(name))
    return (
        _join_component_expenses(catalog, expenses, *unit_aggs)
        .groupBy("item", "supplier")
        .agg(*total_aggs)
    )


def total_expenses(catalog: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return the total of all `expense_buckets` per item and supplier without computing each."""
    counted_expenses = expenses.filter(col("expense_code").isin(COUNTED_CODES))
    return (
        _join_component_expenses(
            catalog, counted_expenses, F.sum("est_exp_value").alias("per_unit")
        )
        .groupBy("item", "supplier")
        .agg(F.sum(col("per_unit") * col("pack_qty")).cast(UNROUNDED).alias("expenses"))
    )
