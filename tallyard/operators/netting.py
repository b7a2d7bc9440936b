"""Select commission-eligible transactions and net them per location and item.

A transaction is counted once per combination of a commission flag on its item and a rule for its
code, so duplicate flags and overlapping rules count it multiple times. Flags and rules are
pre-aggregated into multipliers to avoid join fan-out on the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    sum_distinct,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import AMOUNT, coalesce_zero, sign_of
from tallyard.operators.items import HIERARCHY, commission_items
from tallyard.operators.joins import add_up, join_large, join_auto_salted, join_salted
from tallyard.operators.numbering import number_rows

LOCATION_KEY = ("loc", "loc_type")
POSITION_KEY = (*LOCATION_KEY, "item")
BOOKED_POSITION_KEY = (*POSITION_KEY, *HIERARCHY)
NETTED_COLUMNS = (*BOOKED_POSITION_KEY, "tran_code", "gl_ref_no", "units", "total_cost")
NET_MEASURES = ("n_rows", "net_units", "net_amount", "net_sign")


def has_nonzero_units() -> Column:
    """Return a predicate for nonzero units. Null units evaluate to null, so filters drop them."""
    return col("units") != 0


def _reason_join_key(code_col: str, reason_col: str) -> Column:
    """Return the reason used to join rules to transactions; null except for adjustments."""
    return when(col(code_col) == codes.ADJUSTMENT, col(reason_col))


def aggregate_rule_weights(code_rules: DataFrame) -> DataFrame:
    """Aggregate commission rules to one row per rule_code and rule_reason.

    A rule's weight is +1 for "+", -1 for "-" and 0 otherwise. n_rules is the rule count and weight
    is the sum of weights; n_distinct_rules and distinct_weight count and sum the distinct weights.
    """
    sign = col("commission_sign")
    rules = code_rules.filter(col("commission_ind") == codes.YES).select(
        col("code").alias("rule_code"),
        _reason_join_key("code", "reason").alias("rule_reason"),
        when(sign == "+", 1).when(sign == "-", -1).otherwise(0).alias("weight"),
    )
    return rules.groupBy("rule_code", "rule_reason").agg(
        count("*").alias("n_rules"),
        F.sum("weight").cast("int").alias("weight"),
        count_distinct("weight").alias("n_distinct_rules"),
        sum_distinct("weight").cast("int").alias("distinct_weight"),
    )


def join_code_rules(
    transactions: DataFrame, code_rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join transactions to `aggregate_rule_weights` on code and a null-safe reason match."""
    code_matches = col("tran_code") == col("rule_code")
    reason_matches = _reason_join_key("tran_code", "gl_ref_no").eqNullSafe(
        col("rule_reason")
    )
    joined = transactions.join(
        aggregate_rule_weights(code_rules), code_matches & reason_matches, how
    )
    return joined.drop("rule_code", "rule_reason")


def join_item_hierarchy(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows of commission items booked under their current hierarchy, and add n_flags."""
    return join_large(df, commission_items(catalog), ["item", *HIERARCHY])


def eligible_transactions(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Return each eligible feed row once, with its flag and rule multipliers."""
    with_rules = join_code_rules(feed.filter(has_nonzero_units()), code_rules)
    return join_auto_salted(
        with_rules, commission_items(catalog), ["item", *HIERARCHY], "tran_id"
    )


def get_position_transactions(
    positions: DataFrame, feed: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Join eligible feed rows to their positions from `compute_booked_positions`.

    The positions are read more than once, so they should come from a materialized table.
    """
    transactions = feed.select("tran_id", *NETTED_COLUMNS).filter(has_nonzero_units())
    with_rules = join_code_rules(transactions, code_rules)
    return join_salted(
        with_rules,
        positions,
        BOOKED_POSITION_KEY,
        "n_rows",
        spread_by="tran_id",
        large=True,
    )


def count_multiplier() -> Column:
    """Return the number of times an eligible transaction is counted."""
    return col("n_rules") * col("n_flags")


def add_signed_measures(transactions: DataFrame) -> DataFrame:
    """Add signed_units and signed_cost, each transaction's contribution to its position."""
    weight = col("weight") * col("n_flags")
    return transactions.withColumns(
        {
            "signed_units": (col("units") * weight).cast(AMOUNT),
            "signed_cost": (col("total_cost") * weight).cast(AMOUNT),
        }
    )


def explode_by_multiplier(transactions: DataFrame) -> DataFrame:
    """Explode each eligible transaction into `count_multiplier` rows, numbered by count_no."""
    return transactions.withColumn(
        "count_no", explode(sequence(lit(1), count_multiplier()))
    )


def aggregate_booked_totals(
    feed: DataFrame, code_rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rule-weighted totals per position and booked hierarchy (netting step 1).

    Pre-aggregating reduces the feed, especially for hot items, before any shuffle by item.
    Supports streaming DataFrames.
    """
    with_rules = join_code_rules(feed.filter(has_nonzero_units()), code_rules)
    return with_rules.groupBy(*BOOKED_POSITION_KEY, *by).agg(
        F.sum("n_rules").alias("n_rows"),
        F.sum(col("units") * col("weight")).alias("net_units"),
        F.sum(col("total_cost") * col("weight")).alias("net_amount"),
    )


def apply_item_flags(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter totals to commission items and multiply them by the flag count (netting step 2)."""
    n_flags = col("n_flags")
    return join_item_hierarchy(totals, catalog).withColumns(
        {
            "n_rows": col("n_rows") * n_flags,
            "net_units": (col("net_units") * n_flags).cast(AMOUNT),
            "net_amount": (col("net_amount") * n_flags).cast(AMOUNT),
            "net_sign": sign_of("net_units"),
        }
    )


def compute_booked_positions(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute net positions, retaining the item hierarchy and n_flags for downstream steps."""
    return apply_item_flags(aggregate_booked_totals(feed, code_rules, by), catalog)


def net_positions(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the signed quantity and amount, grouped by position and the feed columns in `by`.

    Positions that net to zero are kept. net_sign depends only on the units, even if the amount
    has the opposite sign. net_amount is null only if all costs are null.
    """
    return compute_booked_positions(feed, catalog, code_rules, by).select(
        *POSITION_KEY, *by, *NET_MEASURES
    )


def filter_open_positions(positions: DataFrame) -> DataFrame:
    """Return positions with nonzero net units to settle."""
    return positions.filter(col("net_sign") != 0)


def stage_transactions(
    positions: DataFrame, feed: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Explode transactions by multiplier, adding position net values and a per-position row_no."""
    exploded = explode_by_multiplier(
        get_position_transactions(positions, feed, code_rules)
    )
    return number_rows(
        exploded, POSITION_KEY, ["tran_id", "count_no"], "n_rows", "row_no"
    ).select(
        "tran_id",
        *POSITION_KEY,
        F.abs("net_amount").alias("abs_cost"),
        F.abs("net_units").alias("abs_units"),
        "net_sign",
        "row_no",
    )


def representative_rows(staged: DataFrame) -> DataFrame:
    """Select the first staged row of each position."""
    return staged.filter(col("row_no") == 1).drop("row_no")


def merge_positions(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Add an incremental load from `net_positions` to the stored position totals."""
    merged = add_up(stored.drop("net_sign"), load, POSITION_KEY)
    return merged.withColumn("net_sign", sign_of("net_units"))


def compute_position_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return every merged position with its change type and the delta left to settle.

    Args:
        stored: Positions before the merge.
        merged: Positions after the merge. Those updated by the load have a higher n_rows.
    """
    net_values = struct("net_units", "net_amount", "net_sign")
    joined = stored.select(
        *POSITION_KEY, net_values.alias("old"), col("n_rows").alias("old_rows")
    ).join(
        merged.select(*POSITION_KEY, net_values.alias("now"), "n_rows"),
        list(POSITION_KEY),
        "right",
    )
    is_unchanged = col("n_rows") == col("old_rows")
    change_kind = (
        when(isnull("old"), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    units_before = coalesce_zero("old.net_units")
    return joined.select(
        *POSITION_KEY,
        change_kind.alias("change_kind"),
        units_before.alias("units_before"),
        (col("now.net_units") - units_before).cast(AMOUNT).alias("units_delta"),
        "now.*",
        (coalesce_zero("old.net_sign") * col("now.net_sign") < 0).alias("flipped"),
    )
