"""Audits of feed row eligibility and double counting in a settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.decimals import AMOUNT, sign_of
from tallyard.operators import netting
from tallyard.operators.items import HIERARCHY, flag_count
from tallyard.operators.joins import join_lookup, join_salted
from tallyard.operators.netting import BOOKED_POSITION_KEY, LOCATION_KEY, POSITION_KEY
from tallyard.sources.schemas import TRANSACTION_CONTENT_COLUMNS
from tallyard.sources.scratch import materialize


def feed_row_outcomes(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Return each feed row's count multiplier and outcome: settled or its first exclusion reason."""
    item_lookup = catalog.select(
        "item", struct(*HIERARCHY).alias("hierarchy"), flag_count().alias("n_flags")
    )
    zero_positions = (
        netting.net_positions(feed, catalog, code_rules)
        .filter(col("net_sign") == 0)
        .select(*POSITION_KEY, lit("nets_to_zero").alias("balance"))
    )
    # Apply both lookups at position level so the feed rows need only one salted join.
    join_key = struct(*POSITION_KEY).alias("position")
    counts = join_lookup(
        feed.groupBy(*POSITION_KEY).count(), item_lookup, ["item"], "left"
    )
    positions = (
        counts.join(zero_positions, list(POSITION_KEY), "left")
        .select(join_key, "*")
        .drop(*POSITION_KEY)
    )
    enriched = join_salted(
        feed.select(join_key, "*"),
        materialize(positions, "facts"),
        ["position"],
        "count",
        "tran_id",
    )
    with_rules = netting.join_code_rules(enriched, code_rules, "left")
    exclusion_reason = (
        when(isnull("hierarchy"), "unknown_item")
        .when(struct(*HIERARCHY) != col("hierarchy"), "other_hierarchy")
        .when(col("n_flags") == 0, "not_commission_item")
        .when(isnull("n_rules"), "no_rule")
        .when(~netting.has_nonzero_units().eqNullSafe(True), "no_units")
    )
    multiplier = when(exclusion_reason.isNull(), netting.count_multiplier()).otherwise(
        0
    )
    outcome = coalesce(exclusion_reason, "balance", lit("settled"))
    return with_rules.select(
        "tran_id", outcome.alias("outcome"), multiplier.alias("times_counted")
    )


def double_counting_audit(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Return positions inflated by resent rows, duplicate flags or overlapping rules.

    The deduplicated baseline uses one copy of each transaction, one flag, and each distinct rule
    weight once. Raw and deduplicated totals are computed in a single pass over the feed.
    """
    matched_feed = netting.join_code_rules(
        feed.filter(netting.has_nonzero_units()), code_rules, "semi"
    )
    transactions = matched_feed.groupBy(*TRANSACTION_CONTENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    units = col("units")
    n_copies = col("copies")
    n_flags = col("n_flags")
    totals = (
        netting.join_code_rules(transactions, code_rules)
        .groupBy(*BOOKED_POSITION_KEY)
        .agg(
            F.sum(n_copies * col("n_rules")).alias("n_rows"),
            F.sum("n_distinct_rules").alias("clean_rows"),
            F.sum(units * (n_copies * col("weight"))).alias("net_units"),
            F.sum(units * col("distinct_weight")).cast(AMOUNT).alias("clean_units"),
        )
    )
    comparison = netting.join_item_hierarchy(totals, catalog).select(
        *POSITION_KEY,
        (col("n_rows") * n_flags).alias("n_rows"),
        "clean_rows",
        (col("net_units") * n_flags).cast(AMOUNT).alias("net_units"),
        "clean_units",
    )
    return comparison.filter(col("clean_rows") < col("n_rows")).withColumns(
        {
            "excess_units": (col("net_units") - col("clean_units")).cast(AMOUNT),
            "sign_changes": sign_of("net_units") != sign_of("clean_units"),
        }
    )


def audit_sample(
    feed: DataFrame,
    catalog: DataFrame,
    code_rules: DataFrame,
    size: int = 25,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible simple random sample of eligible transactions for each location.

    Rows with the lowest seeded hashes are selected. Spark applies the limit to each input
    partition before the shuffle, so even the largest location shuffles only a few rows.
    """
    matched_feed = netting.join_code_rules(
        feed.filter(netting.has_nonzero_units()), code_rules, "semi"
    )
    position_counts = netting.join_item_hierarchy(
        matched_feed.groupBy(*BOOKED_POSITION_KEY).count(), catalog
    )
    positions = materialize(position_counts, "positions")
    population = join_salted(
        matched_feed, positions, BOOKED_POSITION_KEY, "count", "tran_id"
    )
    sample_window = Window.partitionBy(*LOCATION_KEY).orderBy(
        xxhash64(lit(seed), "tran_id"), "tran_id"
    )
    ranked = population.withColumn("draw_no", row_number().over(sample_window))
    population_sizes = positions.groupBy(*LOCATION_KEY).agg(
        F.sum("count").alias("n_population")
    )
    return (
        ranked.filter(col("draw_no") <= size)
        .join(population_sizes, list(LOCATION_KEY))
        .select(*LOCATION_KEY, "draw_no", "n_population", "tran_id", "item", "units")
    )
