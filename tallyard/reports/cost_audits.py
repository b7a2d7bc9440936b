"""Audits for missing, stale or anomalous costs in a settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyard.functions.decimals import (
    AMOUNT,
    convert_currency,
    coalesce_zero,
    per_unit,
    sum_amount,
    extended_cost,
)
from tallyard.functions.nulls import all_not_null
from tallyard.operators import costing
from tallyard.operators.costing import CostingTables
from tallyard.operators.joins import join_lookup, join_salted
from tallyard.operators.ledger import IS_POSTING
from tallyard.operators.netting import POSITION_KEY, has_nonzero_units
from tallyard.operators.quantiles import compute_lower_median
from tallyard.operators.rates import get_current_rates
from tallyard.settings import RunSettings
from tallyard.sources.scratch import Scratch


def _filter_known_costs(landed_costs: DataFrame) -> DataFrame:
    return landed_costs.filter(isnotnull("unit_cost"))


def cost_variance(open_positions: DataFrame, landed_costs: DataFrame) -> DataFrame:
    """Compare each item's transfer value at booked cost with its posted value at landed cost."""
    amount = col("net_amount")
    sign = col("net_sign")
    booked_cost = sum_amount(F.abs(amount) * sign)
    posted_cost = sum_amount(extended_cost("net_units", "unit_cost"))
    return (
        join_lookup(
            open_positions.filter(amount.isNotNull()),
            _filter_known_costs(landed_costs),
            ["item"],
        )
        .groupBy("item")
        .agg(
            count("*").alias("n_positions"),
            sum_amount("net_units").alias("net_units"),
            booked_cost.alias("booked_cost"),
            posted_cost.alias("posted_cost"),
            (posted_cost - booked_cost).cast(AMOUNT).alias("cost_gap"),
            count_if(amount * sign < 0).alias("n_opposed"),
        )
    )


def costing_gaps(
    open_positions: DataFrame, tables: CostingTables, settings: RunSettings
) -> DataFrame:
    """Return settled items without a usable landed cost, with the first missing input for each."""
    reason = coalesce(when(isnull("supplier"), "no_cost"), "gap", lit("null_cost"))
    return (
        open_positions.groupBy("item")
        .agg(
            count("*").alias("n_positions"),
            sum_amount(F.abs("net_units")).alias("abs_units"),
        )
        .join(costing.cost_outcomes(tables, settings), "item", "left")
        .filter(isnotnull("gap") | isnull("unit_cost"))
        .select("item", reason.alias("reason"), "n_positions", "abs_units")
    )


def fx_revaluation(
    open_positions: DataFrame,
    landed_costs: DataFrame,
    fx_rates: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Compare the value of settled goods at booked and current FX rates per purchase currency."""
    foreign_amount = extended_cost("net_units", "net_cost")
    exposure = (
        join_lookup(open_positions, _filter_known_costs(landed_costs), ["item"])
        .groupBy("currency_code")
        .agg(
            count("*").alias("n_positions"),
            sum_amount(foreign_amount).alias("foreign_amount"),
            sum_amount(convert_currency(foreign_amount, "exchange_rate")).alias(
                "booked_value"
            ),
        )
    )
    current_rates = get_current_rates(fx_rates, settings)
    return (
        exposure.join(current_rates, "currency_code", "left")
        .withColumn("current_value", convert_currency("foreign_amount", "current_rate"))
        .withColumn(
            "fx_difference", (col("current_value") - col("booked_value")).cast(AMOUNT)
        )
    )


def recost_postings(ledger: DataFrame, landed_costs: DataFrame) -> DataFrame:
    """Return the ledger's commission postings whose value changes at the current landed cost."""
    postings = ledger.filter(IS_POSTING).filter(all_not_null("units"))
    new_cost = extended_cost("units", "unit_cost")
    return (
        join_lookup(postings, _filter_known_costs(landed_costs), ["item"])
        .select(
            "tran_id",
            *POSITION_KEY,
            "units",
            "unit_cost",
            col("total_cost").alias("old_cost"),
            new_cost.alias("new_cost"),
            (new_cost - coalesce_zero("total_cost")).cast(AMOUNT).alias("adjustment"),
        )
        .filter(col("adjustment") != 0)
    )


def unit_cost_outliers(
    feed: DataFrame, scratch: Scratch, min_rows: int = 10, max_deviations: int = 6
) -> DataFrame:
    """Return transactions whose unit cost is an outlier relative to the item's median.

    An outlier deviates by more than `max_deviations` times the median absolute deviation (MAD)
    and by more than half the median, which avoids false positives for near-constant costs. Both
    medians are exact and are computed from each item's cost histogram rather than its raw rows.
    """
    unit_costs = feed.filter(
        isnotnull("item") & isnotnull("total_cost") & has_nonzero_units()
    ).select("tran_id", "item", per_unit("total_cost", "units").alias("unit_cost"))
    histogram = scratch.keep(unit_costs.groupBy("item", "unit_cost").count())
    item_counts = histogram.groupBy("item").agg(F.sum("count").alias("n_rows"))
    medians = scratch.keep(
        compute_lower_median(
            histogram, "item", "unit_cost", "count", "median_cost"
        ).join(item_counts.filter(col("n_rows") >= min_rows), "item")
    )
    deviation = F.abs(col("unit_cost") - col("median_cost")).cast(AMOUNT)
    deviations = join_lookup(histogram, medians, ["item"]).withColumn(
        "deviation", deviation
    )
    mads = compute_lower_median(deviations, "item", "deviation", "count", "mad")
    item_stats = scratch.keep(medians.join(mads, "item"))

    is_outlier = (deviation > col("mad") * max_deviations) & (
        deviation * 2 > F.abs("median_cost")
    )
    outliers = join_salted(
        unit_costs, item_stats, ["item"], size="n_rows", spread_by="tran_id"
    ).filter(is_outlier)
    return outliers.select("tran_id", "item", "unit_cost", "median_cost", "mad")
