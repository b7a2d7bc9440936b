"""Landed cost: an item's supplier cost in the home currency, plus its expenses.

All per-item inputs other than costs are aggregated into one row, in a single shuffle by item.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_element_at,
    when,
)

from tallyard.functions.decimals import AMOUNT, coalesce_zero, extended_cost
from tallyard.operators.expenses import total_expenses
from tallyard.operators.items import primary_supplier_rows
from tallyard.operators.joins import (
    first_row_per_key,
    join_large,
    join_lookup,
    hint_shuffle_join,
)
from tallyard.operators.rates import join_rates_asof, select_price_dates
from tallyard.operators.supplier_costs import (
    SOURCE_KEY,
    get_effective_costs,
    build_supplier_cost_periods,
)
from tallyard.settings import RunSettings

_COST_COLUMNS = (
    "supplier",
    "origin_country_id",
    "currency_code",
    "net_cost",
    "exchange_rate",
    "expenses",
    "unit_cost",
)
# If an item has several candidate costs, the first in this sort order is its landed cost.
_PRECEDENCE = (
    "supplier",
    "origin_country_id",
    "unit_cost",
    "net_cost",
    "currency_code",
)
# Reasons why an effective cost cannot be used as a landed cost, in validation order.
MISSING_INPUT_REASONS = ("no_primary_supplier", "no_vat", "no_price_date", "no_rate")


@dataclass(frozen=True)
class CostingTables:
    """Input tables for the landed cost calculation."""

    item_catalog: DataFrame
    item_sources: DataFrame
    cost_history: DataFrame
    price_events: DataFrame
    fx_rates: DataFrame
    item_expenses: DataFrame


def _regional_vat(settings: RunSettings) -> Column:
    """Return a catalog row's dated VAT entries for the region. They compare by date, then rate."""
    return F.filter(
        "vat_rates",
        lambda vat: (vat.vat_region == settings.vat_region)
        & vat.active_date.isNotNull(),
    )


def vat_rate_asof(catalog: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each item's VAT rate as of the business date, breaking date ties by highest rate."""
    business_date = lit(settings.business_date)
    latest_vat = array_max(
        F.filter(_regional_vat(settings), lambda vat: vat.active_date <= business_date)
    )
    with_vat = catalog.select("item", latest_vat.alias("vat")).filter(isnotnull("vat"))
    return with_vat.select("item", "vat.active_date", "vat.vat_rate")


def _get_item_attributes(tables: CostingTables, settings: RunSettings) -> DataFrame:
    """Return one row per item: primary suppliers, expenses by supplier, price_date and vat_from."""
    vat_from = array_min(_regional_vat(settings).active_date).alias("vat_from")
    charge = struct("supplier", "expenses").alias("charge")
    attribute_dfs = [
        tables.item_catalog.select("item", vat_from),
        select_price_dates(tables.price_events, settings),
        primary_supplier_rows(tables.item_sources).select("item", "supplier"),
        total_expenses(tables.item_catalog, tables.item_expenses).select(
            "item", charge
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), attribute_dfs
    )
    return combined.groupBy("item").agg(
        F.min("vat_from").alias("vat_from"),
        F.max("price_date").alias("price_date"),
        collect_set("supplier").alias("primary_suppliers"),
        map_from_entries(collect_list("charge")).alias("charges"),
    )


def _value_candidate_costs(
    costs: DataFrame, fx_rates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compute unit_cost for supplier costs at the exchange rate of the latest price date.

    `costs` must already be joined to the result of `_get_item_attributes`.
    """
    expenses = coalesce_zero(try_element_at("charges", "supplier"))
    unit_cost = col("net_cost") * col("exchange_rate") + col("expenses")
    is_primary_supplier = array_contains(
        "primary_suppliers", col("supplier")
    ).eqNullSafe(True)
    with_expenses = costs.withColumns(
        {"expenses": expenses, "supplied": is_primary_supplier}
    )
    with_rates = join_rates_asof(
        with_expenses, fx_rates, settings, "price_date", "left"
    )
    return with_rates.withColumn("unit_cost", unit_cost.cast(AMOUNT))


def validate_costs(tables: CostingTables, settings: RunSettings) -> DataFrame:
    """Value the effective costs and add `gap`: the first missing input, or null if there is none.

    VAT is not part of the cost, but an item has no landed cost before its first VAT rate. An item
    has only a few effective costs, so the join can reuse the attributes' partitioning without skew.
    """
    effective_costs = get_effective_costs(tables.cost_history, settings)
    costs = effective_costs.join(
        hint_shuffle_join(_get_item_attributes(tables, settings)), "item", "left"
    )
    has_vat = (col("vat_from") <= lit(settings.business_date)).eqNullSafe(True)
    missing_conditions = (
        ~col("supplied"),
        ~has_vat,
        isnull("price_date"),
        isnull("rate_date"),
    )
    missing_reason = coalesce(*map(when, missing_conditions, MISSING_INPUT_REASONS))
    return _value_candidate_costs(costs, tables.fx_rates, settings).withColumn(
        "gap", missing_reason
    )


def landed_cost(tables: CostingTables, settings: RunSettings) -> DataFrame:
    """Return one landed cost per item that can be valued on the business date.

    unit_cost is computed exactly and rounded once. It is null if the cost or the rate is null.
    """
    valid_costs = validate_costs(tables, settings).filter(isnull("gap"))
    return first_row_per_key(
        valid_costs.select("item", *_COST_COLUMNS), ["item"], _PRECEDENCE
    )


def cost_outcomes(tables: CostingTables, settings: RunSettings) -> DataFrame:
    """Return one row per item with an effective cost.

    The row is the item's `landed_cost`, or else the candidate that got furthest in validation.
    """
    validated_costs = validate_costs(tables, settings).select(
        "item", "gap", *_COST_COLUMNS
    )
    remaining_checks = coalesce_zero(
        array_position(lit(list(MISSING_INPUT_REASONS[::-1])), col("gap"))
    )
    return first_row_per_key(
        validated_costs, ["item"], [remaining_checks, *_PRECEDENCE]
    )


def _candidate_periods(tables: CostingTables, settings: RunSettings) -> DataFrame:
    periods = build_supplier_cost_periods(tables.cost_history, settings)
    costs = join_lookup(periods, _get_item_attributes(tables, settings), ["item"])
    is_valid = col("supplied") & isnotnull("rate_date")
    return _value_candidate_costs(costs, tables.fx_rates, settings).filter(is_valid)


def _select_cost_per_day(periods: DataFrame, days: Column) -> DataFrame:
    """Select each item's landed cost per day in `days`, exploding periods only to covered days."""

    def is_effective_on(day: Column) -> Column:
        has_started = (col("active_date") <= day) & (col("vat_from") <= day)
        return has_started & (isnull("superseded_on") | (day < col("superseded_on")))

    daily_costs = periods.select(
        "item", explode(F.filter(days, is_effective_on)).alias("day"), *_COST_COLUMNS
    )
    return first_row_per_key(daily_costs, ["item", "day"], _PRECEDENCE)


def landed_cost_by_day(
    df: DataFrame, tables: CostingTables, settings: RunSettings
) -> DataFrame:
    """Return the `landed_cost` per item and tran_date in `df`, as if that were the business date.

    The history is valued once, not once per day. The number of calendar days bounds both an item's
    date array and the cost versions per source that are joined to it.
    """
    transaction_dates = df.groupBy("item").agg(collect_set("tran_date").alias("days"))
    versions = first_row_per_key(
        _candidate_periods(tables, settings), [*SOURCE_KEY, "active_date"], _PRECEDENCE
    )
    periods = join_lookup(versions, transaction_dates, ["item"])
    return _select_cost_per_day(periods, col("days")).withColumnRenamed(
        "day", "tran_date"
    )


def landed_cost_by_month_end(
    tables: CostingTables, settings: RunSettings, month_ends: Sequence[date]
) -> DataFrame:
    """Return each item's landed cost at each month end, with its month-over-month change."""
    days = array(*map(lit, month_ends))
    item_window = Window.partitionBy("item").orderBy("day")
    is_consecutive = lag("day").over(item_window) == date_sub(trunc("day", "month"), 1)
    change = when(is_consecutive, col("unit_cost") - lag("unit_cost").over(item_window))
    return _select_cost_per_day(_candidate_periods(tables, settings), days).select(
        "item",
        col("day").alias("month_end"),
        "supplier",
        "unit_cost",
        change.cast(AMOUNT).alias("cost_change"),
    )


def value_positions(
    positions: DataFrame, landed_costs: DataFrame, keys: Sequence[str] = ("item",)
) -> DataFrame:
    """Add unit_cost and posted_cost, the value of each position's net units.

    An item without a landed cost is valued at 0, but a landed cost that is null stays null.
    """
    costs = landed_costs.select(*keys, "unit_cost", lit(True).alias("_costed"))
    return (
        join_large(positions, costs, keys, "left")
        .withColumn("unit_cost", when(col("_costed"), col("unit_cost")).otherwise(0))
        .withColumn("posted_cost", extended_cost("net_units", "unit_cost"))
        .drop("_costed")
    )
