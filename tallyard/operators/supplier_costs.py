"""As-of lookups and validity periods over the effective-dated purchase cost history.

Window functions here only run over one row per date, so window partition size is bounded by the
number of dates, regardless of how many rows an item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import convert_currency
from tallyard.functions.nulls import all_not_null, nulls_last
from tallyard.operators.joins import first_row_per_key, join_lookup
from tallyard.operators.rates import join_rates_asof
from tallyard.settings import RunSettings

SOURCE_KEY = ("item", "supplier", "origin_country_id")
PRICE_COLUMNS = ("net_cost", "currency_code")


def _is_primary() -> Column:
    return col("primary_supp_country_ind").eqNullSafe(codes.YES)


def _filter_costing_location(
    cost_history: DataFrame, settings: RunSettings
) -> DataFrame:
    return cost_history.filter(col("loc") == settings.costing_location)


def _filter_active_costs(cost_history: DataFrame, settings: RunSettings) -> DataFrame:
    is_active = col("active_date") <= lit(settings.business_date)
    return _filter_costing_location(cost_history, settings).filter(is_active)


def supplier_cost_asof(cost_history: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the primary costs effective on the business date, including ties and duplicates.

    A source's latest date is computed over both primary and non-primary rows. If no row on that
    date is primary, the source is no longer primary and does not fall back to older costs.
    """
    active_costs = _filter_active_costs(cost_history, settings)
    latest_dates = active_costs.groupBy(*SOURCE_KEY).agg(
        F.max("active_date").alias("active_date")
    )
    effective_costs = join_lookup(
        active_costs.filter(_is_primary()),
        latest_dates,
        [*SOURCE_KEY, "active_date"],
        "semi",
    )
    return effective_costs.select(*SOURCE_KEY, "active_date", *PRICE_COLUMNS)


def get_effective_costs(cost_history: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the distinct prices of `supplier_cost_asof`, using a single scan and no join."""
    primary_prices = collect_set(when(_is_primary(), struct(*PRICE_COLUMNS))).alias(
        "prices"
    )
    versions = (
        _filter_active_costs(cost_history, settings)
        .groupBy(*SOURCE_KEY, "active_date")
        .agg(primary_prices)
    )
    latest_prices = versions.groupBy(*SOURCE_KEY).agg(
        max_by("prices", "active_date").alias("prices")
    )
    return latest_prices.select(*SOURCE_KEY, inline("prices"))


def build_supplier_cost_periods(
    cost_history: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build validity periods that apply the `supplier_cost_asof` rules to every date.

    Each cost is effective from active_date (inclusive) to superseded_on (exclusive), which is
    null for a source's latest date.
    """
    costs = _filter_costing_location(cost_history, settings)
    version_key = [*SOURCE_KEY, "active_date"]
    next_date = lead("active_date").over(
        Window.partitionBy(*SOURCE_KEY).orderBy("active_date")
    )
    versions = (
        costs.select(*version_key).distinct().withColumn("superseded_on", next_date)
    )
    return join_lookup(
        costs.filter(_is_primary()).select(*version_key, *PRICE_COLUMNS),
        versions,
        version_key,
    )


def current_costs(cost_changes: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the latest active cost per source, whether or not it is primary.

    Ties prefer the primary row, then the lowest cost. The input may be unordered or streaming.
    """
    active_changes = _filter_active_costs(cost_changes, settings).select(
        *SOURCE_KEY, "active_date", *PRICE_COLUMNS, _is_primary().alias("is_primary")
    )
    return first_row_per_key(
        active_changes,
        SOURCE_KEY,
        [-unix_date("active_date"), ~col("is_primary"), *PRICE_COLUMNS],
    )


def build_cost_validity_periods(cost_history: DataFrame) -> DataFrame:
    """Compact each source's costs at each location into periods without gaps or overlaps."""
    series_key = [*SOURCE_KEY, "loc"]
    version_key = [*series_key, "active_date"]
    daily_costs = first_row_per_key(
        cost_history.select(*version_key, *PRICE_COLUMNS), version_key, PRICE_COLUMNS
    )

    date_window = Window.partitionBy(*series_key).orderBy("active_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = struct(*PRICE_COLUMNS)
    period_starts = daily_costs.withColumns(
        {
            "date_no": row_number().over(date_window),
            "end_no": count("*").over(unbounded_window) + 1,
            "unchanged": price.eqNullSafe(lag(price).over(date_window)),
        }
    ).filter(~col("unchanged"))
    return period_starts.select(
        *series_key,
        col("active_date").alias("valid_from"),
        date_sub(lead("active_date").over(date_window), 1).alias("valid_to"),
        *PRICE_COLUMNS,
        (coalesce(lead("date_no").over(date_window), "end_no") - col("date_no")).alias(
            "n_dates"
        ),
    )


def _lookup_costs_asof(item_dates: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the latest cost on or before the date for each distinct item and tran_date.

    Lookup dates and cost changes are unioned into one timeline per item, and the cost is
    forward-filled. This avoids a range join of each date against every cost version.
    """
    cost_changes = costs.select(
        "item",
        col("active_date").alias("tran_date"),
        struct("supplier", col("active_date").alias("cost_date"), *PRICE_COLUMNS).alias(
            "cost"
        ),
        nulls_last("supplier", "origin_country_id", *PRICE_COLUMNS).alias("precedence"),
    )
    timeline = (
        cost_changes.unionByName(item_dates.distinct(), allowMissingColumns=True)
        .groupBy("item", "tran_date")
        .agg(
            min_by("cost", "precedence").alias("cost"),
            F.max(isnull("cost")).alias("asked"),
        )
    )
    date_window = Window.partitionBy("item").orderBy("tran_date")
    forward_filled = timeline.withColumn(
        "cost", last("cost", ignorenulls=True).over(date_window)
    )
    return forward_filled.filter(col("asked") & isnotnull("cost")).select(
        "item", "tran_date", "cost.*"
    )


def transaction_cost_asof(
    feed: DataFrame, cost_history: DataFrame, fx_rates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Price each transaction using the primary cost and exchange rate as of its tran_date."""
    join_keys = ["item", "tran_date"]
    primary_costs = _filter_costing_location(cost_history, settings).filter(
        _is_primary()
    )
    costs = _lookup_costs_asof(
        feed.select(*join_keys).filter(all_not_null(*join_keys)), primary_costs
    )
    prices = join_rates_asof(costs, fx_rates, settings, "tran_date", "left")
    prices = prices.drop("rate_date").withColumn(
        "home_cost", convert_currency("net_cost", "exchange_rate")
    )
    return join_lookup(
        feed.select("tran_id", *join_keys), prices, join_keys, "left"
    ).drop(*join_keys)
