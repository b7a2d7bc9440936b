"""Home currency exchange rates and the price dates used to look them up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    month,
    sequence,
    year,
)

from tallyard import codes
from tallyard.settings import RunSettings


def select_price_dates(price_events: DataFrame, settings: RunSettings) -> DataFrame:
    """Select the item and price_date of each price-setting event at the costing location."""
    location_events = price_events.filter(col("loc") == settings.costing_location)
    price_setting_events = location_events.filter(
        col("tran_type").isin(*codes.PRICE_SETTING_EVENTS)
    )
    return price_setting_events.select("item", col("action_date").alias("price_date"))


def get_latest_price_dates(price_events: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each item's latest price date at the costing location, including future dates."""
    latest_date = F.max("price_date").alias("price_date")
    return select_price_dates(price_events, settings).groupBy("item").agg(latest_date)


def get_home_currency_rates(fx_rates: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the highest rate into the home currency per currency_code and rate_date.

    Dates with only null rates are kept so that lookups never fall back to an older rate.
    """
    valid_rates = fx_rates.filter(
        (col("exchange_type") == codes.CONSOLIDATION_RATE)
        & (col("to_currency") == settings.home_currency)
        & isnotnull("effective_date")
    )
    # Partition by currency: each has only about one row per day, and later steps use the same key.
    column_mapping = {"from_currency": "currency_code", "effective_date": "rate_date"}
    renamed = valid_rates.withColumnsRenamed(column_mapping)
    daily_groups = renamed.repartition("currency_code").groupBy(
        "currency_code", "rate_date"
    )
    return daily_groups.agg(F.max("exchange_rate").alias("exchange_rate"))


def get_current_rates(fx_rates: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each currency's current_rate into the home currency as of the business date."""
    return (
        get_home_currency_rates(fx_rates, settings)
        .filter(col("rate_date") <= lit(settings.business_date))
        .groupBy("currency_code")
        .agg(max_by("exchange_rate", "rate_date").alias("current_rate"))
    )


def join_rates_asof(
    df: DataFrame,
    fx_rates: DataFrame,
    settings: RunSettings,
    date_col: str,
    how: str = "inner",
    every_currency: bool = False,
) -> DataFrame:
    """Add rate_date and exchange_rate from `get_home_currency_rates` as of each row's `date_col`.

    Each rate is exploded into the months it covers. This turns the range join into an equi-join
    that compares a row with only one month of rates, regardless of history length. Later months
    are capped at the business date's month, which bounds the explosion of open-ended rates.

    Args:
        every_currency: Join each row to the rates of all currencies, adding their currency_code,
            instead of matching on the row's own currency_code.
    """

    def to_month_index(column: str) -> Column:
        capped_date = least(column, lit(settings.business_date))
        return year(capped_date) * 12 + month(capped_date)

    next_date = lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    months = sequence(to_month_index("rate_date"), to_month_index("_next_date"))
    rate_periods = get_home_currency_rates(fx_rates, settings).withColumn(
        "_next_date", next_date
    )
    rates_by_month = rate_periods.withColumn("_rate_month", explode(months))

    asof_date = col(date_col)
    join_condition = (
        (to_month_index(date_col) == col("_rate_month"))
        & (col("rate_date") <= asof_date)
        & (isnull("_next_date") | (asof_date < col("_next_date")))
    )
    if not every_currency:
        rates_by_month = rates_by_month.withColumnRenamed("currency_code", "_currency")
        join_condition &= col("currency_code") == col("_currency")
    return df.join(rates_by_month, join_condition, how).drop(
        "_rate_month", "_next_date", "_currency"
    )


def fx_rate_asof(
    price_events: DataFrame, fx_rates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return every available currency's rate as of each item's latest price date."""
    price_dates = get_latest_price_dates(price_events, settings)
    with_rates = join_rates_asof(
        price_dates, fx_rates, settings, "price_date", every_currency=True
    )
    return with_rates.select("item", "currency_code", "rate_date", "exchange_rate")
