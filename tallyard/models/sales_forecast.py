"""Forecast weekly sales of commission items.

Most items have intermittent demand, and the forecast is evaluated by absolute error. The median
minimises that error, so the model is an exponentially weighted median of an item's past weeks,
including weeks without sales. The half-life of the weights is selected by a backtest that ends
before the first forecast week.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero, sum_amount
from tallyard.models.quality import EvaluationResult
from tallyard.operators.items import filter_commission_items
from tallyard.sources.scratch import Scratch, materialize

# Candidate half-lives of the weights, in weeks. The first is used if the backtest is a tie.
HALF_LIVES = (8, 2, 4, 16, 52)


def commission_sales_forecast(
    feed: DataFrame,
    catalog: DataFrame,
    scratch: Scratch,
    first_week: date,
    n_weeks: int = 4,
) -> EvaluationResult:
    """Return `n_weeks` weeks of forecast and actual sales for each item sold before `first_week`.

    The baseline repeats the last week before the forecast.
    """
    weekly_sales = scratch.keep(
        _weekly_sales(feed, catalog, first_week).filter(col("week") < n_weeks)
    )
    min_week = weekly_sales.agg(F.min("week")).first()[0] or 0

    backtest = _forecast(weekly_sales, min_week, -n_weeks, n_weeks, HALF_LIVES)
    errors = backtest.agg(*(_total_error(f"median_{hl}") for hl in HALF_LIVES)).first()
    best_half_life = HALF_LIVES[errors.index(min(errors))]

    forecast = materialize(
        _forecast(weekly_sales, min_week, 0, n_weeks, [best_half_life]), "forecast"
    )
    forecast_col = f"median_{best_half_life}"
    error, baseline = forecast.agg(
        _total_error(forecast_col), _total_error("last_units")
    ).first()
    predictions = forecast.select(
        "item",
        date_add(lit(first_week), col("week") * 7).alias("week_start"),
        "actual_units",
        col(forecast_col).cast("double").alias("forecast_units"),
    )
    return EvaluationResult(
        predictions, "total absolute error in units", float(error), float(baseline)
    )


def _weekly_sales(feed: DataFrame, catalog: DataFrame, first_week: date) -> DataFrame:
    """Sum units sold per commission item and week. Week 0 starts on `first_week`."""
    sales = feed.filter((col("tran_code") == codes.SALE) & (col("units") > 0))
    week = floor(datediff("tran_date", lit(first_week)) / 7).cast("int")
    weekly_sales = sales.groupBy("item", week.alias("week")).agg(
        sum_amount("units").alias("units")
    )
    return filter_commission_items(weekly_sales, catalog)


def _forecast(
    weekly_sales: DataFrame,
    min_week: int,
    origin: int,
    n_weeks: int,
    half_lives: Sequence[int],
) -> DataFrame:
    """Forecast each item and week from `origin` on, as the median_<half-life> of earlier weeks.

    An item has at most one row per week, so window partitions are bounded by the number of weeks.
    """
    week, units = col("week"), col("units")
    is_past = week < origin
    units_desc_window = Window.partitionBy("item").orderBy(units.desc(), "week")

    def exceeds_half_weight(half_life: int) -> Column:
        """Check whether the cumulative weight, by descending units, exceeds half the total."""
        decay = 0.5 ** (1 / half_life)
        total_weight = (1 - decay ** max(origin - min_week, 0)) / (1 - decay)
        weight = when(is_past, F.pow(decay, origin - 1 - week))
        return is_past & (F.sum(weight).over(units_desc_window) > total_weight / 2)

    forecast_weeks = range(origin, origin + n_weeks)
    median_candidates = {
        f"median_{hl}": when(exceeds_half_weight(hl), units) for hl in half_lives
    }
    per_item = (
        weekly_sales.withColumns(median_candidates)
        .groupBy("item")
        .agg(
            *(coalesce_zero(F.max(name)).alias(name) for name in median_candidates),
            coalesce_zero(F.max(when(week == origin - 1, units))).alias("last_units"),
            array(
                *(coalesce_zero(F.max(when(week == w, units))) for w in forecast_weeks)
            ).alias("actuals"),
            F.max(is_past).alias("sold_before"),
        )
    )
    item_weeks = per_item.filter("sold_before").select(
        "*", posexplode("actuals").alias("step", "actual_units")
    )
    return item_weeks.withColumn("week", col("step") + origin).drop("actuals")


def _total_error(forecast_col: str) -> Column:
    return coalesce_zero(F.sum(F.abs(col("actual_units") - col(forecast_col))))
