"""Model predictions over the input tables. See `model_quality` for evaluation metrics."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyard.models import cost_estimate, sales_forecast, segments, shipment_risk
from tallyard.models.quality import EvaluationResult
from tallyard.plans import valuation
from tallyard.queries.common import DEFAULT_SETTINGS, with_scratch
from tallyard.settings import RunSettings
from tallyard.sources.scratch import Scratch
from tallyard.sources.tables import Tables


def commission_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    n_weeks: int = 4,
) -> DataFrame:
    """Forecast each commission item's sales for the last `n_weeks` full weeks from prior weeks."""
    return _run_sales_forecast(Tables(spark, data_dir), settings, n_weeks).reported()


def landed_cost_estimate(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's predicted landed cost, with the actual cost where known."""
    return _run_cost_estimate(Tables(spark, data_dir), settings).reported()


def short_shipment_risk(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict short-shipment risk for lines created since the start of the last closed month."""
    return _run_shipment_risk(Tables(spark, data_dir), settings).reported()


def model_quality(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each predictive model on holdout data against a naive baseline."""
    tables = Tables(spark, data_dir)
    evaluators = {
        "commission_sales_forecast": _run_sales_forecast,
        "landed_cost_estimate": _run_cost_estimate,
        "short_shipment_risk": _run_shipment_risk,
    }
    summaries = (
        evaluate(tables, settings).summary(name)
        for name, evaluate in evaluators.items()
    )
    return reduce(DataFrame.union, summaries)


def location_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four segments by their commission sales mix."""
    tables = Tables(spark, data_dir)
    cluster_locations = partial(
        segments.location_segments, tables["tran_feed"], tables["item_catalog"]
    )
    return with_scratch(spark, cluster_locations)


def _run_sales_forecast(
    tables: Tables, settings: RunSettings, n_weeks: int = 4
) -> EvaluationResult:
    business_date = settings.business_date
    first_monday = business_date - timedelta(
        days=business_date.weekday(), weeks=n_weeks
    )
    with Scratch(tables.spark) as scratch:
        return sales_forecast.commission_sales_forecast(
            tables["tran_feed"], tables["item_catalog"], scratch, first_monday, n_weeks
        )


def _run_cost_estimate(tables: Tables, settings: RunSettings) -> EvaluationResult:
    costs = valuation.landed_costs(tables, settings)
    with Scratch(tables.spark) as scratch:
        return cost_estimate.landed_cost_estimate(
            tables["tran_feed"], tables["item_catalog"], costs, scratch
        )


def _run_shipment_risk(tables: Tables, settings: RunSettings) -> EvaluationResult:
    cutoff_date = settings.last_month_end.replace(day=1)
    with Scratch(tables.spark) as scratch:
        return shipment_risk.short_shipment_risk(
            tables["transfer_headers"], tables["transfer_lines"], scratch, cutoff_date
        )
