"""Estimate landed costs for items that have none.

Landed cost correlates strongly with an item's booked transaction cost, moderately with its retail
price, and weakly with the costs of similar items. A log-log linear regression is fitted for each
predictor, and each item is estimated from its strongest available predictor.

Predictions are out-of-fold: each fold's models are trained on the other folds, so an item's own
cost never leaks into its estimate. Buyer packs are excluded from training because their cost
includes their components' expenses, which would leak into the estimates for those components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    regr_avgx,
    regr_avgy,
    regr_slope,
    sequence,
    struct,
    try_divide,
)

from tallyard import codes
from tallyard.models.quality import EvaluationResult
from tallyard.operators.joins import join_lookup
from tallyard.sources.scratch import Scratch, materialize

FOLDS = 5
PREDICTORS = ("booked_cost", "retail_price", "peer_cost")


def landed_cost_estimate(
    feed: DataFrame, catalog: DataFrame, landed_costs: DataFrame, scratch: Scratch
) -> EvaluationResult:
    """Return every catalog item with its known_cost (if positive) and an estimated_cost.

    The baseline is the median known cost of the item's department.
    """
    known_costs = landed_costs.filter(col("unit_cost") > 0).select(
        "item", col("unit_cost").alias("known_cost")
    )
    item_attributes = catalog.select(
        "item",
        "dept",
        coalesce("pack_type", lit("")).alias("pack_type"),
        pmod(F.hash("item"), lit(FOLDS)).alias("fold"),
    )
    items = scratch.keep(
        item_attributes.join(_build_transaction_features(feed), "item", "left").join(
            known_costs, "item", "left"
        )
    )
    peer_keys = ["dept", "pack_type"]
    peer_costs = items.groupBy(*peer_keys).agg(avg("booked_cost").alias("peer_cost"))
    items = join_lookup(items, peer_costs, peer_keys)

    estimates = join_lookup(items, _fit_linear_models(items), ["fold"], "left").select(
        "item", "dept", "known_cost", exp(_log_estimate()).alias("estimated_cost")
    )
    estimates = materialize(estimates, "estimates")
    error, baseline = _median_errors(estimates.filter(isnotnull("known_cost")))
    return EvaluationResult(
        estimates.drop("dept"), "median relative error", error, baseline
    )


def _build_transaction_features(feed: DataFrame) -> DataFrame:
    """Compute median log unit cost and price per item; medians are robust to data entry errors."""

    def median_log_unit_value(amount_col: str) -> Column:
        per_unit = try_divide(
            col(amount_col).cast("double"), col("units").cast("double")
        )
        return percentile_approx(log(per_unit), 0.5, 1000)

    return feed.groupBy("item").agg(
        median_log_unit_value("total_cost").alias("booked_cost"),
        median_log_unit_value("total_retail").alias("retail_price"),
    )


def _fit_linear_models(items: DataFrame) -> DataFrame:
    """Fit a linear regression per fold and predictor on the known costs of all other folds."""
    log_cost = log("known_cost")

    def fit_regression(predictor: str) -> Column:
        # Small samples can give any slope, so clamp it to rule out negative or extreme values.
        raw_slope = coalesce(regr_slope(log_cost, predictor), lit(1.0))
        slope = least(greatest(raw_slope, lit(0.0)), lit(2.0))
        intercept = regr_avgy(log_cost, predictor) - slope * regr_avgx(
            log_cost, predictor
        )
        return struct(slope.alias("slope"), intercept.alias("intercept")).alias(
            f"{predictor}_line"
        )

    other_folds = array_remove(sequence(lit(0), lit(FOLDS - 1)), col("fold"))
    return (
        items.filter(isnotnull("known_cost") & (col("pack_type") != codes.BUYER_PACK))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold")
        .agg(*map(fit_regression, PREDICTORS), avg(log_cost).alias("typical_cost"))
    )


def _log_estimate() -> Column:
    """Predict log cost from the strongest available predictor.

    Falls back to the training mean, then the unadjusted booked cost, then a cost of 1.
    """
    predictions = [
        col(f"{predictor}_line.intercept")
        + col(f"{predictor}_line.slope") * col(predictor)
        for predictor in PREDICTORS
    ]
    return coalesce(*predictions, "typical_cost", "booked_cost", lit(0.0))


def _median_errors(labelled: DataFrame) -> tuple[float | None, float | None]:
    cost = col("known_cost").cast("double")
    dept_medians = labelled.groupBy("dept").agg(
        percentile_approx(cost, 0.5).alias("dept_cost")
    )
    errors = [
        percentile_approx(F.abs(col(prediction_col) - cost) / cost, 0.5)
        for prediction_col in ("estimated_cost", "dept_cost")
    ]
    return tuple(join_lookup(labelled, dept_medians, ["dept"]).agg(*errors).first())
