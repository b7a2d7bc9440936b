"""Predict the probability that a transfer line ships short, using features known at creation.

The model is a logistic regression on the source location, the transfer type and the number of
cases requested. Feature hashing keeps the model size independent of the number of locations, and
lets a location unseen in training be scored by its other features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero
from tallyard.models.quality import EvaluationResult
from tallyard.operators.joins import join_lookup
from tallyard.operators.transfers import has_status, unshipped_qty
from tallyard.sources.scratch import Scratch, materialize

HEADER_FEATURES = ("freight_code", "tsf_type")
FEATURES = (*HEADER_FEATURES, "from_loc", "from_loc_type", "log_cases")
_HASHED_SIZE = 2**14
# L2 regularisation is equivalent to a normal prior with this precision on every coefficient. It
# shrinks locations with few lines toward the mean and has less effect as the data grows.
_PRIOR_PRECISION = 2.0
_RISK_LEVELS = 10_000


def short_shipment_risk(
    headers: DataFrame, lines: DataFrame, scratch: Scratch, train_before: date
) -> EvaluationResult:
    """Train on shipped transfers created before `train_before` and score the lines of later ones.

    The metric is the area under the ROC curve, with a random baseline of 0.5.
    """
    shipped_lines = lines.filter(
        has_status(codes.SHIPPED, codes.CLOSED) & (col("tsf_qty") > 0)
    )
    log_cases = F.round(log("tsf_qty") - coalesce_zero(log("supp_pack_size")), 1)
    examples = join_lookup(
        shipped_lines.withColumns(
            {"is_short": unshipped_qty() > 0, "log_cases": log_cases}
        ),
        headers.select("tsf_no", "create_date", *HEADER_FEATURES),
        ["tsf_no"],
    )
    is_training = col("create_date") < lit(train_before)

    # Aggregate lines with the same features and label into one weighted training row.
    training = scratch.keep(
        examples.filter(is_training).groupBy(*FEATURES, "is_short").count()
    )
    risks = _score(examples.filter(~is_training), training).select(
        "tsf_no", "tsf_seq_no", "item", "tsf_qty", "is_short", "risk"
    )
    predictions = materialize(risks, "risks")
    return EvaluationResult(
        predictions, "area under the ROC curve", area_under_roc(predictions), 0.5
    )


def _score(examples: DataFrame, training: DataFrame) -> DataFrame:
    class_counts = dict(training.groupBy("is_short").agg(F.sum("count")).collect())
    n_lines = sum(class_counts.values())
    if len(class_counts) < 2:
        return examples.withColumn(
            "risk", lit((class_counts.get(True, 0) + 1) / (n_lines + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=["from_loc"],
        outputCol="features",
        numFeatures=_HASHED_SIZE,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / n_lines,
        standardization=False,
        tol=1e-4,
    )
    labelled = training.withColumn("label", col("is_short").cast("double"))
    model = regression.fit(hasher.transform(labelled))
    predictions = model.transform(hasher.transform(examples))
    return predictions.withColumn("risk", vector_to_array("probability")[1])


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC with short lines as the positive class, or None if either class is absent.

    Risks are grouped into a fixed number of bins, so only the bin counts are collected.
    """
    bin_counts = predictions.groupBy(floor(col("risk") * _RISK_LEVELS)).agg(
        count_if("is_short"), count_if(~col("is_short"))
    )
    n_short = n_full = concordant_pairs = 0
    for _, short_in_bin, full_in_bin in sorted(bin_counts.collect()):
        concordant_pairs += short_in_bin * (n_full + full_in_bin / 2)
        n_short = n_short + short_in_bin
        n_full = n_full + full_in_bin
    return concordant_pairs / (n_short * n_full) if n_short and n_full else None
