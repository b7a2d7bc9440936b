"""Model predictions and their evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predicted `rows` with the model's `score` and a naive `baseline` score.

    Either score is None if there was no data to evaluate it on.
    """

    rows: DataFrame
    measure: str
    score: float | None
    baseline: float | None

    def reported(self) -> DataFrame:
        """Log the evaluation metrics and return the predictions."""
        log.info("%s: %s (baseline %s)", self.measure, self.score, self.baseline)
        return self.rows

    def summary(self, model_name: str) -> DataFrame:
        """Return a single-row DataFrame with model, measure, score and baseline."""
        return self.rows.sparkSession.range(1).select(
            lit(model_name).alias("model"),
            lit(self.measure).alias("measure"),
            lit(self.score).cast("double").alias("score"),
            lit(self.baseline).cast("double").alias("baseline"),
        )
