"""Compute exact quantiles per group without sorting a whole group in a single task.

Values are first counted per bin to locate the bin containing each quantile and the quantile's
rank within it. Only the distinct values in that bin are then sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, log1p, signum, when

from tallyard.operators.joins import join_lookup

# Each bin spans about 0.1% of its values' magnitude, so fewer than 80,000 bins cover the full
# range of an amount.
_BINS_PER_LOG_UNIT = 1000


def _log_bin(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bin."""
    as_double = value.cast("double")
    return floor(signum(as_double) * log1p(F.abs(as_double)) * _BINS_PER_LOG_UNIT)


def compute_percentiles(
    histogram: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute one column per named percentile p for each key: the value at rank ceil(n * p / 100).

    Args:
        histogram: Non-null values with their frequencies in `weight_col`.
    """
    binned = histogram.select(
        key, value_col, weight_col, _log_bin(col(value_col)).alias("_band")
    )
    key_window = Window.partitionBy(key)
    bin_sizes = binned.groupBy(key, "_band").agg(F.sum(weight_col).alias("_size"))
    count_below = F.sum("_size").over(key_window.orderBy("_band")) - col("_size")
    target_bins = (
        bin_sizes.withColumns(
            {"_below": count_below, "_total": F.sum("_size").over(key_window)}
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_rank", expr("(_total * _percent + 99) div 100 - _below"))
        .filter(col("_rank").between(1, col("_size")))
    )
    cumulative_count = F.sum(weight_col).over(
        Window.partitionBy(key, "_percent").orderBy(value_col)
    )
    percentile_aggs = (
        F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        join_lookup(binned, target_bins, [key, "_band"])
        .repartition(key)
        .withColumn("_reached", cumulative_count >= col("_rank"))
        .filter("_reached")
        .groupBy(key)
        .agg(*percentile_aggs)
    )


def compute_lower_median(
    histogram: DataFrame, key: str, value_col: str, weight_col: str, name: str
) -> DataFrame:
    """Compute the median per key, using the lower middle value when the count is even."""
    return compute_percentiles(histogram, key, value_col, weight_col, {name: 50})
