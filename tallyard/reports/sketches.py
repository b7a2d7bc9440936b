"""Feed profiling statistics computed from mergeable sketches and histograms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tallyard.functions.nulls import all_not_null
from tallyard.operators.items import filter_commission_items
from tallyard.operators.quantiles import compute_percentiles

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
_PERCENTS = {"p50": 50, "p90": 90, "p99": 99}
# Merge sketches in two stages so the final task gets at most this many, not one per partition.
_MERGE_FAN_IN = 256


def approx_active_items(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct active commission items per month, by location and overall (null loc)."""
    # Pre-aggregate so hot items join the catalog once per month and location, not once per row.
    month_start = trunc("tran_date", "month").alias("month_start")
    monthly_counts = (
        feed.filter(all_not_null("tran_date"))
        .groupBy(month_start, "loc", "item")
        .count()
    )
    per_location = (
        filter_commission_items(monthly_counts, catalog)
        .groupBy("month_start", "loc")
        .agg(
            F.sum("count").alias("n_rows"),
            hll_sketch_agg(xxhash64("item"), _DISTINCT_PRECISION).alias("items"),
        )
    )
    return (
        per_location.withColumn("loc", explode(array("loc", lit(None))))
        .groupBy("month_start", "loc")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
        )
    )


def approx_movement_value_quantiles(feed: DataFrame) -> DataFrame:
    """Compute percentiles of absolute transaction value per booked department and code.

    Spark's quantile sketch uses doubles, which cannot represent every decimal amount, so this
    returns actual values at their exact ranks instead.
    """
    group_key = struct("dept", "tran_code").alias("group")
    amounts = feed.filter(all_not_null("total_cost")).select(
        group_key, F.abs("total_cost").alias("value")
    )
    histogram = amounts.groupBy("group", "value").count()
    totals = histogram.groupBy("group").agg(
        F.sum("count").alias("n_rows"), F.max("value").alias("max_value")
    )
    percentiles = compute_percentiles(
        histogram, "group", "value", "count", _PERCENTS
    ).join(totals, "group")
    return percentiles.select("group.*", "n_rows", *_PERCENTS, "max_value")


def approx_busiest_items(feed: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every item with at least `share` of the feed's rows, and none with under half that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all rows. With
    16/share counters the error is below share/4, so a threshold of 0.75 * share guarantees
    both bounds.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    partial_sketches = (
        feed.filter(all_not_null("item"))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_FAN_IN)))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("item"), max_items_tracked
            ).alias("summary"),
            count("*").alias("n_rows"),
        )
    )
    # Group by a constant so empty partitions do not emit a sketch, which would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("summary"), max_items_tracked).alias(
            "summary"
        ),
        F.sum("n_rows").alias("total_rows"),
    )
    top_items = call_function("approx_top_k_estimate", col("summary"), top_k)
    return merged.select(
        inline(top_items).alias("item", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= col("total_rows") * (0.75 * share))
