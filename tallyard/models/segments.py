"""Segment locations by their sales mix of commission items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero
from tallyard.operators.items import commission_items
from tallyard.operators.joins import join_lookup
from tallyard.sources.scratch import Scratch


def location_segments(
    feed: DataFrame,
    catalog: DataFrame,
    scratch: Scratch,
    n_segments: int = 4,
    seeds: tuple[int, ...] = (42, 43, 44),
) -> DataFrame:
    """Cluster locations by the share of their commission sales in each department.

    K-means runs once per seed and the model with the lowest training cost is used, since a single
    run can converge to a poor local optimum.
    """
    sales = scratch.keep(_sales_by_department(feed, catalog))
    if sales.isEmpty():
        return _build_location_profiles(sales).select(
            "loc", "n_sales", "top_dept", lit(0).alias("segment")
        )
    profiles = scratch.keep(_build_location_profiles(sales)).withColumn(
        "features", array_to_vector("shares")
    )
    kmeans = KMeans(k=n_segments, predictionCol="segment", maxIter=100, tol=1e-9)
    models = (kmeans.setSeed(seed).fit(profiles) for seed in seeds)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select(
        "loc", "n_sales", "top_dept", "segment"
    )


def _sales_by_department(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    item_sales = (
        feed.filter(col("tran_code") == codes.SALE).groupBy("loc", "item").count()
    )
    return (
        join_lookup(item_sales, commission_items(catalog), ["item"])
        .groupBy("loc", "dept")
        .agg(F.sum("count").alias("n_sales"))
    )


def _build_location_profiles(sales: DataFrame) -> DataFrame:
    """Build one row per location with an array of sales shares covering all departments."""
    departments = sales.agg(sort_array(collect_set("dept"))).scalar()
    locations = sales.groupBy("loc").agg(
        F.sum("n_sales").alias("n_sales"),
        min_by("dept", struct(-col("n_sales"), "dept")).alias("top_dept"),
        map_from_entries(collect_list(struct("dept", "n_sales"))).alias("by_dept"),
    )
    shares = transform(
        "departments",
        lambda dept: coalesce_zero(try_element_at("by_dept", dept)) / col("n_sales"),
    )
    with_departments = locations.withColumn("departments", departments)
    return with_departments.select("loc", "n_sales", "top_dept", shares.alias("shares"))
