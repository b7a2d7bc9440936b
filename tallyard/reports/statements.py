"""Settlement totals by supplier, merchandise hierarchy, location and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyard.functions.dates import in_open_month, post_date
from tallyard.functions.decimals import (
    AMOUNT,
    coalesce_zero,
    sign_of,
    sum_amount,
    sum_or_zero,
)
from tallyard.functions.nulls import all_not_null
from tallyard.operators.items import HIERARCHY
from tallyard.operators.netting import LOCATION_KEY, POSITION_KEY, net_positions
from tallyard.settings import RunSettings

_RANKING_SALT_BUCKETS = 256


def supplier_commission_statement(postings: DataFrame) -> DataFrame:
    """Return outbound and inbound consignment totals and the amount due per primary supplier."""
    is_outbound = col("units") < 0
    is_inbound = col("units") > 0
    cost_out = sum_or_zero(when(is_outbound, -col("total_cost")))
    cost_in = sum_or_zero(when(is_inbound, col("total_cost")))
    return postings.groupBy("supplier_id").agg(
        count("*").alias("n_postings"),
        count_distinct("item").alias("n_items"),
        count_distinct(*LOCATION_KEY).alias("n_locations"),
        sum_or_zero(when(is_outbound, -col("units"))).alias("units_out"),
        cost_out.alias("cost_out"),
        sum_or_zero(when(is_inbound, col("units"))).alias("units_in"),
        cost_in.alias("cost_in"),
        (cost_out - cost_in).cast(AMOUNT).alias("amount_due"),
        count_if(coalesce_zero("unit_cost") == 0).alias("n_unvalued"),
    )


def commission_rollup(postings: DataFrame) -> DataFrame:
    """Roll up postings by subclass (depth 3), class, department and the whole chain (depth 0).

    Each item has a single hierarchy path, so pre-aggregating by item makes every measure
    additive, including the item count.
    """
    per_item = postings.groupBy(*HIERARCHY, "item").agg(
        count("*").alias("n_postings"),
        F.sum("units").alias("units"),
        F.sum("total_cost").alias("total_cost"),
        count_if(isnull("total_cost")).alias("n_null_cost"),
    )
    totals = per_item.rollup(*HIERARCHY).agg(
        (len(HIERARCHY) - bit_count(grouping_id())).alias("depth"),
        F.sum("n_postings").alias("n_postings"),
        count("*").alias("n_items"),
        sum_or_zero("units").alias("units"),
        sum_or_zero("total_cost").alias("total_cost"),
        F.sum("n_null_cost").alias("n_null_cost"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def top_commission_items(postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each location's `top_n` postings by absolute value, with their share of its total.

    To limit skew, rank and sum within salt buckets first, then rank only each bucket's top rows.
    """
    abs_cost = F.abs("total_cost")
    sort_order = [abs_cost.desc(), "item"]
    location_window = Window.partitionBy(*LOCATION_KEY)
    bucket_window = Window.partitionBy(*LOCATION_KEY, "slice")
    candidates = (
        postings.filter(abs_cost > 0)
        .withColumn("slice", pmod(xxhash64("item"), lit(_RANKING_SALT_BUCKETS)))
        .withColumn("slice_value", F.sum(abs_cost).over(bucket_window))
        .withColumn(
            "slice_place", row_number().over(bucket_window.orderBy(*sort_order))
        )
        .filter(col("slice_place") <= top_n)
    )
    location_total = F.sum(when(col("slice_place") == 1, col("slice_value"))).over(
        location_window
    )
    return candidates.select(
        *LOCATION_KEY,
        row_number().over(location_window.orderBy(*sort_order)).alias("place"),
        "item",
        "units",
        "total_cost",
        (abs_cost.cast("double") / location_total.cast("double")).alias("value_share"),
    ).filter(col("place") <= top_n)


def running_positions(
    feed: DataFrame, catalog: DataFrame, code_rules: DataFrame
) -> DataFrame:
    """Compute each position's running unsettled balance by trading day and flag sign changes.

    Transactions are netted by day first, so the window has one row per day regardless of volume.
    """
    daily = net_positions(
        feed.filter(all_not_null("tran_date")), catalog, code_rules, by=["tran_date"]
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("tran_date")
    running_units = F.sum("net_units").over(position_window)
    sign_changed = sign_of(running_units) != sign_of(running_units - col("net_units"))
    return daily.select(
        *POSITION_KEY,
        "tran_date",
        col("net_units").alias("day_units"),
        running_units.cast(AMOUNT).alias("running_units"),
        (sign_changed & (row_number().over(position_window) > 1)).alias("sign_changed"),
    )


def posting_period_totals(ledger: DataFrame, settings: RunSettings) -> DataFrame:
    """Return ledger totals by posting date, with the portion rolled forward from closed months."""
    tran_date = col("tran_date")
    month_end = settings.last_month_end
    is_rolled_forward = ~in_open_month(tran_date, month_end)
    return ledger.groupBy(
        post_date(tran_date, month_end).alias("post_date"), *LOCATION_KEY, "tran_code"
    ).agg(
        count("*").alias("n_rows"),
        sum_or_zero("units").alias("units"),
        sum_or_zero("total_cost").alias("total_cost"),
        count_if(is_rolled_forward).alias("n_rolled"),
        sum_or_zero(when(is_rolled_forward, col("total_cost"))).alias("rolled_cost"),
    )


def history_totals(history: DataFrame, *group_cols: str) -> DataFrame:
    """Compute control totals of archived rows by `group_cols`, location and transaction code."""
    return history.groupBy(*group_cols, *LOCATION_KEY, "tran_code").agg(
        count("*").alias("n_rows"),
        sum_or_zero("units").alias("units"),
        sum_or_zero("total_cost").alias("total_cost"),
    )


def posted_totals(postings: DataFrame) -> DataFrame:
    """Sum postings per position across batches valued at the same costs, dropping zero net units."""
    totals = postings.groupBy(*POSITION_KEY).agg(
        sum_amount("units").alias("units"),
        F.max("unit_cost").alias("unit_cost"),
        count("*").alias("n_postings"),
        sum_amount("total_cost").alias("total_cost"),
    )
    return totals.filter(col("units") != 0)
