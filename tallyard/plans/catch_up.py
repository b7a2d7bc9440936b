"""Incremental and backfill jobs for late-arriving or backlogged transactions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallyard.operators import costing, netting
from tallyard.plans.valuation import get_costing_tables
from tallyard.settings import RunSettings
from tallyard.sources.store import Run
from tallyard.sources.tables import day_bucket


def merge_positions(run: Run, load: DataFrame) -> None:
    """Net a load of feed rows and upsert it into net_positions, rewriting only affected buckets.

    Earlier loads are not reread. Derive the run ID from the load so it is applied only once.
    """
    tables = run.tables
    net_positions = netting.net_positions(
        load, tables["item_catalog"], tables["code_rules"]
    )
    run.upsert("net_positions", net_positions, netting.merge_positions)


def backfill_postings(
    run: Run, settings: RunSettings, days: Collection[date] | None = None
) -> None:
    """Post each trading day as a separate batch, valued at that day's landed cost.

    All days are netted and valued in one pass. The postings overwrite those stored for the same
    days, and rows with a null tran_date are written to `undated_transactions`.

    Args:
        days: The days to post. Defaults to all days in the feed.
    """
    tables, feed = run.tables, run.tables["tran_feed"]
    run.replace("undated_transactions", feed.filter(isnull("tran_date")))
    date_filter = (
        isnotnull("tran_date") if days is None else col("tran_date").isin(list(days))
    )
    net_positions = netting.net_positions(
        feed.filter(date_filter),
        tables["item_catalog"],
        tables["code_rules"],
        by=["tran_date"],
    )
    open_positions = run.keep(netting.filter_open_positions(net_positions))
    costs = costing.landed_cost_by_day(
        open_positions, get_costing_tables(tables), settings
    )
    valued_positions = costing.value_positions(
        open_positions, costs, ["item", "tran_date"]
    )
    postings = valued_positions.withColumnsRenamed(
        {"net_units": "units", "posted_cost": "total_cost"}
    )
    if days is None:
        buckets = tables.buckets_of("daily_postings", feed.filter(date_filter))
    else:
        buckets = set(map(day_bucket, days))
    run.replace_buckets("daily_postings", postings, buckets)
