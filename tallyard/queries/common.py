"""Shared query helpers: default settings and an isolated output store for each query."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.days import booked_between
from tallyard.settings import RunSettings
from tallyard.sources.scratch import Scratch, materialize, new_shared_path
from tallyard.sources.store import TableStore
from tallyard.sources.tables import Tables

# Defaults for queries only. Jobs must be given their settings explicitly.
DEFAULT_SETTINGS = RunSettings(
    business_date=date(2024, 7, 15),
    last_month_end=date(2024, 6, 30),
    in_warehouse=9006,
    out_warehouse=9009,
    costing_location=29999,
    home_currency="EUR",
    user="BATCH",
)
RUN_ID = "run-1"


def create_store(spark: SparkSession, data_dir: str | None = None) -> TableStore:
    """Create a store with no runs, backed by the tables in `data_dir` or by empty tables."""
    return TableStore(spark, new_shared_path(spark, "store"), data_dir)


def run_once(
    spark: SparkSession, data_dir: str, job: Callable[..., None], *args: Any
) -> Tables:
    """Publish a job as `RUN_ID` in a new store and return the resulting snapshot."""
    return create_store(spark, data_dir).publish(RUN_ID, job, *args)


def with_scratch(
    spark: SparkSession, compute: Callable[[Scratch], DataFrame]
) -> DataFrame:
    """Run a computation, materialize its result and clean up its intermediate tables."""
    with Scratch(spark) as scratch:
        return materialize(compute(scratch), "result")


def split_at_month_end(
    feed: DataFrame, settings: RunSettings
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows booked on or before the last month end and all remaining rows."""
    cutoff_date = settings.last_month_end + timedelta(days=1)
    return feed.filter(booked_between(None, cutoff_date)), feed.filter(
        booked_between(cutoff_date, None)
    )
