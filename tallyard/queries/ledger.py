"""Queries that drain the stock ledger. Results are cast back to the input column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans import ledger_drain
from tallyard.queries.common import DEFAULT_SETTINGS, run_once
from tallyard.settings import RunSettings
from tallyard.sources.schemas import (
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    conform_to_schema,
)
from tallyard.sources.tables import Tables


def select_ledger_to_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ledger rows that the next drain would move."""
    return ledger_drain.get_rows_to_move(Tables(spark, data_dir)).select(*LEDGER_SCHEMA)


def move_ledger_rows(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Move virtual-transfer rows and postings out of the ledger and return their history rows."""
    tables = run_once(spark, data_dir, ledger_drain.move_ledger_rows, settings)
    return conform_to_schema(tables["history"], HISTORY_SCHEMA)


def append_to_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger rows selected for draining to the feed and return the whole feed."""
    return conform_to_schema(
        run_once(spark, data_dir, ledger_drain.append_to_interface)["tran_feed"],
        FEED_SCHEMA,
    )


def purge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ledger rows selected for draining and return the remaining rows."""
    return conform_to_schema(
        run_once(spark, data_dir, ledger_drain.purge_ledger)["stock_ledger"],
        LEDGER_SCHEMA,
    )
