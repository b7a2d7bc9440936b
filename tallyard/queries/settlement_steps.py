"""Queries that run individual settlement steps over the full feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import netting, stock, transfers
from tallyard.operators.joins import join_lookup
from tallyard.plans import catch_up, counters, settlement_parts, validation, valuation
from tallyard.queries.common import (
    DEFAULT_SETTINGS,
    RUN_ID,
    create_store,
    run_once,
    split_at_month_end,
)
from tallyard.settings import RunSettings
from tallyard.sources.schemas import STOCK_SCHEMA, conform_to_schema
from tallyard.sources.tables import Tables

log = logging.getLogger(__name__)


def eligible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible feed rows with their count multiplier, signed units and signed cost."""
    tables = Tables(spark, data_dir)
    eligible = netting.eligible_transactions(
        tables["tran_feed"], tables["item_catalog"], tables["code_rules"]
    )
    return netting.add_signed_measures(eligible).select(
        "tran_id",
        *netting.POSITION_KEY,
        "tran_code",
        netting.count_multiplier().alias("times_counted"),
        "signed_units",
        "signed_cost",
    )


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net commission transactions to one signed quantity and amount per position."""
    tables = Tables(spark, data_dir)
    return netting.net_positions(
        tables["tran_feed"], tables["item_catalog"], tables["code_rules"]
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a row each time a commission transaction counts, with its position's net and direction."""
    return run_once(spark, data_dir, settlement_parts.stage_transactions)[
        "staged_transactions"
    ]


def representative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative staged transaction per position."""
    return netting.representative_rows(stage_transactions(spark, data_dir))


def settlement_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement's work groups with their expected control counts."""
    return transfers.compute_control_counts(
        valuation.get_positions_with_supplier(Tables(spark, data_dir))
    )


def settlement_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations that would abort a strict settlement."""
    result = validation.check_settlement(create_store(spark, data_dir), RUN_ID)
    if not result.may_proceed:
        log.warning("a strict settlement would abort: %s", result.message)
    return result.violations


def route_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the source, destination and line count of each virtual transfer before numbering."""
    groups = transfers.work_groups(
        valuation.get_positions_with_supplier(Tables(spark, data_dir))
    )
    return transfers.route_transfers(
        groups.select(*transfers.GROUP_KEY, "n_lines"), settings
    )


def virtual_transfer_headers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build two routed, numbered and approved transfer headers per location and direction."""
    tables = Tables(spark, data_dir)
    groups = (
        valuation.get_open_positions(tables).select(*transfers.GROUP_KEY).distinct()
    )
    [next_tsf_no] = counters.find_first_free_numbers(
        tables, [counters.TRANSFER]
    ).values()
    numbered = transfers.number_transfers(groups, next_tsf_no, settings)
    return transfers.create_transfer_headers(
        transfers.build_numbered_legs(numbered, settings), settings
    )


def create_virtual_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create and reserve the virtual transfers, and return their lines with group and leg."""
    tables = run_once(
        spark, data_dir, settlement_parts.create_virtual_transfers, settings
    )
    legs = transfers.build_numbered_legs(tables["work_groups"], settings).select(
        "tsf_no", *transfers.LEG_KEY
    )
    return join_lookup(tables.published("transfer_lines"), legs, ["tsf_no"]).select(
        "tsf_no",
        "tsf_seq_no",
        *transfers.LEG_KEY,
        "from_loc",
        "to_loc",
        "item",
        "tsf_qty",
        "tsf_cost",
        "supp_pack_size",
    )


def range_items(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert and return missing stock rows for transferred items at both virtual warehouses."""
    tables = run_once(spark, data_dir, settlement_parts.range_items, settings)
    existing = Tables(spark, data_dir)["item_stock"]
    return conform_to_schema(
        tables.published("item_stock").join(existing, ["item", "loc"], "anti"),
        STOCK_SCHEMA,
    )


def settlement_stock(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stock balances after the virtual transfers are reserved, shipped, received and closed."""
    tables = run_once(spark, data_dir, settlement_parts.settle_stock, settings)
    return stock.select_balances(tables["item_stock"])


def post_commission_ledger(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post every net movement to the ledger at landed cost, and return the postings."""
    tables = run_once(spark, data_dir, settlement_parts.post_commission, settings)
    return tables["commission_postings"].drop("supplier_id")


def settlement_lineage(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each settled transaction to its group's two transfers and last ledger rows."""
    return run_once(spark, data_dir, settlement_parts.trace_lineage, settings)[
        "lineage"
    ]


def settlement_item_lineage(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each settled transaction with its item's posting and the value it contributed."""
    return settlement_parts.preview_item_lineage(Tables(spark, data_dir), settings)


def incremental_position_merge(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load positions booked up to month end, merge the remaining feed, and return the changes."""
    store = create_store(spark, data_dir)
    initial_batch, incremental_batch = split_at_month_end(
        store.snapshot()["tran_feed"], settings
    )
    before = store.publish("load-1", catch_up.merge_positions, initial_batch)
    after = store.publish("load-2", catch_up.merge_positions, incremental_batch)
    return netting.compute_position_changes(
        before["net_positions"], after["net_positions"]
    )


def daily_settlement_backfill(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post each trading day as a separate batch at that day's cost, and return the postings."""
    return run_once(spark, data_dir, catch_up.backfill_postings, settings)[
        "daily_postings"
    ]
