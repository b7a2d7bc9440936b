"""Statements, audits and estimates over the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import chains, packs
from tallyard.plans import valuation
from tallyard.queries.common import DEFAULT_SETTINGS, with_scratch
from tallyard.reports import (
    cost_audits,
    document_audits,
    feed_audits,
    input_audits,
    sketches,
    statements,
)
from tallyard.settings import RunSettings
from tallyard.sources.tables import Tables


def _load_netting_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["tran_feed"], tables["item_catalog"], tables["code_rules"]


def supplier_commission_statement(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report outbound and returned consignment stock and the amount due for each supplier."""
    postings = valuation.preview_postings(Tables(spark, data_dir), settings)
    return statements.supplier_commission_statement(postings)


def commission_rollup(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the commission postings along the merchandise hierarchy."""
    return statements.commission_rollup(
        valuation.preview_postings(Tables(spark, data_dir), settings)
    )


def top_commission_items(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten commission items by movement value at each location."""
    return statements.top_commission_items(
        valuation.preview_postings(Tables(spark, data_dir), settings)
    )


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's daily running unsettled balance and flag direction changes."""
    return statements.running_positions(*_load_netting_inputs(spark, data_dir))


def posting_period_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the ledger by posting date, rolling rows from closed months into the open month."""
    return statements.posting_period_totals(
        Tables(spark, data_dir)["stock_ledger"], settings
    )


def cost_variance(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the virtual transfer value with the posted value for each item."""
    tables = Tables(spark, data_dir)
    costs = valuation.landed_costs(tables, settings)
    return cost_audits.cost_variance(valuation.get_open_positions(tables), costs)


def costing_gaps(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report why settled items are missing a landed cost and how much movement is affected."""
    tables = Tables(spark, data_dir)
    positions = valuation.get_open_positions(tables)
    return cost_audits.costing_gaps(
        positions, valuation.get_costing_tables(tables), settings
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Value the settled goods at the applied and current exchange rates, per purchase currency."""
    tables = Tables(spark, data_dir)
    positions = valuation.get_open_positions(tables)
    costs = valuation.landed_costs(tables, settings)
    return cost_audits.fx_revaluation(positions, costs, tables["fx_rates"], settings)


def recost_postings(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the adjustments that revalue pending ledger postings at the current landed cost."""
    tables = Tables(spark, data_dir)
    costs = valuation.landed_costs(tables, settings)
    return cost_audits.recost_postings(tables["stock_ledger"], costs)


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose unit cost is an outlier for their item."""
    feed = Tables(spark, data_dir)["tran_feed"]
    return with_scratch(spark, partial(cost_audits.unit_cost_outliers, feed))


def input_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that violate each not-null and unique key constraint."""
    return input_audits.input_integrity(Tables(spark, data_dir))


def feed_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed row is included in the settlement, with the reason if excluded."""
    return feed_audits.feed_row_outcomes(*_load_netting_inputs(spark, data_dir))


def double_counting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions inflated by resent transactions, duplicate flags or overlapping rules."""
    return feed_audits.double_counting_audit(*_load_netting_inputs(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 commission transactions per location."""
    return feed_audits.audit_sample(*_load_netting_inputs(spark, data_dir))


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shipped quantities across transfers, shipments and both sides of the ledger."""
    tables = Tables(spark, data_dir)
    return document_audits.transfer_reconciliation(
        tables["transfer_headers"],
        tables["transfer_lines"],
        tables["shipment_lines"],
        tables["stock_ledger"],
    )


def stock_commitment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock rows whose reserved or expected quantity does not match the open transfers."""
    tables = Tables(spark, data_dir)
    return document_audits.stock_commitment_audit(
        tables["transfer_lines"], tables["item_stock"]
    )


def component_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net commission movements by component item, exploding buyer packs one level."""
    tables = Tables(spark, data_dir)
    return packs.compute_component_movements(
        valuation.get_open_positions(tables), tables["item_catalog"]
    )


def nested_pack_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively explode buyer packs into their base items and report cyclic packs."""
    catalog = Tables(spark, data_dir)["item_catalog"]
    return with_scratch(spark, partial(packs.nested_pack_explosion, catalog))


def pack_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its pack family, the connected component of items linked by packs."""
    catalog = Tables(spark, data_dir)["item_catalog"]
    return with_scratch(spark, partial(packs.pack_families, catalog))


def transfer_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer with the root of its parent transfer chain."""
    headers = Tables(spark, data_dir)["transfer_headers"]
    return with_scratch(spark, partial(chains.transfer_chain_roots, headers))


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distinct count of active commission items, per location and overall."""
    tables = Tables(spark, data_dir)
    return sketches.approx_active_items(tables["tran_feed"], tables["item_catalog"])


def approx_movement_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of transaction value per department and code."""
    return sketches.approx_movement_value_quantiles(
        Tables(spark, data_dir)["tran_feed"]
    )


def approx_busiest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for at least 0.1% of feed rows, with estimated row counts."""
    return sketches.approx_busiest_items(Tables(spark, data_dir)["tran_feed"])
