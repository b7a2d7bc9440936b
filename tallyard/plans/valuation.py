"""Netting and valuation over named tables, shared by the jobs and the reports."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame

from tallyard.operators import costing, items, ledger, netting
from tallyard.operators.costing import CostingTables
from tallyard.settings import RunSettings
from tallyard.sources.tables import Tables


def get_costing_tables(tables: Tables) -> CostingTables:
    """Return the input tables for the landed cost calculation."""
    return CostingTables(
        **{field.name: tables[field.name] for field in fields(CostingTables)}
    )


def landed_costs(tables: Tables, settings: RunSettings) -> DataFrame:
    """Compute each item's landed cost as of the business date."""
    return costing.landed_cost(get_costing_tables(tables), settings)


def get_positions(tables: Tables, batch: DataFrame | None = None) -> DataFrame:
    """Net a batch of feed rows into positions. Defaults to the whole feed."""
    feed = tables["tran_feed"] if batch is None else batch
    return netting.compute_booked_positions(
        feed, tables["item_catalog"], tables["code_rules"]
    )


def get_open_positions(tables: Tables, batch: DataFrame | None = None) -> DataFrame:
    """Return the positions that do not net to zero."""
    return netting.filter_open_positions(get_positions(tables, batch))


def get_positions_with_supplier(
    tables: Tables, batch: DataFrame | None = None
) -> DataFrame:
    """Return the open positions enriched with each item's supplier_id and n_sources."""
    return items.attach_primary_supplier(
        get_open_positions(tables, batch), tables["item_sources"]
    )


def preview_postings(tables: Tables, settings: RunSettings) -> DataFrame:
    """Preview the commission postings for the whole feed, including their supplier_id."""
    costs = landed_costs(tables, settings)
    return ledger.commission_postings(
        get_positions_with_supplier(tables), costs, settings
    )
