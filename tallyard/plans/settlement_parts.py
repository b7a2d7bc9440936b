"""Settlement steps as standalone jobs, each processing the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyard.operators import costing, items, ledger, lineage, netting, stock
from tallyard.plans import counters, valuation
from tallyard.plans.fulfilment import apply_stock_changes
from tallyard.plans.settlement import FULL_TRANSFER_STEPS, Settlement
from tallyard.settings import RunSettings
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Run
from tallyard.sources.tables import Tables


def stage_transactions(run: Run) -> None:
    """Write the commission transactions, each with its net position, to the run's staging table."""
    tables = run.tables
    positions = run.keep(valuation.get_positions(tables))
    staged = netting.stage_transactions(
        positions, tables["tran_feed"], tables["code_rules"]
    )
    run.replace("staged_transactions", staged)


def create_virtual_transfers(run: Run, settings: RunSettings) -> None:
    """Create the virtual transfers, approved, ranged and reserved but not yet shipped."""
    settlement = Settlement(run, settings)
    settlement.group()
    settlement.reserve()


def range_items(run: Run, settings: RunSettings) -> None:
    """Insert missing stock rows for the transferred items at the virtual warehouses."""
    tables = run.tables
    sourced_positions = items.filter_with_primary_source(
        valuation.get_open_positions(tables), tables["item_sources"]
    )
    run.upsert(
        "item_stock",
        stock.create_missing_stock_rows(
            tables["item_stock"], sourced_positions, settings
        ),
    )


def settle_stock(run: Run, settings: RunSettings) -> None:
    """Apply a settlement's stock changes without creating its documents."""
    positions = valuation.get_positions_with_supplier(run.tables)
    apply_stock_changes(
        run,
        stock.compute_virtual_transfer_changes(
            positions, settings, *FULL_TRANSFER_STEPS
        ),
    )


def post_commission(run: Run, settings: RunSettings) -> None:
    """Post the net movements at landed cost, and append the postings to the ledger."""
    run.append("commission_postings", valuation.preview_postings(run.tables, settings))
    serial = counters.reserve_numbers(run, counters.SERIAL)
    ledger_rows = ledger.post_commission_ledger(
        run.written("commission_postings"), settings, serial
    )
    run.append("stock_ledger", ledger_rows)


def trace_lineage(run: Run, settings: RunSettings) -> None:
    """Write only the lineage, using the numbers and IDs that a full settlement would assign."""
    settlement = Settlement(run, settings)
    settlement.group()
    settlement.link()


def preview_item_lineage(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return each feed row that would be settled, linked to the posting for its item."""
    costs = valuation.landed_costs(tables, settings)
    valued_positions = costing.value_positions(
        valuation.get_open_positions(tables), costs
    )
    positions = materialize(valued_positions, "positions")
    transactions = netting.get_position_transactions(
        positions, tables["tran_feed"], tables["code_rules"]
    )
    [serial] = counters.find_first_free_numbers(tables, [counters.SERIAL]).values()
    return lineage.build_item_lineage(transactions, serial)
