"""Reverse a settlement that was published in error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.functions import col, lit

from tallyard.functions.identifiers import has_serial
from tallyard.operators import ledger, stock
from tallyard.plans import counters
from tallyard.plans.fulfilment import apply_stock_changes
from tallyard.settings import RunSettings, SettingsError
from tallyard.sources.store import Run


def reverse_settlement(
    run: Run,
    settings: RunSettings,
    settlement_id: str,
    mentioned: Mapping[str, int] | None = None,
) -> None:
    """Reverse the ledger rows and stock changes created by a settlement.

    Reversal entries are appended to the feed and the history. Netting and valuation are not rerun,
    and nothing published by the settlement or later runs is deleted, preserving the audit trail.
    Leftover postings that the settlement only archived are not reversed. This job is idempotent.

    Args:
        mentioned: Precomputed `counters.get_max_referenced_numbers` result for the source tables,
            if available.
    """
    tables = run.tables
    settlement_run = run.tables.find_run(settlement_id)
    if not settlement_run or not {"history", "work_groups"} <= {
        part.table for part in settlement_run.wrote
    }:
        raise SettingsError(f"no settlement has been published as {settlement_id}")
    if not tables["reversed_runs"].filter(col("run_id") == settlement_id).isEmpty():
        return

    settlement_serial = settlement_run.counters[counters.SERIAL] - 1
    settlement_rows = tables["history"].filter(has_serial(settlement_serial))
    reversal_serial = counters.reserve_numbers(
        run, counters.SERIAL, mentioned=mentioned
    )
    run.append(
        "history",
        ledger.build_reversal_entries(settlement_rows, settings, reversal_serial),
    )
    run.append(
        "reversed_runs",
        tables.spark.range(1).select(lit(settlement_id).alias("run_id")),
    )
    run.append("tran_feed", run.written("history"))
    apply_stock_changes(run, stock.compute_ledger_changes(run.written("history")))
