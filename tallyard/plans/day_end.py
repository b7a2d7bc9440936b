"""Orchestration of the end-of-day jobs."""

from __future__ import annotations

from pyspark.sql import Column

from tallyard.plans import fulfilment, ledger_drain
from tallyard.plans.settlement import run_settlement
from tallyard.settings import RunSettings
from tallyard.sources.store import TableStore
from tallyard.sources.tables import Tables

DOCUMENT_JOBS = {
    "receive": fulfilment.receive_transfers,
    "close": fulfilment.close_transfers,
    "book": fulfilment.post_transfer_ledger,
    "fulfil": fulfilment.fulfil_transfers,
    "drain": ledger_drain.move_ledger_rows,
}


def run_day_end(
    store: TableStore,
    run_id: str,
    settings: RunSettings,
    batch_filter: Column | None = None,
) -> Tables:
    """Complete open transfers, drain the ledger, run settlement and return the updated tables.

    Each job is published as `<run_id>-<job>`, so an interrupted run resumes where it stopped.

    Args:
        batch_filter: Selects the settlement batch from the feed snapshot before the first job.
            Defaults to all rows. Rows that these jobs append to the feed are never in the batch.
    """
    for job_name, job in DOCUMENT_JOBS.items():
        tables = store.publish(f"{run_id}-{job_name}", job, settings)
    feed = tables.as_of(f"{run_id}-{next(iter(DOCUMENT_JOBS))}")["tran_feed"]
    batch = feed if batch_filter is None else feed.filter(batch_filter)
    return run_settlement(store, f"{run_id}-settle", settings, batch)
