"""Jobs that drain virtual-transfer rows and commission postings from the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.operators import items, ledger, violations
from tallyard.plans.validation import handle_findings
from tallyard.settings import RunSettings
from tallyard.sources.store import Run
from tallyard.sources.tables import Tables


def move_ledger_rows(
    run: Run, settings: RunSettings, strict: bool = False, hold_back: bool = False
) -> None:
    """Atomically append flagged rows to the feed, archive them and remove them from the ledger.

    Args:
        strict: Raise `RunAborted` if a row would be archived without a supplier.
        hold_back: Leave such rows in the ledger and record them in `held_documents` instead.
    """
    flagged_ledger = run.keep(_get_flagged_ledger(run.tables))
    item_sources = run.tables["item_sources"]
    rows_to_move = flagged_ledger.filter("moves")
    retained_rows = flagged_ledger.filter(~col("moves"))
    findings = violations.find_supplier_violations(rows_to_move, item_sources)
    handle_findings(run, findings, rows_to_move.select("tran_id"), strict, hold_back)
    if hold_back:
        held_documents = run.written("held_documents")
        retained_rows = retained_rows.unionByName(
            rows_to_move.join(held_documents, "tran_id", "semi")
        )
        rows_to_move = rows_to_move.join(held_documents, "tran_id", "anti")
    run.replace("stock_ledger", retained_rows)
    append_to_history(run, settings, rows_to_move, item_sources)
    run.append(
        "tran_feed",
        exclude_already_copied(run.tables, ledger.to_feed_rows(rows_to_move)),
    )


def append_to_interface(run: Run) -> None:
    """Copy flagged rows to the feed only, and record them so later runs do not duplicate them."""
    feed_rows = run.keep(ledger.to_feed_rows(get_rows_to_move(run.tables)))
    run.append("tran_feed", exclude_already_copied(run.tables, feed_rows))
    run.replace("copied_ledger_rows", feed_rows)


def purge_ledger(run: Run) -> None:
    """Remove flagged rows from the ledger without copying or archiving them."""
    run.replace("stock_ledger", _get_flagged_ledger(run.tables).filter(~col("moves")))


def append_to_history(
    run: Run, settings: RunSettings, ledger_rows: DataFrame, item_sources: DataFrame
) -> None:
    """Archive moved ledger rows with their supplier, destination and posting date."""
    rows_with_supplier = items.attach_primary_supplier(ledger_rows, item_sources)
    run.append("history", ledger.to_history_rows(rows_with_supplier, settings))


def get_rows_to_move(tables: Tables) -> DataFrame:
    """Return the ledger rows flagged to move, with the to_loc of their virtual transfer, if any."""
    return _get_flagged_ledger(tables).filter("moves").drop("moves")


def exclude_already_copied(tables: Tables, rows_to_move: DataFrame) -> DataFrame:
    """Filter out rows that `append_to_interface` has already copied to the feed."""
    return rows_to_move.join(tables["copied_ledger_rows"], "tran_id", "anti")


def _get_flagged_ledger(tables: Tables) -> DataFrame:
    virtual_transfers = ledger.select_virtual_transfers(tables["transfer_headers"])
    return ledger.select_ledger_to_move(tables["stock_ledger"], virtual_transfers)
