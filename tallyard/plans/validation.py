"""Validate a batch or stored documents before a run is published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct

from tallyard.operators.joins import hint_shuffle_join
from tallyard.operators.ledger import IS_POSTING
from tallyard.operators.violations import settlement_violations
from tallyard.plans import valuation
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Run, TableStore
from tallyard.sources.tables import Tables


@dataclass(frozen=True)
class Verdict:
    """The result of validating a batch: all `violations` and a message with one example."""

    violations: DataFrame
    n_violations: int
    message: str

    @classmethod
    def of(cls, violations: DataFrame) -> Verdict:
        """Build a result from a violations DataFrame."""
        count, example = violations.agg(F.count("*"), F.min(struct("*"))).first()
        if not count:
            return cls(violations, 0, "no violations")
        non_null_fields = {
            name: value for name, value in example.asDict().items() if value is not None
        }
        return cls(violations, count, f"{count} violations, such as {non_null_fields}")

    @property
    def may_proceed(self) -> bool:
        """Whether validation passed, so a strict run can proceed."""
        return self.n_violations == 0


class RunAborted(RuntimeError):
    """Raised when a strict run finds violations. Nothing is published."""

    def __init__(self, run_id: str, result: Verdict) -> None:
        super().__init__(f"run {run_id} aborted: {result.message}")
        self.verdict = result


class SettlementAborted(RunAborted):
    """Raised when a strict settlement finds violations."""


def check_settlement(
    store: TableStore, run_id: str, batch: DataFrame | None = None
) -> Verdict:
    """Validate a batch, publish only its violations report and return the result."""

    def validate(run: Run) -> None:
        tables = run.tables
        sources = run.tables["item_sources"]
        positions = run.keep(valuation.get_positions_with_supplier(tables, batch))
        leftover_postings = get_leftover_postings(
            tables, settles_anything=not positions.isEmpty()
        )
        violations = settlement_violations(positions, leftover_postings, sources)
        run.replace("settlement_violations", violations)

    return Verdict.of(
        store.publish(run_id, validate).written_by(run_id, "settlement_violations")
    )


def get_leftover_postings(tables: Tables, settles_anything: bool) -> DataFrame:
    """Return the existing ledger rows to archive together with a settlement's new rows.

    This is every commission posting, or none if there is nothing to settle. Once a run has
    replaced the input postings, only the published rows need to be scanned.
    """
    postings_replaced = IS_POSTING in tables.record.hidden.get("stock_ledger", ())
    ledger_rows = (
        tables.published("stock_ledger")
        if postings_replaced
        else tables["stock_ledger"]
    )
    return ledger_rows.filter(IS_POSTING).filter(lit(settles_anything))


def abort_on_violations(
    run: Run, violations: DataFrame, error_cls: type[RunAborted] = RunAborted
) -> None:
    """Raise `error_cls` if there are any violations."""
    if not violations.isEmpty():
        # A failed run's directory is deleted, so materialize a copy of the report for the caller.
        raise error_cls(run.run_id, Verdict.of(materialize(violations, "violations")))


def report_findings(run: Run, violations: DataFrame, *checked_ids: DataFrame) -> None:
    """Replace the `document_violations` rows of the checked documents, preserving all others.

    Args:
        checked_ids: IDs of the checked documents, as single-column DataFrames (tsf_no or tran_id).
    """
    retained = run.tables["document_violations"]
    for document_ids in checked_ids:
        [join_key] = document_ids.columns
        unchecked = retained.filter(isnotnull(join_key)).join(
            hint_shuffle_join(document_ids), join_key, "anti"
        )
        retained = retained.filter(isnull(join_key)).unionByName(unchecked)
    run.replace("document_violations", retained.unionByName(violations))


def handle_findings(
    run: Run,
    violations: DataFrame,
    checked_ids: DataFrame,
    strict: bool,
    hold_back: bool,
) -> None:
    """Record held-back documents or abort a strict run; report violations if the run continues."""
    if hold_back:
        run.append("held_documents", violations)
    elif strict:
        abort_on_violations(run, violations)
    report_findings(run, violations, checked_ids)
