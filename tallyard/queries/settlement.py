"""End-to-end settlement queries: single, strict, restarted, consecutive and reversed runs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyard.functions.decimals import AMOUNT, sum_or_zero
from tallyard.functions.identifiers import original_tran_id
from tallyard.plans import counters, valuation
from tallyard.plans.reversal import reverse_settlement
from tallyard.plans.settlement import Settlement, run_settlement
from tallyard.plans.validation import SettlementAborted
from tallyard.queries.common import (
    DEFAULT_SETTINGS,
    RUN_ID,
    create_store,
    split_at_month_end,
)
from tallyard.reports import run_audits
from tallyard.reports.statements import history_totals
from tallyard.settings import RunSettings
from tallyard.sources.scratch import Scratch
from tallyard.sources.store import TableStore

log = logging.getLogger(__name__)

_HISTORY_DETAILS = (
    "item",
    "loc",
    "loc_type",
    "tran_code",
    "units",
    "total_cost",
    "ref_no_1",
    "tran_date",
    "post_date",
    "supplier_id",
    "to_loc",
)


def settlement_run(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Settle the full feed end to end and return the published history."""
    history = run_settlement(create_store(spark, data_dir), RUN_ID, settings)["history"]
    return history.select("tran_id", *_HISTORY_DETAILS)


def run_counts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Settle the full feed and reconcile the published row counts for each transfer."""
    tables = run_settlement(create_store(spark, data_dir), RUN_ID, settings)
    return run_audits.run_counts(tables, RUN_ID, settings)


def settlement_all_or_nothing(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return row counts for two strict runs, without and with quarantining unsourced items."""
    first_store = create_store(spark, data_dir)
    second_store = create_store(spark, data_dir)
    with Scratch(spark) as scratch:
        # Both attempts read the same input tables, so they can share the net positions.
        positions = scratch.keep(
            valuation.get_positions_with_supplier(first_store.snapshot()), "positions"
        )
        without_quarantine = _run_strict_attempt(
            first_store, settings, positions, attempt=1, hold_back=False
        )
        with_quarantine = _run_strict_attempt(
            second_store, settings, positions, attempt=2, hold_back=True
        )
    return without_quarantine.unionByName(with_quarantine)


def _run_strict_attempt(
    store: TableStore,
    settings: RunSettings,
    positions: DataFrame,
    attempt: int,
    hold_back: bool,
) -> DataFrame:
    run_id, n_violations = f"strict-{attempt}", 0
    try:
        run_settlement(
            store,
            run_id,
            settings,
            strict=True,
            hold_back=hold_back,
            positions=positions,
        )
    except SettlementAborted as exc:
        log.warning("%s", exc)
        n_violations = exc.verdict.n_violations

    tables = store.snapshot()
    table_by_metric = {
        "n_held": "quarantine",
        "n_transfers": "transfer_headers",
        "n_lines": "transfer_lines",
        "n_history": "history",
        "n_lineage": "lineage",
    }
    tagged_dfs = (
        tables.written_by(run_id, table).select(lit(metric).alias("counted_as"))
        for metric, table in table_by_metric.items()
    )
    return reduce(DataFrame.union, tagged_dfs).agg(
        lit(attempt).alias("attempt"),
        lit("published" if tables.find_run(run_id) else "aborted").alias("status"),
        lit(n_violations).cast("bigint").alias("n_violations"),
        *(
            count_if(col("counted_as") == metric).alias(metric)
            for metric in table_by_metric
        ),
    )


def settlement_restart(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate recovery: interrupt, restart and resubmit a run, then return totals per table."""
    store = create_store(spark, data_dir)
    with store.attempt(RUN_ID) as interrupted_run:
        steps = Settlement(interrupted_run, settings).steps()
        for step in steps[: len(steps) // 2]:
            step()
    run_settlement(store, RUN_ID, settings)
    tables = run_settlement(store, RUN_ID, settings)

    null_units = lit(None).cast(AMOUNT)
    published = {
        "transfer_headers": (tables.published("transfer_headers"), null_units),
        "transfer_lines": (tables.published("transfer_lines"), "tsf_qty"),
        "history": (tables["history"], "units"),
        "feed": (tables["tran_feed"], "units"),
        "ledger": (tables["stock_ledger"], "units"),
        "lineage": (tables["lineage"], null_units),
    }
    totals = (
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            sum_or_zero(units_col).alias("total_units"),
        )
        for name, (df, units_col) in published.items()
    )
    return reduce(DataFrame.unionByName, totals)


def settlement_consecutive_runs(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Settle the feed in two batches split at month end and return history totals per run."""
    store, _ = _settle_twice(spark, data_dir, settings)
    tables = store.snapshot()
    histories = (
        tables.written_by(run_id, "history").withColumn("run_no", lit(run_no))
        for run_no, run_id in enumerate(tables.run_ids, start=1)
    )
    return history_totals(reduce(DataFrame.unionByName, histories), "run_no")


def settlement_reversal(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Settle two batches, reverse the first, and return its reversal entries from the history."""
    store, max_referenced = _settle_twice(spark, data_dir, settings)
    tables = store.publish(
        "reversal", reverse_settlement, settings, "run-1", max_referenced
    )
    return tables.written_by("reversal", "history").select(
        "tran_id", original_tran_id("tran_id").alias("reversed_id"), *_HISTORY_DETAILS
    )


def _settle_twice(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> tuple[TableStore, dict[str, int]]:
    """Publish two runs and return the store and the highest numbers referenced in the input."""
    store = create_store(spark, data_dir)
    batches = split_at_month_end(store.snapshot()["tran_feed"], settings)
    # Both batches come from the input feed, so one scan of the input covers both runs.
    max_referenced = counters.get_max_referenced_numbers(store.snapshot())
    costs = None
    for run_no, batch in enumerate(batches, start=1):
        tables = run_settlement(
            store,
            f"run-{run_no}",
            settings,
            batch,
            mentioned=max_referenced,
            landed_costs=costs,
        )
        # Landed costs depend only on the settings and item tables, so reuse them across batches.
        costs = tables["landed_costs"]
    return store, max_referenced
