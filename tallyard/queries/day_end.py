"""Queries that run the document and ledger jobs as a day-end sequence or in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyard import codes
from tallyard.functions.decimals import sum_or_zero
from tallyard.plans.day_end import DOCUMENT_JOBS, run_day_end
from tallyard.plans.validation import RunAborted
from tallyard.queries.common import DEFAULT_SETTINGS, RUN_ID, create_store
from tallyard.reports.document_audits import item_location_totals
from tallyard.settings import RunSettings
from tallyard.sources.store import TableStore
from tallyard.sources.tables import Tables

log = logging.getLogger(__name__)

# Returns a job's rows with a `done` flag, plus the `units` used as a control total.
Progress = Callable[[Tables], list[DataFrame]]


def day_end_cycle(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full day-end cycle and aggregate stock, ledger, feed and history by item and loc."""
    tables = run_day_end(create_store(spark, data_dir), RUN_ID, settings)
    table_names = ("item_stock", "stock_ledger", "tran_feed", "history")
    return item_location_totals(*(tables[name] for name in table_names))


def documents_all_or_nothing(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return metrics for strict runs of receive and drain, each with and without `hold_back`."""
    attempts = (
        _run_strict_attempt(
            create_store(spark, data_dir), settings, job, get_progress, hold_back
        )
        for job, get_progress in (
            ("receive", _receiving_progress),
            ("drain", _draining_progress),
        )
        for hold_back in (False, True)
    )
    return reduce(DataFrame.unionByName, attempts)


def _receiving_progress(tables: Tables) -> list[DataFrame]:
    is_received = col("status_code").eqNullSafe(codes.RECEIVED).alias("done")
    return [
        tables["shipment_lines"].select(is_received),
        tables["item_stock"].selectExpr("on_hand units"),
    ]


def _draining_progress(tables: Tables) -> list[DataFrame]:
    return [
        tables["history"].select(lit(True).alias("done")),
        tables["stock_ledger"].select(lit(False).alias("done")),
        tables["tran_feed"].select("units"),
    ]


def _run_strict_attempt(
    store: TableStore,
    settings: RunSettings,
    job: str,
    get_progress: Progress,
    hold_back: bool,
) -> DataFrame:
    n_violations = 0
    try:
        store.publish(
            RUN_ID, DOCUMENT_JOBS[job], settings, strict=True, hold_back=hold_back
        )
    except RunAborted as exc:
        log.warning("%s", exc)
        n_violations = exc.verdict.n_violations

    tables = store.snapshot()
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, get_progress(tables), tables["held_documents"]).agg(
        lit(job).alias("job"),
        lit(2 if hold_back else 1).alias("attempt"),
        lit("published" if tables.find_run(RUN_ID) else "aborted").alias("status"),
        lit(n_violations).cast("bigint").alias("n_violations"),
        count("check_name").alias("n_held"),
        count_if("done").alias("n_done"),
        count_if(~col("done")).alias("n_left"),
        sum_or_zero("units").alias("total_units"),
    )
