"""Reconciliation of a published settlement against its work groups' expected row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyard import codes
from tallyard.functions.decimals import sum_or_zero
from tallyard.operators.transfers import (
    LEDGER_ROWS_PER_LINE,
    LEG_KEY,
    build_numbered_legs,
)
from tallyard.settings import RunSettings
from tallyard.sources.tables import Tables


def run_counts(tables: Tables, run_id: str, settings: RunSettings) -> DataFrame:
    """Count a run's published rows per transfer and table, and check them for completeness.

    A transfer is `complete` if it has one header, the line, ledger and lineage counts expected
    for its work group, and a received quantity equal to the quantity on its lines.
    """

    def aggregate_by_transfer(
        table: str, key_col: str, count_alias: str, **sum_cols: str
    ) -> DataFrame:
        df = tables.written_by(run_id, table)
        if table == "history":
            df = df.filter(col("tran_code").isin(*codes.TRANSFER_CODES))
        totals = [
            sum_or_zero(column).alias(alias) for alias, column in sum_cols.items()
        ]
        return df.groupBy(col(key_col).alias("tsf_no")).agg(
            count("*").alias(count_alias), *totals
        )

    actual_counts = [
        aggregate_by_transfer("transfer_headers", "tsf_no", "n_headers"),
        aggregate_by_transfer(
            "transfer_lines", "tsf_no", "n_lines", transferred_qty="tsf_qty"
        ),
        aggregate_by_transfer(
            "shipment_lines",
            "distro_no",
            "n_receipt_lines",
            received_qty="qty_received",
        ),
        aggregate_by_transfer("history", "ref_no_1", "n_ledger_rows"),
        aggregate_by_transfer("lineage", "ref_tsf_no", "n_lineage"),
    ]
    expected_counts = build_numbered_legs(
        tables.written_by(run_id, "work_groups"), settings
    ).select("tsf_no", *LEG_KEY, "n_staged", col("n_lines").alias("n_lines_due"))
    comparison = reduce(
        lambda acc, counts: acc.join(counts, "tsf_no", "left"),
        actual_counts,
        expected_counts,
    )
    is_complete = (
        (col("n_headers") == 1)
        & (col("n_lines") == col("n_lines_due"))
        & (col("n_ledger_rows") == col("n_lines_due") * LEDGER_ROWS_PER_LINE)
        & (col("n_lineage") == col("n_staged"))
        & (col("received_qty") == col("transferred_qty"))
    )
    return comparison.fillna(0).withColumn("complete", is_complete).drop("n_lines_due")
