"""Checks for documents that cannot be completed and ledger rows that cannot be archived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tallyard import codes
from tallyard.operators.items import primary_supplier_rows
from tallyard.operators.joins import join_large, join_lookup
from tallyard.operators.ledger import attach_transfer_destination, is_archived
from tallyard.operators.netting import POSITION_KEY
from tallyard.operators.transfers import GROUP_KEY, compute_control_counts
from tallyard.sources.schemas import OUTPUT_TABLES, add_missing_columns


def _union_violations(table_name: str, **violations_by_check: DataFrame) -> DataFrame:
    """Union the violations from several checks, filling missing columns with nulls."""
    columns = OUTPUT_TABLES[table_name].columns
    tagged_dfs = (
        df.withColumn("check_name", lit(check_name))
        for check_name, df in violations_by_check.items()
    )
    return reduce(
        DataFrame.union,
        (add_missing_columns(df, columns).select(*columns) for df in tagged_dfs),
    )


def _find_rows_without_supplier(df: DataFrame, item_sources: DataFrame) -> DataFrame:
    items_with_supplier = primary_supplier_rows(item_sources).select("item").distinct()
    return join_large(df, items_with_supplier, ["item"], "anti")


def settlement_violations(
    open_positions: DataFrame, leftover_postings: DataFrame, item_sources: DataFrame
) -> DataFrame:
    """Return all violations that abort a strict settlement.

    Args:
        open_positions: The positions to settle, with supplier_id and n_sources.
        leftover_postings: Postings from earlier runs that the settlement would archive.
    """
    return _union_violations(
        "settlement_violations",
        empty_transfer=compute_control_counts(open_positions)
        .filter(col("n_lines") == 0)
        .select(*GROUP_KEY),
        posting_without_supplier=open_positions.filter(isnull("supplier_id")),
        leftover_without_supplier=_find_rows_without_supplier(
            leftover_postings.select(*POSITION_KEY, "tran_id"), item_sources
        ),
    )


def find_receiving_violations(shipments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the transfers from `get_transfer_shipments` with no shipment or nothing to receive."""
    receivable_shipments = receipts.select("shipment").distinct()
    unreceivable_transfers = join_lookup(
        shipments, receivable_shipments, ["shipment"], "anti"
    )
    check_name = when(isnull("shipment"), "no_shipment").otherwise("empty_receipt")
    findings = unreceivable_transfers.select(check_name.alias("check_name"), "tsf_no")
    return add_missing_columns(findings, OUTPUT_TABLES["document_violations"].columns)


def find_supplier_violations(ledger: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Return the ledger rows that would be archived without a primary supplier."""
    rows_to_archive = ledger.filter(is_archived()).select("tran_id", "item")
    return _union_violations(
        "document_violations",
        no_supplier=_find_rows_without_supplier(rows_to_archive, item_sources),
    )


def find_transfer_violations(ledger: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ledger rows that have a transfer code but reference no stored transfer."""
    transfer_rows = ledger.filter(col("tran_code").isin(*codes.TRANSFER_CODES))
    rows_with_destination = attach_transfer_destination(
        transfer_rows.select("tran_id", "ref_no_1"), headers
    )
    return _union_violations(
        "document_violations",
        no_transfer=rows_with_destination.filter(isnull("to_loc")),
    )
