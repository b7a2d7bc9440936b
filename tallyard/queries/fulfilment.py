"""Queries that reserve, ship, receive and close the stored transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions.decimals import QUANTITY
from tallyard.operators.items import HIERARCHY
from tallyard.operators.ledger import select_virtual_transfers
from tallyard.operators.stock import select_balances
from tallyard.plans import chosen_transfers, fulfilment
from tallyard.queries.common import DEFAULT_SETTINGS, run_once
from tallyard.reports.document_audits import transfer_listing, transfer_states
from tallyard.settings import RunSettings
from tallyard.sources.schemas import (
    LEDGER_SCHEMA,
    SHIPMENT_LINE_SCHEMA,
    conform_to_schema,
)
from tallyard.sources.tables import Tables


def _get_stock_balances(tables: Tables) -> DataFrame:
    return select_balances(tables["item_stock"])


def reserve_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve stock for the entered transfers, approve them and return all stock balances."""
    return _get_stock_balances(run_once(spark, data_dir, fulfilment.approve_transfers))


def ship_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the approved transfers in full and return the new shipment lines."""
    shipment_lines = run_once(spark, data_dir, fulfilment.ship_transfers).published(
        "shipment_lines"
    )
    return shipment_lines.select(
        "shipment",
        "bol_no",
        "to_loc",
        "distro_no",
        "distro_type",
        "item",
        "qty_expected",
    )


def post_transfer_ledger(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post both sides of every approved transfer line and return the new ledger rows."""
    tables = run_once(spark, data_dir, fulfilment.post_transfer_ledger, settings)
    return conform_to_schema(tables.published("stock_ledger"), LEDGER_SCHEMA).select(
        "tran_id",
        "item",
        *HIERARCHY,
        "loc",
        "loc_type",
        "tran_date",
        "tran_code",
        "units",
        "total_cost",
        "ref_no_1",
    )


def shipment_for_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment, bill of lading and destination for each shipped transfer."""
    return fulfilment.get_shipments_to_receive(Tables(spark, data_dir))


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines pending receipt on the latest shipment of each shipped transfer."""
    tables = Tables(spark, data_dir)
    return fulfilment.get_pending_receipts(
        tables, fulfilment.get_shipments_to_receive(tables)
    )


def receive_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Receive the shipped transfers and return all stock balances."""
    return _get_stock_balances(
        run_once(spark, data_dir, fulfilment.receive_transfers, settings)
    )


def receive_shipments(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Receive the shipped transfers and return all shipment lines."""
    tables = run_once(spark, data_dir, fulfilment.receive_transfers, settings)
    return conform_to_schema(tables["shipment_lines"], SHIPMENT_LINE_SCHEMA)


def close_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Close the shipped transfers and return all transfers with their lines."""
    tables = run_once(spark, data_dir, fulfilment.close_transfers, settings)
    listing = transfer_listing(tables["transfer_headers"], tables["transfer_lines"])
    input_type_casts = {
        name: col(name).cast(QUANTITY) for name in ("tsf_qty", "ship_qty")
    }
    return listing.withColumns(input_type_casts)


def release_stock_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the unshipped quantities of shipped transfers and return all stock balances."""
    return _get_stock_balances(run_once(spark, data_dir, fulfilment.release_stock))


def purge_close_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the shipped transfers from the close queue and return the remaining entries."""
    return run_once(spark, data_dir, fulfilment.purge_close_queue)["close_queue"]


def fulfil_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ship, receive and close the approved transfers, and return all stock balances."""
    return _get_stock_balances(
        run_once(spark, data_dir, fulfilment.fulfil_transfers, settings)
    )


def fulfil_chosen_transfers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fulfil only the virtual transfers and return the outcome and state of every transfer."""
    virtual_transfers = select_virtual_transfers(
        Tables(spark, data_dir)["transfer_headers"]
    )
    tables = run_once(
        spark,
        data_dir,
        chosen_transfers.fulfil_chosen_transfers,
        settings,
        virtual_transfers,
    )
    table_names = (
        "transfer_headers",
        "transfer_lines",
        "shipment_lines",
        "close_queue",
    )
    states = transfer_states(*(tables[name] for name in table_names))
    outcomes = tables["transfer_outcomes"].join(states, "tsf_no", "right")
    return outcomes.fillna("not_chosen", "outcome")


def document_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers that cannot be received and ledger rows that cannot be archived."""
    return run_once(spark, data_dir, fulfilment.check_documents)["document_violations"]
