"""Ship transfers in full and receive their shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyard import codes
from tallyard.functions.decimals import sum_amount
from tallyard.functions.identifiers import bill_of_lading
from tallyard.operators.joins import join_large
from tallyard.settings import RunSettings
from tallyard.sources.schemas import SHIPMENT_LINE_SCHEMA, add_missing_columns

# SQL predicate for shipment lines awaiting receipt. Lines with a null status are not pending.
IS_PENDING = f"status_code != '{codes.RECEIVED}'"


def is_shippable() -> Column:
    """Return a predicate for transfer lines with a non-null item and a positive quantity."""
    return isnotnull("item") & (col("tsf_qty") > 0)


def ship_lines(lines: DataFrame) -> DataFrame:
    """Mark transfer lines as shipped and set ship_qty to the full quantity on shippable lines."""
    ship_qty = when(is_shippable(), col("tsf_qty")).otherwise(col("ship_qty"))
    return lines.withColumns({"status": lit(codes.SHIPPED), "ship_qty": ship_qty})


def create_shipments(lines: DataFrame) -> DataFrame:
    """Aggregate shippable lines with shipment numbers into pending shipment lines per item."""
    manifest = lines.groupBy("shipment", "tsf_no", "to_loc", "item").agg(
        sum_amount("tsf_qty").alias("qty_expected")
    )
    shipment_lines = manifest.select(
        "shipment",
        bill_of_lading(col("shipment")).alias("bol_no"),
        "to_loc",
        col("tsf_no").alias("distro_no"),
        lit(codes.TRANSFER_DOCUMENT).alias("distro_type"),
        "item",
        "qty_expected",
        lit(codes.AWAITED).alias("status_code"),
    )
    return add_missing_columns(shipment_lines, SHIPMENT_LINE_SCHEMA)


def get_transfer_shipments(
    transfers: DataFrame, shipment_lines: DataFrame
) -> DataFrame:
    """Return the shipment, bill of lading and destination used to receive each transfer.

    Each column is an independent maximum, so the values can come from different shipments when a
    transfer has several. All three are null for a transfer without a shipment.
    """
    max_per_transfer = (
        shipment_lines.filter(col("distro_type") == codes.TRANSFER_DOCUMENT)
        .groupBy(col("distro_no").alias("tsf_no"))
        .agg(*(F.max(name).alias(name) for name in ("shipment", "bol_no", "to_loc")))
    )
    return transfers.select("tsf_no").join(max_per_transfer, "tsf_no", "left")


def select_receipt_lines(
    shipments: DataFrame, shipment_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Select pending lines for catalog items on the shipments from `get_transfer_shipments`.

    Each shipment is received once and in full, even if several documents share it. Duplicate
    lines are removed.
    """
    destinations = shipments.groupBy("shipment").agg(F.max("to_loc").alias("to_loc"))
    pending = shipment_lines.filter(IS_PENDING).select(
        "shipment",
        "item",
        "carton",
        "distro_no",
        "distro_type",
        "qty_expected",
        "weight_received",
        "weight_received_uom",
    )
    inbound_lines = join_large(pending, destinations, ["shipment"]).distinct()
    enriched = join_large(
        inbound_lines, catalog.select("item", "item_desc", "standard_uom"), ["item"]
    )
    return enriched.select(
        "shipment",
        "to_loc",
        "item",
        "item_desc",
        "carton",
        "distro_no",
        "distro_type",
        "qty_expected",
        col("qty_expected").alias("qty_received"),
        "standard_uom",
        "weight_received",
        "weight_received_uom",
        lit(codes.AVAILABLE_TO_SELL).alias("inv_status"),
    )


def _received_values(settings: RunSettings) -> dict[str, Column]:
    return {
        "status_code": lit(codes.RECEIVED),
        "qty_received": col("qty_expected"),
        "receive_date": lit(settings.business_date),
    }


def mark_received(shipment_lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Mark shipment lines as received on the business date with their expected quantity."""
    return shipment_lines.withColumns(_received_values(settings))


def mark_matching_received(
    pending: DataFrame, received_keys: DataFrame, settings: RunSettings
) -> DataFrame:
    """Mark pending lines as received if they match `received_keys`, whose rows must be distinct."""
    flagged_keys = received_keys.withColumn("_arrived", lit(True))
    updates = {
        name: when(col("_arrived"), value).otherwise(col(name))
        for name, value in _received_values(settings).items()
    }
    joined = join_large(pending, flagged_keys, received_keys.columns, "left")
    return joined.withColumns(updates).select(*pending.columns)


def receive_shipments(
    pending: DataFrame, receipts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Mark pending lines that match `select_receipt_lines` as received, including duplicates."""
    return mark_matching_received(
        pending, receipts.select("shipment", "item").distinct(), settings
    )
