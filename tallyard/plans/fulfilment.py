"""Jobs for the lifecycle of stored transfers: entered, approved, shipped, closed.

Each job rewrites only the open documents of one status and the affected stock buckets. Jobs that
accept `chosen` process the transfers whose tsf_no is in that DataFrame, or all if it is None.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyard import codes
from tallyard.operators import items, ledger, shipping, stock, transfers, violations
from tallyard.operators.joins import join_lookup
from tallyard.operators.numbering import number_rows
from tallyard.operators.transfers import (
    Transform,
    filter_by_transfers,
    change_chosen,
    has_status,
)
from tallyard.plans import counters, validation
from tallyard.settings import RunSettings
from tallyard.sources.store import Rows, Run
from tallyard.sources.tables import Tables


def approve_transfers(run: Run, chosen: DataFrame | None = None) -> None:
    """Approve entered transfers, marking stock reserved at source and expected at destination."""
    approve = partial(transfers.set_status, status=codes.APPROVED)
    _update_transfers(run, codes.ENTERED, chosen, approve, approve)
    lines = get_shippable_lines(run.tables, chosen, codes.ENTERED)
    apply_stock_changes(
        run, stock.compute_transfer_changes(lines, col("tsf_qty"), stock.RESERVE)
    )


def post_transfer_ledger(
    run: Run, settings: RunSettings, chosen: DataFrame | None = None
) -> None:
    """Post both sides of every approved, shippable line to the ledger exactly once.

    `booked_transfers` tracks posted transfers while they remain approved, to prevent duplicates.
    """
    tables = run.tables
    previously_booked = run.tables["booked_transfers"]
    still_approved = filter_by_transfers(
        _headers(tables, codes.APPROVED), previously_booked
    ).select("tsf_no")
    selected_transfers = _headers(tables, codes.APPROVED, chosen).select("tsf_no")
    run.replace("booked_transfers", still_approved.union(selected_transfers).distinct())

    unbooked_lines = join_lookup(
        get_shippable_lines(tables, chosen), previously_booked, ["tsf_no"], "anti"
    )
    lines = items.attach_item_hierarchy(unbooked_lines, tables["item_catalog"])
    serial = counters.reserve_numbers(run, counters.SERIAL)
    run.append("stock_ledger", ledger.post_transfer_ledger(lines, settings, serial))


def ship_transfers(run: Run, chosen: DataFrame | None = None) -> None:
    """Ship approved transfers in full. Transfers with no shippable lines remain approved."""
    lines = get_shippable_lines(run.tables, chosen)
    apply_stock_changes(run, compute_shipping_changes(lines))
    ship_headers = partial(transfers.set_status, status=codes.SHIPPED)
    transfers_to_ship = lines.select("tsf_no").distinct()
    _update_transfers(
        run, codes.APPROVED, transfers_to_ship, ship_headers, shipping.ship_lines
    )
    run.append("shipment_lines", create_numbered_shipments(run, lines))


def get_shipments_to_receive(
    tables: Tables, chosen: DataFrame | None = None
) -> DataFrame:
    """Return the shipment to receive for each shipped transfer."""
    shipped_headers = _headers(tables, codes.SHIPPED, chosen)
    return shipping.get_transfer_shipments(shipped_headers, tables["shipment_lines"])


def get_pending_receipts(tables: Tables, shipments: DataFrame) -> DataFrame:
    """Return the lines pending receipt for the given shipments."""
    return shipping.select_receipt_lines(
        shipments, tables["shipment_lines"], tables["item_catalog"]
    )


def receive_transfers(
    run: Run,
    settings: RunSettings,
    chosen: DataFrame | None = None,
    strict: bool = False,
    hold_back: bool = False,
) -> None:
    """Receive the shipments of shipped transfers and report any that cannot be received.

    Args:
        strict: Raise `RunAborted` if a transfer has no shipment or nothing to receive.
        hold_back: Leave such transfers unchanged and record them in `held_documents` instead.
    """
    shipments = get_shipments_to_receive(run.tables, chosen)
    receipts = run.keep(get_pending_receipts(run.tables, shipments))
    findings = violations.find_receiving_violations(shipments, receipts)
    validation.handle_findings(
        run, findings, shipments.select("tsf_no"), strict, hold_back
    )
    receive = partial(shipping.receive_shipments, receipts=receipts, settings=settings)
    run.update("shipment_lines", shipping.IS_PENDING, receive)
    apply_stock_changes(run, compute_receiving_changes(run, receipts))


def close_transfers(
    run: Run, settings: RunSettings, chosen: DataFrame | None = None
) -> None:
    """Close shipped transfers, cancelling and releasing their unshipped quantities."""
    release_stock(run, chosen)
    _update_transfers(
        run,
        codes.SHIPPED,
        chosen,
        lambda headers: transfers.close_headers(headers, settings),
        lambda lines: transfers.close_lines(lines, settings),
    )
    purge_close_queue(run, chosen)


def release_stock(run: Run, chosen: DataFrame | None = None) -> None:
    """Release stock that shipped transfers reserved but did not ship, as part of closing."""
    lines = filter_by_transfers(
        run.tables["transfer_lines"].filter(has_status(codes.SHIPPED)), chosen
    )
    apply_stock_changes(run, compute_closing_changes(lines))


def purge_close_queue(
    run: Run, chosen: DataFrame | None = None, status: str = codes.SHIPPED
) -> None:
    """Remove the close queue entries for transfers with the given status, as part of closing."""
    transfers_to_close = _headers(run.tables, status, chosen)
    run.replace(
        "close_queue",
        transfers.purge_close_queue(run.tables["close_queue"], transfers_to_close),
    )


def fulfil_transfers(
    run: Run, settings: RunSettings, chosen: DataFrame | None = None
) -> None:
    """Ship, receive and close approved transfers, writing each table once.

    Items missing from the catalog cannot be received and remain in transit.
    """
    _update_transfers(
        run,
        codes.APPROVED,
        chosen,
        lambda headers: transfers.close_headers(headers, settings),
        lambda lines: transfers.close_lines(shipping.ship_lines(lines), settings),
    )
    purge_close_queue(run, chosen, codes.APPROVED)
    lines = get_shippable_lines(run.tables, chosen)
    catalog_items = run.tables["item_catalog"].select("item")
    shipment_lines = create_numbered_shipments(run, lines)
    run.append(
        "shipment_lines",
        shipping.mark_matching_received(shipment_lines, catalog_items, settings),
    )
    receipt_changes = stock.compute_receipt_changes(run.written("shipment_lines"))
    apply_stock_changes(
        run,
        compute_shipping_changes(lines).unionByName(
            receipt_changes, allowMissingColumns=True
        ),
    )


def check_documents(run: Run) -> None:
    """Report the transfers that cannot be received and the ledger rows that cannot be archived."""
    tables = run.tables
    ledger_rows = run.tables["stock_ledger"]
    shipments = get_shipments_to_receive(tables)
    receiving_violations = violations.find_receiving_violations(
        shipments, get_pending_receipts(tables, shipments)
    )
    supplier_violations = violations.find_supplier_violations(
        ledger_rows, tables["item_sources"]
    )
    transfer_violations = violations.find_transfer_violations(
        ledger_rows, tables["transfer_headers"]
    )
    findings = receiving_violations.unionByName(supplier_violations).unionByName(
        transfer_violations
    )
    validation.report_findings(
        run, findings, shipments.select("tsf_no"), ledger_rows.select("tran_id")
    )


def get_shippable_lines(
    tables: Tables, chosen: DataFrame | None, status: str = codes.APPROVED
) -> DataFrame:
    """Return the shippable lines of the selected transfers with the given status."""
    lines = tables["transfer_lines"].filter(
        has_status(status) & shipping.is_shippable()
    )
    return filter_by_transfers(lines, chosen)


def create_numbered_shipments(run: Run, lines: DataFrame) -> DataFrame:
    """Create one newly numbered shipment per approved transfer from `get_shippable_lines` rows."""
    max_shipments = _headers(run.tables, codes.APPROVED).count()
    start_number = counters.reserve_numbers(run, counters.SHIPMENT, max_shipments)
    transfers_to_ship = (
        lines.select("tsf_no", "status")
        .distinct()
        .withColumn("size", lit(max_shipments))
    )
    numbered_transfers = number_rows(
        transfers_to_ship, ["status"], ["tsf_no"], "size", "place"
    )
    shipment_numbers = numbered_transfers.select(
        "tsf_no", (col("place") + (start_number - 1)).alias("shipment")
    )
    return shipping.create_shipments(join_lookup(lines, shipment_numbers, ["tsf_no"]))


def compute_shipping_changes(lines: DataFrame) -> DataFrame:
    """Compute the stock changes for shipping the lines from `get_shippable_lines` in full."""
    return stock.compute_transfer_changes(lines, col("tsf_qty"), stock.SHIP)


def compute_receiving_changes(run: Run, receipts: DataFrame) -> DataFrame:
    """Compute the stock changes for receiving the lines from `get_pending_receipts`.

    Destinations with an unknown location type are appended to `assumed_locations`.
    """
    tables = run.tables
    changes = stock.compute_receipt_changes(receipts)
    location_types = stock.resolve_location_types(
        changes, tables["item_stock"], tables["transfer_headers"]
    )
    location_types = run.keep(location_types)
    run.append("assumed_locations", location_types.filter("assumed"))
    return join_lookup(changes, location_types.drop("assumed"), ["loc"])


def compute_closing_changes(lines: DataFrame) -> DataFrame:
    """Compute the stock changes for closing shipped lines."""
    unshipped_qty = transfers.unshipped_qty()
    short_shipped_lines = lines.filter(isnotnull("item") & (unshipped_qty > 0))
    return stock.compute_transfer_changes(
        short_shipped_lines, unshipped_qty, stock.RELEASE
    )


def apply_stock_changes(run: Run, changes: Rows) -> None:
    """Aggregate stock changes and upsert them into item_stock, rewriting only affected buckets."""

    def compute_totals() -> DataFrame:
        return stock.aggregate_changes(changes() if callable(changes) else changes)

    run.upsert("item_stock", compute_totals, stock.apply_changes)


def _headers(tables: Tables, status: str, chosen: DataFrame | None = None) -> DataFrame:
    return filter_by_transfers(
        tables["transfer_headers"].filter(has_status(status)), chosen
    )


def _update_transfers(
    run: Run,
    status: str,
    chosen: DataFrame | None,
    header_transform: Transform,
    line_transform: Transform,
) -> None:
    for table_name, transform in (
        ("transfer_headers", header_transform),
        ("transfer_lines", line_transform),
    ):
        update_selected = partial(change_chosen, chosen=chosen, change=transform)
        run.update(table_name, f"status = '{status}'", update_selected)
