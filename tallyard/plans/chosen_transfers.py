"""Fulfil selected transfers, starting from each transfer's current status."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallyard import codes
from tallyard.operators import shipping, transfers, violations
from tallyard.operators.transfers import (
    Transform,
    filter_by_transfers,
    change_chosen,
    has_status,
)
from tallyard.plans import fulfilment, validation
from tallyard.settings import RunSettings
from tallyard.sources.store import Run

_IS_OPEN = f"status IN ('{codes.APPROVED}', '{codes.SHIPPED}')"


def fulfil_chosen_transfers(run: Run, settings: RunSettings, chosen: DataFrame) -> None:
    """Ship the selected transfers that are approved, then receive and close all shipped selections.

    `transfer_outcomes` records each result: closed, skipped because of its status, or left open
    with a no_shipment or empty_receipt violation.

    Args:
        chosen: Any number of rows with a tsf_no. Duplicate and unknown numbers are ignored.
    """
    tables = run.tables
    headers = run.keep(
        filter_by_transfers(
            tables["transfer_headers"].select("tsf_no", "status"), chosen
        )
    )
    shippable_lines = fulfilment.get_shippable_lines(tables, headers)
    new_lines = run.keep(fulfilment.create_numbered_shipments(run, shippable_lines))
    pending_lines = (
        tables["shipment_lines"].filter(shipping.IS_PENDING).unionByName(new_lines)
    )

    new_shipments = shipping.get_transfer_shipments(
        headers.filter(has_status(codes.APPROVED)), new_lines
    )
    shipments = run.keep(
        new_shipments.unionByName(fulfilment.get_shipments_to_receive(tables, headers))
    )
    receipts = run.keep(
        shipping.select_receipt_lines(shipments, pending_lines, tables["item_catalog"])
    )
    updated_lines = shipping.receive_shipments(pending_lines, receipts, settings)
    run.replace("shipment_lines", updated_lines, where=shipping.IS_PENDING)

    findings = violations.find_receiving_violations(shipments, receipts)
    validation.report_findings(run, findings, shipments.select("tsf_no"))
    outcome_if_open = coalesce("check_name", lit("closed"))
    outcome = when(expr(_IS_OPEN), outcome_if_open).otherwise("skipped")
    headers_with_findings = headers.join(findings, "tsf_no", "left")
    run.replace(
        "transfer_outcomes", headers_with_findings.withColumn("outcome", outcome)
    )
    transfers_to_close = run.written("transfer_outcomes").filter(
        col("outcome") == "closed"
    )
    _move_documents(
        run,
        settings,
        new_lines.selectExpr("distro_no AS tsf_no").distinct(),
        transfers_to_close,
    )

    previously_shipped_lines = tables["transfer_lines"].filter(
        has_status(codes.SHIPPED)
    )
    stock_changes = [
        fulfilment.compute_shipping_changes(shippable_lines),
        fulfilment.compute_receiving_changes(run, receipts),
        fulfilment.compute_closing_changes(
            filter_by_transfers(previously_shipped_lines, transfers_to_close)
        ),
    ]
    fulfilment.apply_stock_changes(run, reduce(DataFrame.unionByName, stock_changes))


def _move_documents(
    run: Run,
    settings: RunSettings,
    transfers_to_ship: DataFrame,
    transfers_to_close: DataFrame,
) -> None:
    def update_table(table_name: str, ship: Transform, close: Transform) -> None:
        def ship_and_close(df: DataFrame) -> DataFrame:
            return change_chosen(
                change_chosen(df, transfers_to_ship, ship), transfers_to_close, close
            )

        run.update(table_name, _IS_OPEN, ship_and_close)

    ship_headers = partial(transfers.set_status, status=codes.SHIPPED)
    update_table(
        "transfer_headers",
        ship_headers,
        partial(transfers.close_headers, settings=settings),
    )
    update_table(
        "transfer_lines",
        shipping.ship_lines,
        partial(transfers.close_lines, settings=settings),
    )
    run.replace(
        "close_queue",
        transfers.purge_close_queue(run.tables["close_queue"], transfers_to_close),
    )
