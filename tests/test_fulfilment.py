"""Tests for the table writes of transfer and ledger jobs that their query results do not cover."""

from __future__ import annotations

from datetime import date

from tallyard.plans import fulfilment, ledger_drain, settlement_parts
from tallyard.queries import fulfilment as queries
from tests.building import (
    RULES,
    SETTINGS,
    TODAY,
    catalog_item,
    make_transfer_line,
    make_movement,
    make_shipment_line,
    source,
    transfer,
)
from tests.comparing import rows

BALANCE_COLUMNS = ("loc", "on_hand", "reserved", "expected", "in_transit")


def test_transfer_lifecycle_updates_status_and_stock(make_store):
    store = make_store(
        transfer_docs=[
            transfer(
                1,
                "I",
                make_transfer_line("A", 5),
                make_transfer_line("A", 2),
                close_queue=["T", "P"],
            )
        ],
        item_catalog=[catalog_item("A")],
        item_stock=[{"item": "A", "loc": 100, "loc_type": "S", "on_hand": 10}],
    )
    lifecycle_steps = [
        (
            fulfilment.approve_transfers,
            (),
            "A",
            [(100, 10, 7, 0, 0), (200, 0, 0, 7, 0)],
        ),
        (fulfilment.ship_transfers, (), "S", [(100, 3, 0, 0, 0), (200, 0, 0, 0, 7)]),
        (
            fulfilment.receive_transfers,
            (SETTINGS,),
            "S",
            [(100, 3, 0, 0, 0), (200, 7, 0, 0, 0)],
        ),
        (
            fulfilment.close_transfers,
            (SETTINGS,),
            "C",
            [(100, 3, 0, 0, 0), (200, 7, 0, 0, 0)],
        ),
    ]
    for job, args, expected_status, expected_stock in lifecycle_steps:
        for attempt in ("once", "again"):
            tables = store.publish(f"{job.__name__}-{attempt}", job, *args)
            assert rows(tables["transfer_headers"], "status") == [(expected_status,)]
            assert rows(tables["transfer_lines"], "status") == [(expected_status,)] * 2
            assert rows(tables["item_stock"], *BALANCE_COLUMNS) == expected_stock

    assert rows(tables["transfer_lines"], "ship_qty", "cancelled_qty") == [
        (2, None),
        (5, None),
    ]
    received = rows(
        tables["shipment_lines"], "qty_received", "status_code", "receive_date"
    )
    assert received == [(7, "R", TODAY)]
    assert rows(tables["close_queue"]) == [(1, "P")]
    assert rows(tables["item_stock"], "loc", "loc_type") == [(100, "S"), (200, "W")]


def test_fulfil_leaves_unknown_items_in_transit_and_other_transfers_unchanged(
    make_store,
):
    store = make_store(
        transfer_docs=[
            transfer(
                1,
                "A",
                make_transfer_line("A", 5),
                make_transfer_line("unknown", 2),
                make_transfer_line(None, 1),
                close_queue=["T"],
            ),
            transfer(2, "S", make_transfer_line("A", 4), close_queue=["T"]),
        ],
        shipment_lines=[make_shipment_line(50, 2, "A", 4)],
        item_catalog=[catalog_item("A")],
    )
    tables = store.publish("fulfil", fulfilment.fulfil_transfers, SETTINGS)
    assert rows(tables["shipment_lines"], "shipment", "item", "status_code") == [
        (50, "A", "A"),
        (51, "A", "R"),
        (51, "unknown", "A"),
    ]
    assert rows(tables["transfer_lines"], "tsf_no", "item", "status", "ship_qty") == [
        (1, "A", "C", 5),
        (1, "unknown", "C", 2),
        (1, None, "C", None),
        (2, "A", "S", None),
    ]
    assert rows(tables["transfer_headers"], "tsf_no", "close_date") == [
        (1, TODAY),
        (2, None),
    ]
    assert rows(tables["close_queue"]) == [(2, "T")]


def test_close_cancels_quantity_differences_but_releases_only_shortfalls(make_store):
    lines = [
        make_transfer_line("A", 5, ship_qty=ship_qty, cancelled_qty=9)
        for ship_qty in (None, 3, 5, 6)
    ]
    store = make_store(transfer_docs=[transfer(1, "S", *lines)])
    tables = store.publish("close", fulfilment.close_transfers, SETTINGS)
    quantities = rows(tables["transfer_lines"], "ship_qty", "cancelled_qty")
    assert quantities == [(3, 2), (5, 9), (6, -1), (None, 5)]
    assert rows(tables["item_stock"], *BALANCE_COLUMNS) == [
        (100, 0, -7, 0, 0),
        (200, 0, 0, -7, 0),
    ]


def test_shipment_for_transfer_takes_max_of_each_column_independently(spark, make_dir):
    shipment_lines = [
        make_shipment_line(1, 1, "A", 1, bol_no="Z"),
        make_shipment_line(2, 1, "A", 1, bol_no="A"),
    ]
    input_dir = make_dir(
        transfer_docs=[transfer(1, "S")], shipment_lines=shipment_lines
    )
    assert rows(queries.shipment_for_transfer(spark, input_dir)) == [(1, 2, "Z", 200)]


def test_receive_counts_duplicate_lines_once_and_reports_unreceivable_transfers(
    make_store,
):
    store = make_store(
        transfer_docs=[transfer(tsf_no, "S") for tsf_no in (1, 2, 3)],
        shipment_lines=[
            *[make_shipment_line(10, 1, "A", 4)] * 2,
            make_shipment_line(10, 1, "A", 100, status_code=None),
            make_shipment_line(20, 2, "A", 100, status_code="R"),
        ],
        item_catalog=[catalog_item("A")],
    )
    tables = store.publish("receive", fulfilment.receive_transfers, SETTINGS)
    assert rows(tables["item_stock"]) == [("A", 200, "W", 4, 0, 0, -4)]
    assert rows(tables["shipment_lines"], "qty_received") == [
        (4,),
        (4,),
        (None,),
        (None,),
    ]
    assert rows(tables["document_violations"], "check_name", "tsf_no") == [
        ("empty_receipt", 2),
        ("no_shipment", 3),
    ]


def test_receive_infers_or_defaults_location_type_for_diverted_shipments(make_store):
    store = make_store(
        transfer_docs=[
            transfer(1, "S"),
            transfer(2, "S", from_loc=300, from_loc_type="W"),
        ],
        shipment_lines=[
            make_shipment_line(n, n, "A", 4, to_loc=loc)
            for n, loc in ((1, 300), (2, 400))
        ],
        item_catalog=[catalog_item("A")],
    )
    tables = store.publish("receive", fulfilment.receive_transfers, SETTINGS)
    assert rows(tables["item_stock"], "loc", "loc_type") == [(300, "W"), (400, "S")]
    assert rows(tables["assumed_locations"]) == [(400, "S")]


def test_ship_updates_only_selected_transfers_and_affected_stock_buckets(
    spark, make_store
):
    store = make_store(
        transfer_docs=[
            *(transfer(n, "A", make_transfer_line("0", 5)) for n in (1, 2)),
            transfer(3, "A"),
        ],
        item_stock=[
            dict(item=str(n), loc=100, loc_type="S", on_hand=9) for n in range(200)
        ],
    )
    tables = store.publish(
        "ship", fulfilment.ship_transfers, spark.range(1, 9, 2).toDF("tsf_no")
    )
    assert rows(tables["transfer_headers"], "tsf_no", "status") == [
        (1, "S"),
        (2, "A"),
        (3, "A"),
    ]
    [part] = tables.current_parts("item_stock")
    assert len(part.buckets) <= 2 and tables["item_stock"].count() == 201
    changed_df = tables["item_stock"].filter("on_hand != 9")
    assert rows(changed_df, "item", "loc", "on_hand") == [("0", 100, 4), ("0", 200, 0)]


SALE_INPUTS = {
    "tran_feed": [make_movement("1", "A", 1, 3, 6)],
    "code_rules": RULES,
    "item_catalog": [catalog_item("A")],
    "item_sources": [source("A")],
}


def test_new_virtual_transfers_are_approved_with_stock_rows_and_reservations(
    make_store,
):
    tables = make_store(**SALE_INPUTS).publish(
        "new", settlement_parts.create_virtual_transfers, SETTINGS
    )
    assert rows(tables["transfer_headers"], "status", "close_date") == [("A", None)] * 2
    assert rows(tables["item_stock"], *BALANCE_COLUMNS) == [
        (100, 0, 3, 3, 0),
        (9006, 0, 3, 0, 0),
        (9009, 0, 0, 3, 0),
    ]


def test_range_items_is_idempotent(make_store):
    store = make_store(
        **SALE_INPUTS, item_stock=[{"item": "A", "loc": 9006, "loc_type": "W"}]
    )
    for run_id in ("once", "again"):
        tables = store.publish(run_id, settlement_parts.range_items, SETTINGS)
        assert rows(tables["item_stock"], "loc", "on_hand") == [(9006, None), (9009, 0)]


def test_postings_have_unique_ids_program_name_and_null_retail_values(make_store):
    store = make_store(**SALE_INPUTS)
    store.publish("once", settlement_parts.post_commission, SETTINGS)
    ledger_df = store.publish("again", settlement_parts.post_commission, SETTINGS)[
        "stock_ledger"
    ]
    assert ledger_df.select("tran_id").distinct().count() == 2
    postings = rows(
        ledger_df, "pgm_name", "total_retail", "adj_code", "ref_no_1", "ref_no_2"
    )
    assert postings == [("commission_settlement", None, None, None, None)] * 2


DRAIN_INPUTS = {
    "transfer_docs": [transfer(1, "C", context_type="COMM"), transfer(2, "C")],
    "tran_feed": [make_movement("in", "A", 1, 1)],
    "stock_ledger": [
        make_movement("in", "A", 30, 1, ref_no_1=1, tran_date=date(2024, 6, 30)),
        make_movement("sale", "A", 1, 1, ref_no_1=1),
        make_movement(
            "posting", "B", 95, 1, ref_no_1=1, gl_ref_no=1, tran_date=date(2024, 7, 2)
        ),
        make_movement("undated", "A", 95, 1, gl_ref_no=1, tran_date=None),
        make_movement("real transfer", "A", 30, 1, ref_no_1=2),
        make_movement("no reason", "A", 95, 1),
    ],
    "item_sources": [source("A", 7), source("A", 3)],
}


def test_move_ledger_rows_updates_ledger_feed_and_history_together(make_store):
    tables = make_store(**DRAIN_INPUTS).publish(
        "drain", ledger_drain.move_ledger_rows, SETTINGS
    )
    assert rows(tables["history"], "tran_id", "post_date", "supplier_id", "to_loc") == [
        ("in", date(2024, 7, 1), 3, 200),
        ("posting", date(2024, 7, 2), None, None),
        ("undated", date(2024, 7, 1), 3, None),
    ]
    assert tables["tran_feed"].count() == 1 + 4
    assert rows(tables["stock_ledger"], "tran_id") == [
        ("no reason",),
        ("real transfer",),
    ]
    assert rows(tables["document_violations"]) == [("no_supplier", None, "posting")]


def test_append_to_interface_is_idempotent(make_store):
    store = make_store(**DRAIN_INPUTS)
    for run_id in ("once", "again"):
        assert (
            store.publish(run_id, ledger_drain.append_to_interface)["tran_feed"].count()
            == 1 + 4
        )
