"""End-to-end tests of settlement results and run modes on a small, hand-calculated batch."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyard import SettlementAborted, Tables, check_settlement, run_settlement
from tallyard.operators.netting import representative_rows
from tallyard.plans import counters, fulfilment, ledger_drain, settlement_parts
from tallyard.plans.settlement import Settlement
from tests.building import (
    RULES,
    SETTINGS,
    TODAY,
    catalog_item,
    make_cost,
    make_expense,
    make_movement,
    make_pack,
    price_event,
    make_rate,
    source,
)
from tests.comparing import rows

# A nets to -8 (landed cost 1.20 x 7.60 + 0.45). B, a pack, nets to +3 (landed cost 12 + 0.80).
# C nets to zero. D nets to -1 and has no VAT rate, so it has no landed cost.
BATCH_INPUTS = {
    "tran_feed": [
        make_movement("t1", "A", 1, 10, 100),
        make_movement("t2", "A", 4, 2, 22),
        make_movement("t3", "B", 22, 3, 45, gl_ref_no=2),
        make_movement("t4", "C", 1, 5, 50),
        make_movement("t5", "C", 4, 5, 55),
        make_movement("t6", "A", 20, 7, 70),
        make_movement("t7", "A", 1, 0, 9),
        make_movement("t8", "D", 1, 1, 4),
    ],
    "code_rules": RULES,
    "item_catalog": [
        catalog_item("A"),
        make_pack("B", [("X", 2), ("Y", 3)]),
        catalog_item("C"),
        catalog_item("D", vat_rates=[]),
    ],
    "item_sources": [source(item) for item in "ABCD"],
    "cost_history": [make_cost("A", 1.2, "USD"), make_cost("B", 12), make_cost("D", 3)],
    "price_events": [price_event(item) for item in "ABD"],
    "fx_rates": [make_rate("USD", 7.6), make_rate("EUR", 1)],
    "item_expenses": [
        make_expense("A", "NCDTY", 0.3),
        make_expense("A", "MCEXP", 0.1),
        make_expense("A", "NCEXP", 0.05),
        make_expense("A", "MCDTY", 9),
        make_expense("X", "NCPKG", 0.25),
        make_expense("Y", "MCFEE1", 0.1),
    ],
    "stock_ledger": [
        make_movement("old", "A", 95, 1, 9, gl_ref_no=1, tran_date=date(2024, 5, 2)),
        make_movement("stays", "A", 95, 1, 9, gl_ref_no=None),
    ],
    "item_stock": [
        {"item": "A", "loc": 100, "loc_type": "S", "on_hand": 20, "reserved": 1}
    ],
}
# The same inputs, plus an item with no source record that is the only item sold at store 101.
INVALID_BATCH_INPUTS = {
    **BATCH_INPUTS,
    "tran_feed": [
        *BATCH_INPUTS["tran_feed"],
        make_movement("t9", "E", 1, 2, 6, loc=101),
    ],
    "item_catalog": [*BATCH_INPUTS["item_catalog"], catalog_item("E")],
    "stock_ledger": [
        *BATCH_INPUTS["stock_ledger"],
        make_movement("nameless", None, 95, 1, gl_ref_no=1),
    ],
}


@pytest.fixture(scope="module")
def settled(make_store) -> Tables:
    return run_settlement(make_store(**BATCH_INPUTS), "day-1", SETTINGS, strict=True)


def collect_tables(tables: Tables) -> dict[str, list[tuple]]:
    return {part.table: rows(tables[part.table]) for part in tables.parts}


def test_transfers_balance_each_direction_through_both_warehouses(settled):
    columns = (
        "from_loc",
        "to_loc",
        "tsf_seq_no",
        "item",
        "tsf_qty",
        "tsf_cost",
        "ship_qty",
    )
    assert rows(settled["transfer_lines"], *columns) == [
        (100, 9006, 1, "B", 3, 15, 3),
        (100, 9009, 1, "A", 8, 9.75, 8),
        (100, 9009, 2, "D", 1, 4, 1),
        (9006, 100, 1, "A", 8, 9.75, 8),
        (9006, 100, 2, "D", 1, 4, 1),
        (9009, 100, 1, "B", 3, 15, 3),
    ]


def test_transfers_are_shipped_received_and_closed(settled):
    assert (
        rows(settled["transfer_headers"], "status", "close_date") == [("C", TODAY)] * 4
    )
    status_columns = ("status", "cancelled_qty", "publish_ind", "updated_by_rms_ind")
    assert (
        rows(settled["transfer_lines"], *status_columns) == [("C", None, "N", "Y")] * 6
    )
    shipments = settled["shipment_lines"]
    assert rows(shipments, "status_code", "receive_date") == [("R", TODAY)] * 6
    assert rows(shipments, "distro_no", "to_loc", "item", "qty_received") == rows(
        settled["transfer_lines"], "tsf_no", "to_loc", "item", "tsf_qty"
    )


def test_postings_are_valued_at_landed_cost(settled):
    assert rows(
        settled["commission_postings"], "item", "units", "unit_cost", "total_cost"
    ) == [
        ("A", -8, 9.57, -76.56),
        ("B", 3, 12.8, 38.4),
        ("D", -1, 0, 0),
    ]


def test_stock_only_changes_at_the_warehouses(settled):
    assert rows(settled["item_stock"]) == [
        ("A", 100, "S", 20, 1, 0, 0),
        ("A", 9006, "W", -8, 0, 0, 0),
        ("A", 9009, "W", 8, 0, 0, 0),
        ("B", 100, "S", 0, 0, 0, 0),
        ("B", 9006, "W", 3, 0, 0, 0),
        ("B", 9009, "W", -3, 0, 0, 0),
        ("D", 100, "S", 0, 0, 0, 0),
        ("D", 9006, "W", -1, 0, 0, 0),
        ("D", 9009, "W", 1, 0, 0, 0),
    ]


def test_new_rows_and_leftover_postings_move_to_feed_and_history(settled):
    history = settled["history"]
    assert history.count() == 12 + 3 + 1
    assert rows(settled.published("tran_feed")) == rows(
        history, *settled["tran_feed"].columns
    )
    assert settled["tran_feed"].count() == 8 + 16
    assert rows(settled["stock_ledger"], "tran_id") == [("stays",)]
    leftover_posting = history.filter("tran_id = 'old'")
    assert rows(leftover_posting, "post_date", "supplier_id", "to_loc") == [
        (date(2024, 7, 1), 7, None)
    ]


def test_lineage_references_last_ledger_rows_in_group(settled):
    history_by_id = {row.tran_id: row for row in settled["history"].collect()}
    links = settled["lineage"].collect()
    assert sorted(link.tran_id for link in links) == sorted(
        ["t1", "t2", "t3", "t8"] * 2
    )
    for link in links:
        last_item = "B" if link.tran_id == "t3" else "D"
        for code, tsf_no in ((30, link.ref_tsf_no), (32, link.ref_tsf_no), (95, None)):
            target = history_by_id[link[f"id_{code}"]]
            assert (target.tran_code, target.item, target.ref_no_1) == (
                code,
                last_item,
                tsf_no,
            )


def test_item_lineage_references_posting_for_same_item(spark, settled):
    item_by_posting_id = dict(
        rows(settled["history"].filter("tran_code = 95"), "tran_id", "item")
    )
    links = settlement_parts.preview_item_lineage(
        Tables(spark, settled.source_dir), SETTINGS
    )
    actual = rows(links, "tran_id", "id_95", "own_cost")
    assert [
        (tran_id, item_by_posting_id[posting_id], cost)
        for tran_id, posting_id, cost in actual
    ] == [
        ("t1", "A", -95.7),
        ("t2", "A", 19.14),
        ("t3", "B", 38.4),
        ("t8", "D", 0),
    ]


def test_selects_one_representative_row_per_position(make_store):
    staged = make_store(**BATCH_INPUTS).publish(
        "stage", settlement_parts.stage_transactions
    )
    representatives = representative_rows(staged["staged_transactions"])
    assert rows(representatives, "item", "abs_units", "abs_cost", "net_sign") == [
        ("A", 8, 78, -1),
        ("B", 3, 45, 1),
        ("C", 0, 5, 0),
        ("D", 1, 4, -1),
    ]
    staged_ids = rows(staged["staged_transactions"], "tran_id", "item")
    assert set(rows(representatives, "tran_id", "item")) <= set(staged_ids)


def test_running_jobs_separately_matches_full_run(make_store, settled):
    store = make_store(**BATCH_INPUTS)
    for job in (
        settlement_parts.create_virtual_transfers,
        fulfilment.post_transfer_ledger,
        fulfilment.fulfil_transfers,
        settlement_parts.post_commission,
        ledger_drain.move_ledger_rows,
    ):
        tables = store.publish(job.__name__, job, SETTINGS)
    for name in ("transfer_headers", "transfer_lines", "item_stock", "stock_ledger"):
        assert rows(tables[name]) == rows(settled[name])
    assert rows(tables["history"].drop("tran_id")) == rows(
        settled["history"].drop("tran_id")
    )


@pytest.mark.parametrize("steps_done", [3, 5])
def test_interrupted_run_stays_unpublished_and_can_be_restarted(
    make_store, settled, steps_done
):
    store = make_store(**BATCH_INPUTS)
    with store.attempt("day-1") as interrupted_run:
        for step in Settlement(interrupted_run, SETTINGS).steps()[:steps_done]:
            step()
    assert Path(interrupted_run.path, "item_stock", "_SUCCESS").exists()
    assert store.snapshot().parts == ()

    run_settlement(store, "day-1", SETTINGS)
    rerun_tables = run_settlement(store, "day-1", SETTINGS)
    assert rerun_tables.run_ids == ("day-1",)
    assert collect_tables(rerun_tables) == collect_tables(settled)


def test_results_are_independent_of_row_order_and_partitioning(make_store, settled):
    store = make_store(**{name: table[::-1] for name, table in BATCH_INPUTS.items()})
    batch = store.snapshot()["tran_feed"].repartition(5)
    assert collect_tables(
        run_settlement(store, "day-1", SETTINGS, batch)
    ) == collect_tables(settled)


def test_consecutive_runs_accumulate_stock_and_assign_unique_ids(make_store):
    store = make_store(**BATCH_INPUTS)
    feed = store.snapshot()["tran_feed"]
    run_settlement(store, "first", SETTINGS, feed.filter("tran_id = 't1'"))
    tables = run_settlement(store, "second", SETTINGS, feed.filter("tran_id = 't2'"))

    assert rows(tables["item_stock"], "loc", "on_hand") == [
        (100, 20),
        (9006, -8),
        (9009, 8),
    ]
    assert rows(tables["staged_positions"], "net_units") == [(2,)]
    for name, id_column, count in (
        ("history", "tran_id", 5 + 1 + 5),
        ("transfer_headers", "tsf_no", 4),
        ("shipment_lines", "shipment", 4),
    ):
        assert tables[name].agg(F.count("*"), count_distinct(id_column)).first() == (
            count,
            count,
        )


def test_transfer_numbering_skips_extreme_reference_numbers(make_store):
    existing_numbers = [2**63 - 1, 2**62, 2**62 - 1, 77, -(2**63)]
    purchases = [
        make_movement(f"CS{n}", "A", 20, 1, ref_no_1=n) for n in existing_numbers
    ]
    store = make_store(
        **{**BATCH_INPUTS, "tran_feed": [*BATCH_INPUTS["tran_feed"], *purchases]}
    )
    numbers = rows(
        run_settlement(store, "day-1", SETTINGS)["transfer_headers"], "tsf_no"
    )
    assert len(set(numbers)) == 4 and all(77 < number < 1000 for (number,) in numbers)


def test_counters_do_not_scan_previously_published_tables(make_store):
    tables = run_settlement(make_store(**BATCH_INPUTS), "day-1", SETTINGS)
    max_tsf_no = tables["transfer_headers"].agg(F.max("tsf_no")).first()[0]
    # Deliberately corrupt the files so that any read of a published table fails.
    for file in (
        file for part in tables.parts for file in Path(part.path).rglob("*.parquet")
    ):
        file.write_bytes(b"damaged")
    next_numbers = counters.find_first_free_numbers(tables, counters.COUNTERS)
    assert next_numbers == {
        "transfer": max_tsf_no + 1,
        "shipment": max_tsf_no + 1,
        "serial": 2,
    }


def test_non_strict_run_reports_violations_without_aborting(make_store):
    tables = run_settlement(make_store(**INVALID_BATCH_INPUTS), "day-1", SETTINGS)
    assert rows(tables["settlement_violations"]) == [
        ("empty_transfer", 101, "S", -1, None, None),
        ("leftover_without_supplier", 100, "S", None, None, "nameless"),
        ("posting_without_supplier", 101, "S", -1, "E", None),
    ]
    assert tables["transfer_headers"].count() == 6
    assert rows(tables["history"].filter("item = 'E'"), "tran_code", "supplier_id") == [
        (95, None)
    ]
    assert (
        rows(tables["lineage"].filter("item = 'E'"), "id_30", "id_32")
        == [(None, None)] * 2
    )


def test_strict_run_aborts_on_violations_and_leaves_no_output(make_store):
    store = make_store(**INVALID_BATCH_INPUTS)
    with pytest.raises(
        SettlementAborted, match="3 violations.*empty_transfer"
    ) as exc_info:
        run_settlement(store, "day-1", SETTINGS, strict=True)
    assert exc_info.value.verdict.violations.count() == 3
    assert store.snapshot().run_ids == ()
    assert not [path for path in Path(store.output_dir).rglob("*") if path.is_file()]


def test_strict_run_succeeds_when_invalid_rows_are_quarantined(make_store, settled):
    tables = run_settlement(
        make_store(**INVALID_BATCH_INPUTS),
        "day-1",
        SETTINGS,
        strict=True,
        hold_back=True,
    )
    quarantined = rows(tables["quarantine"], "held_from", "tran_id")
    assert quarantined == [("stock_ledger", "nameless"), ("tran_feed", "t9")]
    assert rows(tables["stock_ledger"], "tran_id") == [("nameless",), ("stays",)]
    assert rows(tables["history"]) == rows(settled["history"])


def test_check_settlement_reports_whether_run_may_proceed(make_store):
    assert check_settlement(make_store(**BATCH_INPUTS), "check").may_proceed
    assert not check_settlement(make_store(**INVALID_BATCH_INPUTS), "check").may_proceed


def test_no_ledger_rows_move_when_all_positions_net_to_zero(make_store):
    store = make_store(**INVALID_BATCH_INPUTS)
    batch = store.snapshot()["tran_feed"].filter("item = 'C'")
    tables = run_settlement(store, "day-1", SETTINGS, batch, strict=True)
    assert tables["history"].isEmpty()
    assert tables["stock_ledger"].count() == 3
