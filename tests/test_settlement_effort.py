"""Tests for settlement read and shuffle volumes, and for optimization correctness on edge cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tallyard import run_settlement
from tallyard.operators import prefilter
from tallyard.operators.ledger import IS_POSTING
from tallyard.plans import counters, validation
from tallyard.queries.settlement import (
    settlement_all_or_nothing,
    settlement_consecutive_runs,
    settlement_reversal,
)
from tallyard.sources.records import RunRecord
from tests.building import (
    RULES,
    SETTINGS,
    catalog_item,
    make_cost,
    make_movement,
    price_event,
    make_rate,
    source,
)
from tests.comparing import rows
from tests.measuring import measured

LARGE_ROW_COUNT = 5000
# A and B have a primary source, E has none.
REFERENCE_TABLES = {
    "code_rules": RULES,
    "item_catalog": [catalog_item(item) for item in "ABE"],
    "item_sources": [source("A"), source("B"), source("E", primary_country_ind="N")],
}
# One sale before the month-end cutoff, and one with a null timestamp that falls in the next batch.
TWO_BATCH_FEED = [
    make_movement("t1", "A", 1, 1, 5, tran_data_timestamp=datetime(2024, 6, 1)),
    make_movement("t2", "A", 1, 2, 10),
]


def test_quarantine_does_not_shuffle_valid_rows(spark, make_store):
    purchases = [make_movement(f"p{n}", "A", 20, 1) for n in range(LARGE_ROW_COUNT)]
    sales = [make_movement("t1", "A", 1, 1), make_movement("t2", "E", 1, 1)]
    store = make_store(
        tran_feed=[*purchases, *sales], stock_ledger=purchases, **REFERENCE_TABLES
    )
    with measured(spark) as metrics:
        tables = run_settlement(store, "day-1", SETTINGS, strict=True, hold_back=True)
    assert rows(tables["quarantine"], "tran_id") == [("t2",)]
    assert 0 < metrics.rows_shuffled < LARGE_ROW_COUNT / 10


def test_quarantines_only_unsourced_rows_when_bitmap_is_saturated(
    make_store, monkeypatch
):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", 1)
    unsourced_items = [None, "", "a", "A ", "E", *map(str, range(1000))]
    invalid_rows = [
        make_movement(f"h{n}", item, 1, None) for n, item in enumerate(unsourced_items)
    ]
    feed = [make_movement("t1", "A", 1, 1), *invalid_rows, *invalid_rows]
    store = make_store(
        tran_feed=feed,
        stock_ledger=[make_movement("l1", "B", 20, 1), *invalid_rows],
        **REFERENCE_TABLES,
    )
    tables = run_settlement(store, "day-1", SETTINGS, strict=True, hold_back=True)
    assert rows(tables["quarantine"], "held_from", "tran_id", "item") == sorted(
        (table, row["tran_id"], row["item"])
        for table in ("stock_ledger", "tran_feed", "tran_feed")
        for row in invalid_rows
    )


def test_two_strict_attempts_compute_net_positions_once(spark, make_dir):
    # Sales of items missing from the catalog are shuffled twice per netting and once for lineage.
    uncataloged_sales = [
        make_movement(f"u{loc}", "U", 1, 1, loc=loc) for loc in range(LARGE_ROW_COUNT)
    ]
    input_dir = make_dir(
        tran_feed=[
            *uncataloged_sales,
            make_movement("t1", "A", 1, 1),
            make_movement("t2", "E", 1, 1, loc=101),
        ],
        **{**REFERENCE_TABLES, "item_sources": [source("A"), source("U")]},
    )
    with measured(spark) as metrics:
        attempts = settlement_all_or_nothing(spark, input_dir)
    assert rows(attempts) == [
        (1, "aborted", 2, 0, 0, 0, 0, 0),
        (2, "published", 0, 1, 2, 2, 5, 2),
    ]
    assert 0 < metrics.rows_shuffled < 4 * LARGE_ROW_COUNT


def test_two_runs_and_reversal_scan_source_tables_for_used_numbers_once(
    spark, make_dir
):
    # The ledger has no postings, so it is read only to find the numbers it references.
    purchases = [
        make_movement(f"CS7-{n}", "A", 20, 1, ref_no_1=n)
        for n in range(LARGE_ROW_COUNT)
    ]
    input_dir = make_dir(
        tran_feed=TWO_BATCH_FEED, stock_ledger=purchases, **REFERENCE_TABLES
    )
    with measured(spark) as metrics:
        entries = settlement_reversal(spark, input_dir)
    assert [tran_id[:11] for (tran_id,) in rows(entries, "tran_id")] == [
        "CS10-R-CS8-"
    ] * 5
    assert entries.filter(f"ref_no_1 >= {LARGE_ROW_COUNT}").count() == 4
    assert LARGE_ROW_COUNT <= metrics.rows_read < 2 * LARGE_ROW_COUNT


@pytest.mark.parametrize(
    "references, first",
    [([], 1), ([None, -5, 77, 77], 78), ([77, 2**62, 2**63 - 1], 78)],
)
def test_precomputed_max_references_give_same_free_numbers(
    make_store, references, first
):
    feed = [make_movement("CS", None, 20, 1, ref_no_1=number) for number in references]
    source_tables = make_store(tran_feed=feed).snapshot()
    max_referenced = counters.get_max_referenced_numbers(source_tables)
    for counter_value in (1, 100):
        record = RunRecord(counters=dict.fromkeys(counters.COUNTERS, counter_value))
        tables = replace(source_tables, record=record)
        expected = {
            "transfer": max(first, counter_value),
            "shipment": counter_value,
            "serial": counter_value,
        }
        assert counters.find_first_free_numbers(tables, counters.COUNTERS) == expected
        assert (
            counters.find_first_free_numbers(
                tables, counters.COUNTERS, mentioned=max_referenced
            )
            == expected
        )


def test_consecutive_runs_compute_landed_costs_once(spark, make_dir):
    # A has duplicate cost rows, B has a null cost, and E has no cost row.
    later_sales = [
        make_movement("t3", "B", 1, 1, loc=101),
        make_movement("t3", "E", 1, 1, loc=102),
    ]
    input_dir = make_dir(
        tran_feed=[*TWO_BATCH_FEED, *later_sales, make_movement("t4", None, 1, 1)],
        cost_history=[*[make_cost("A", 3)] * LARGE_ROW_COUNT, make_cost("B", None)],
        price_events=map(price_event, "AB"),
        fx_rates=[make_rate("EUR", 1)],
        **REFERENCE_TABLES,
    )
    with measured(spark) as metrics:
        totals = settlement_consecutive_runs(spark, input_dir)
    postings = rows(
        totals.filter("tran_code = 95"), "run_no", "loc", "units", "total_cost"
    )
    assert postings == [
        (1, 100, -1, -3),
        (2, 100, -2, -6),
        (2, 101, -1, 0),
        (2, 102, -1, 0),
    ]
    assert LARGE_ROW_COUNT <= metrics.rows_read < 2 * LARGE_ROW_COUNT


def test_source_ledger_is_not_scanned_for_already_moved_postings(spark, make_store):
    postings = [
        make_movement(f"p{n}", None, 95, 1, gl_ref_no=1) for n in range(LARGE_ROW_COUNT)
    ]
    store = make_store(
        stock_ledger=[*postings, postings[0], make_movement("other", "A", 95, 1)]
    )
    retained_postings = validation.get_leftover_postings(store.snapshot(), True).filter(
        "tran_id = 'p0'"
    )
    tables = store.publish(
        "day-1", lambda run: run.replace("stock_ledger", retained_postings, IS_POSTING)
    )
    with measured(spark) as metrics:
        assert (
            rows(validation.get_leftover_postings(tables, True), "tran_id", "item")
            == [("p0", None)] * 2
        )
    assert metrics.rows_read == 2
