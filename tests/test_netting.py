"""Tests for transaction eligibility and netting rules."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard import TableStore
from tallyard.plans import catch_up
from tallyard.queries import settlement_steps as steps
from tests.building import (
    RULES,
    SETTINGS,
    catalog_item,
    make_cost,
    day,
    make_movement,
    price_event,
    make_rate,
    make_rule,
    source,
)
from tests.comparing import rows

RESULT_COLUMNS = ("item", "n_rows", "net_units", "net_amount", "net_sign")


def run_netting(spark, make_dir, feed, rules=RULES, catalog=(catalog_item("A"),)):
    input_dir = make_dir(tran_feed=feed, code_rules=rules, item_catalog=catalog)
    return rows(steps.net_positions(spark, input_dir), *RESULT_COLUMNS)


def test_direction_comes_from_units_and_transfer_cost_is_never_negative(
    spark, make_dir
):
    input_dir = make_dir(
        tran_feed=[
            make_movement("1", "A", 4, 5, 10),
            make_movement("2", "A", 1, 2, 40),
        ],
        code_rules=RULES,
        item_catalog=[catalog_item("A")],
        item_sources=[source("A")],
    )
    lines = steps.create_virtual_transfers(spark, input_dir)
    assert rows(lines, "leg", "net_sign", "tsf_qty", "tsf_cost") == [
        ("in", 1, 3, 10),
        ("out", 1, 3, 10),
    ]


def test_unsigned_rule_adds_to_row_count_but_not_to_totals(spark, make_dir):
    feed = [make_movement("1", "A", 23, 5, 10), make_movement("2", "A", 1, 1, None)]
    assert run_netting(spark, make_dir, feed) == [("A", 2, -1, 0, -1)]


def test_net_amount_is_null_when_all_costs_are_null(spark, make_dir):
    assert run_netting(spark, make_dir, [make_movement("1", "A", 1, 1, None)]) == [
        ("A", 1, -1, None, -1)
    ]


def test_reason_code_match_is_null_safe_and_applies_only_to_adjustments(
    spark, make_dir
):
    feed = [
        make_movement("1", "A", 22, 1, 1, gl_ref_no=None),
        make_movement("2", "A", 22, 10, 10, gl_ref_no=-1),
        make_movement("3", "A", 4, 100, 100, gl_ref_no=8),
    ]
    assert run_netting(
        spark, make_dir, feed, [make_rule(22, "+"), make_rule(4, "+", 9)]
    ) == [("A", 2, 101, 101, 1)]


def test_duplicate_flags_and_rules_multiply_rows(spark, make_dir):
    catalog = [catalog_item("A", comm_flags=["Y", None, "y", "Y", "Y"])]
    positions = run_netting(
        spark,
        make_dir,
        [make_movement("1", "A", 1, 1, 2)],
        [make_rule(1, "-")] * 2,
        catalog,
    )
    assert positions == [("A", 6, -6, -12, -1)]


def test_excludes_rows_with_mismatched_hierarchy(spark, make_dir):
    feed = [
        make_movement("1", "A", 1, 1, subclass=9),
        make_movement("2", "A", 1, 1, dept=None),
    ]
    assert run_netting(spark, make_dir, feed) == []


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("AB"),
            st.sampled_from([100, 101, 9006]),
            st.sampled_from([1, 4, 20, 23]),
            st.decimals(-5, 5, places=4),
        ),
        min_size=1,
    )
)
def test_net_units_change_only_warehouse_on_hand_stock(spark, make_dir, movements):
    input_dir = make_dir(
        tran_feed=[
            make_movement(str(n), item, code, units, loc=loc)
            for n, (item, loc, code, units) in enumerate(movements)
        ],
        code_rules=RULES,
        item_catalog=map(catalog_item, "AB"),
        item_sources=map(source, "AB"),
    )
    expected_on_hand = Counter()
    for item, _, code, units in movements:
        expected_on_hand[item, 9006] += units * {1: -1, 4: 1}.get(code, 0)
        expected_on_hand[item, 9009] -= units * {1: -1, 4: 1}.get(code, 0)

    stock = steps.settlement_stock(spark, input_dir).collect()
    assert (
        Counter({(row.item, row.loc): row.on_hand for row in stock}) == expected_on_hand
    )
    assert all(
        row.reserved == row.expected == row.in_transit == Decimal(0) for row in stock
    )


def test_merge_is_idempotent_and_writes_only_affected_buckets(
    spark, make_dir, tmp_path
):
    input_dir = make_dir(
        tran_feed=[
            make_movement("1", "A", 1, 2, 4),
            make_movement("2", "B", 1, 1),
            make_movement("3", "A", 4, 5),
        ],
        code_rules=RULES,
        item_catalog=map(catalog_item, "AB"),
    )
    store = TableStore(spark, str(tmp_path), input_dir, n_buckets=1000)
    feed = store.snapshot()["tran_feed"]
    store.publish("load-1", catch_up.merge_positions, feed.filter("tran_id < '3'"))
    for _ in range(2):
        tables = store.publish(
            "load-2", catch_up.merge_positions, feed.filter("tran_id = '3'")
        )
    assert rows(tables["net_positions"], *RESULT_COLUMNS) == [
        ("A", 2, 3, -4, 1),
        ("B", 1, -1, None, -1),
    ]
    assert rows(tables.written_by("load-2", "net_positions"), "item") == [("A",)]


def test_rows_with_null_timestamp_belong_to_later_load(spark, make_dir):
    timestamps = {
        "early": datetime(2024, 6, 30, 23, 59, 59, 999999),
        "late": datetime(2024, 7, 1),
    }
    names = ["early", "late", "never"]
    input_dir = make_dir(
        tran_feed=[
            make_movement(name, name, 1, 1, tran_data_timestamp=timestamps.get(name))
            for name in names
        ],
        code_rules=RULES,
        item_catalog=map(catalog_item, names),
    )
    assert rows(
        steps.incremental_position_merge(spark, input_dir), "item", "change_kind"
    ) == [
        ("early", "kept"),
        ("late", "inserted"),
        ("never", "inserted"),
    ]


def test_backfill_rerun_overwrites_only_requested_dates(spark, make_dir, tmp_path):
    def make_store_with_sales(*sales: tuple[int | None, int]) -> TableStore:
        input_dir = make_dir(
            tran_feed=[
                make_movement(
                    str(offset), "A", 1, units, tran_date=offset and day(offset)
                )
                for offset, units in sales
            ],
            code_rules=RULES,
            item_catalog=[catalog_item("A")],
            item_sources=[source("A")],
            cost_history=[make_cost("A", 2, since=-9), make_cost("A", 3, since=-2)],
            price_events=[price_event("A")],
            fx_rates=[make_rate("EUR", 1)],
        )
        return TableStore(spark, str(tmp_path), input_dir)

    initial_store = make_store_with_sales(
        (-10, 1), (-3, 1), (-2, 1), (-1, 1), (None, 1)
    )
    tables = initial_store.publish("all", catch_up.backfill_postings, SETTINGS)
    assert rows(tables["undated_transactions"], "tran_id") == [("None",)]

    corrected_store = make_store_with_sales((-3, 9), (-2, 5))
    tables = corrected_store.publish(
        "again", catch_up.backfill_postings, SETTINGS, [day(-2), day(-1)]
    )
    assert rows(tables["daily_postings"], "tran_date", "units", "total_cost") == [
        (day(-10), -1, 0),
        (day(-3), -1, -2),
        (day(-2), -5, -15),
    ]
