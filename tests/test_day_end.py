"""Tests for job sequences on a shared store: day end, reruns in any order and reversals."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyard import RunAborted, SettingsError, Tables, run_day_end, run_settlement
from tallyard.functions.identifiers import original_tran_id
from tallyard.operators.stock import select_balances
from tallyard.plans import counters, fulfilment, ledger_drain
from tallyard.plans.chosen_transfers import fulfil_chosen_transfers
from tallyard.plans.day_end import DOCUMENT_JOBS
from tallyard.plans.reversal import reverse_settlement
from tallyard.reports.document_audits import item_location_totals
from tallyard.sources.schemas import REQUIRED_COLUMNS, UNIQUE_KEYS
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

DAY_END_INPUTS = {
    "tran_feed": [
        make_movement("sale", "A", 1, 3, 6),
        make_movement("return", "A", 4, 1, None),
    ],
    "code_rules": RULES,
    "item_catalog": [catalog_item("A")],
    "item_sources": [source("A")],
    "transfer_docs": [
        transfer(1, "A", make_transfer_line("A", 5), context_type="COMM"),
        transfer(2, "S", make_transfer_line("A", 4, ship_qty=3)),
        transfer(3, "S", make_transfer_line("A", 2)),
    ],
    "shipment_lines": [make_shipment_line(20, 2, "A", 3, to_loc=777)],
    "stock_ledger": [
        make_movement("leftover", "A", 95, 1, gl_ref_no=1),
        make_movement("unsupplied", "B", 30, 1, ref_no_1=1),
    ],
}
EXPECTED_FINDINGS = [("no_shipment", 3, None), ("no_supplier", None, "unsupplied")]


def assert_invariants_hold(tables: Tables) -> None:
    for name in ("tran_feed", "stock_ledger", "item_stock"):
        records = tables[name].collect()
        assert not [
            row
            for row in records
            for column in REQUIRED_COLUMNS[name]
            if row[column] is None
        ]
        assert len(
            {tuple(row[column] for column in UNIQUE_KEYS[name]) for row in records}
        ) == len(records)


def collect_results(tables: Tables) -> list[list[tuple]]:
    movement_dfs = (tables[name] for name in ("stock_ledger", "tran_feed", "history"))
    return [
        rows(tables["item_stock"]),
        *(rows(df.drop("tran_id", "ref_no_1")) for df in movement_dfs),
    ]


def test_rerunning_and_reordering_jobs_causes_no_data_loss_or_duplicates(make_store):
    store = make_store(**DAY_END_INPUTS)
    batch_df = store.snapshot()["tran_feed"]
    job_order = "book book receive copy receive settle copy drain book close fulfil drain close fulfil"
    for step, name in enumerate(job_order.split()):
        if name == "settle":
            tables = run_settlement(store, str(step), SETTINGS, batch_df)
        elif name == "copy":
            tables = store.publish(str(step), ledger_drain.append_to_interface)
        else:
            tables = store.publish(str(step), DOCUMENT_JOBS[name], SETTINGS)
        assert_invariants_hold(tables)
    tables = store.publish("check", fulfilment.check_documents)
    assert set(EXPECTED_FINDINGS) <= set(rows(tables["document_violations"]))

    baseline_store = make_store(**DAY_END_INPUTS)
    run_day_end(baseline_store, "evening", SETTINGS)
    baseline = run_day_end(baseline_store, "evening", SETTINGS)
    assert (
        len(baseline.run_ids) == 6
        and rows(baseline["document_violations"]) == EXPECTED_FINDINGS
    )
    assert collect_results(tables) == collect_results(baseline)


@pytest.mark.parametrize(
    ("name", "finding"),
    [("receive", EXPECTED_FINDINGS[0]), ("drain", EXPECTED_FINDINGS[1])],
)
def test_strict_job_aborts_on_invalid_document_unless_hold_back_is_set(
    make_store, name, finding
):
    store = make_store(**DAY_END_INPUTS)
    job = DOCUMENT_JOBS[name]
    with pytest.raises(RunAborted, match=finding[0]):
        store.publish(name, job, SETTINGS, strict=True)
    assert store.snapshot().parts == ()
    tables = store.publish(name, job, SETTINGS, strict=True, hold_back=True)
    assert rows(tables["held_documents"]) == [finding]
    assert ("unsupplied",) in rows(tables["stock_ledger"], "tran_id")


def test_fulfil_chosen_transfers_is_idempotent(spark, make_store):
    store = make_store(**DAY_END_INPUTS)
    transfer_ids_df = spark.range(1, 5).toDF("tsf_no")
    for run_id, outcome in (("once", "closed"), ("again", "skipped")):
        tables = store.publish(
            run_id, fulfil_chosen_transfers, SETTINGS, transfer_ids_df
        )
        expected_outcomes = [(1, outcome), (2, outcome), (3, "no_shipment")]
        assert rows(tables["transfer_outcomes"]) == expected_outcomes
        assert rows(select_balances(tables["item_stock"])) == [
            ("A", 100, -5, -6, 0, 0),
            ("A", 200, 5, 0, -6, 0),
            ("A", 777, 3, 0, 0, -3),
        ]


def test_reversal_is_idempotent_and_preserves_later_runs(make_store):
    store = make_store(**DAY_END_INPUTS)
    feed_df = store.snapshot()["tran_feed"]
    for tran_id in ("sale", "return"):
        before = run_settlement(
            store, tran_id, SETTINGS, feed_df.filter(feed_df.tran_id == tran_id)
        )
    for run_id in ("undo", "undo-again"):
        tables = store.publish(run_id, reverse_settlement, SETTINGS, "sale")

    original_df = before.written_by("sale", "history").filter("tran_id != 'leftover'")
    reversal_df = tables["history"].subtract(before["history"])
    assert Counter(
        rows(reversal_df, original_tran_id("tran_id"), "loc", "units", "post_date")
    ) == Counter(
        (row.tran_id, row.loc, -row.units, TODAY) for row in original_df.collect()
    )
    assert tables["tran_feed"].count() == before["tran_feed"].count() + 5
    assert rows(tables["item_stock"], "loc", "on_hand") == [
        (100, 0),
        (9006, 1),
        (9009, -1),
    ]
    assert_invariants_hold(tables)
    for invalid_run_id in ("unknown", "undo"):
        with pytest.raises(SettingsError, match=invalid_run_id):
            store.publish("refused", reverse_settlement, SETTINGS, invalid_run_id)


def test_counters_skip_gap_search_for_in_range_ids(make_store, monkeypatch):
    monkeypatch.setattr(
        counters, "_last_before_gap", lambda *_: pytest.fail("searched for gaps")
    )
    tables = make_store(
        tran_feed=[make_movement("CS4-1", "A", 30, 1, ref_no_1=2**40)],
        shipment_lines=[make_shipment_line(20, 2, "A", 3)],
    ).snapshot()
    next_ids = counters.find_first_free_numbers(tables, counters.COUNTERS)
    assert next_ids == {"transfer": 2**40 + 1, "shipment": 21, "serial": 5}


def test_item_location_totals_include_null_and_unmatched_keys(spark):
    def make_df(extra_columns: str, values: str):
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS t(item, loc{extra_columns})"
        )

    totals_df = item_location_totals(
        make_df(", on_hand, reserved, expected, in_transit", "('A', 1, 1, 2, 3, 4)"),
        make_df("", "(NULL, 1), ('B', 1)"),
        make_df("", "(NULL, 1), (NULL, 1), ('B', 2)"),
        make_df(", units, total_cost", "(NULL, 1, 5, NULL), ('C', 1, 6, 7)"),
    )
    assert Counter(map(tuple, totals_df.collect())) == {
        ("A", 1, 1, 2, 3, 4, 0, 0, 0, 0, 0): 1,
        ("B", 1, 0, 0, 0, 0, 1, 0, 0, 0, 0): 1,
        ("B", 2, 0, 0, 0, 0, 0, 1, 0, 0, 0): 1,
        ("C", 1, 0, 0, 0, 0, 0, 0, 1, 6, 7): 1,
        (None, 1, 0, 0, 0, 0, 1, 2, 1, 5, 0): 1,
    }
