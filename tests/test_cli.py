"""Tests for the command-line interface and run settings validation."""

from __future__ import annotations

import shutil
from dataclasses import asdict, replace
from datetime import datetime
from pathlib import Path

import pytest

from tallyard import RunSettings, SettingsError, TableStore
from tallyard.cli import EXIT_VIOLATIONS, EXIT_USAGE_ERROR, main
from tallyard.sources.extracts import write_extract
from tests.building import (
    RULES,
    SETTINGS,
    catalog_item,
    make_transfer_line,
    make_movement,
    source,
    transfer,
    write_table,
)
from tests.comparing import rows

SETTINGS_FILE = str(Path(__file__).parents[1] / "settings.example.toml")


@pytest.mark.parametrize(
    "name", ["business_date", "last_month_end", "in_warehouse", "user"]
)
def test_missing_setting_raises(name):
    config = asdict(SETTINGS)
    del config[name]
    with pytest.raises(SettingsError, match=name):
        RunSettings.from_mapping(config)


def test_unknown_setting_or_wrong_type_raises():
    with pytest.raises(SettingsError, match="vat_regoin"):
        RunSettings.from_mapping({**asdict(SETTINGS), "vat_regoin": 1})
    with pytest.raises(SettingsError, match="business_date"):
        replace(SETTINGS, business_date="2024-07-15")


@pytest.fixture
def store(make_store) -> TableStore:
    return make_store(
        tran_feed=[
            make_movement("june", "A", 1, 2, tran_data_timestamp=datetime(2024, 6, 3)),
            make_movement(
                "july", "unsourced", 1, 5, tran_data_timestamp=datetime(2024, 7, 3)
            ),
        ],
        code_rules=RULES,
        item_catalog=[catalog_item("A"), catalog_item("unsourced")],
        item_sources=[source("A")],
    )


def run_cli(store: TableStore, *args: str) -> int:
    return main([*args, "--source", store.source_dir, "--output", store.output_dir])


def test_strict_settlement_fails_only_when_batch_has_violations(store):
    settle_args = ("settle", "--run-id", "a", "--settings", SETTINGS_FILE, "--strict")
    assert run_cli(store, *settle_args) == EXIT_VIOLATIONS
    assert run_cli(store, *settle_args, "--booked-before", "2024-07-01") == 0
    assert rows(store.snapshot()["commission_postings"], "item", "units") == [("A", -2)]


def test_check_reports_violations_via_exit_code(store):
    assert (
        run_cli(store, "check", "--run-id", "a", "--booked-from", "2024-07-01")
        == EXIT_VIOLATIONS
    )


def test_job_fails_without_required_settings(store, capsys):
    job_args = ("job", "range-items", "--run-id", "a")
    assert run_cli(store, *job_args) == EXIT_USAGE_ERROR
    assert (
        run_cli(store, *job_args, "--settings", f"{store.source_dir}/none.toml")
        == EXIT_USAGE_ERROR
    )
    assert run_cli(store, *job_args, "--settings", SETTINGS_FILE) == 0
    assert (
        main(["compact", "item_stock", "--run-id", "b", "--output", store.output_dir])
        == 0
    )
    assert run_cli(store, "table", "item_stock") == 0
    assert "9009" in capsys.readouterr().out


def test_job_command_supports_strict_mode_and_transfer_selection(make_store, caplog):
    store = make_store(
        transfer_docs=[
            transfer(1, "S"),
            transfer(2, "A", make_transfer_line("A", 1)),
            transfer(3, "A"),
        ],
        stock_ledger=[make_movement("unsupplied", "A", 95, 1, gl_ref_no=1)],
        item_catalog=[catalog_item("A")],
    )

    def run_job(name: str, *options: str) -> int:
        return run_cli(
            store, "job", name, "--run-id", name, "--settings", SETTINGS_FILE, *options
        )

    assert (
        run_job("receive-transfers", "--strict")
        == run_job("move-ledger-rows", "--strict")
        == EXIT_VIOLATIONS
    )
    assert "no_shipment" in caplog.text and "unsupplied" in caplog.text
    assert (
        run_job("range-items", "--strict")
        == run_job("fulfil-chosen-transfers")
        == EXIT_USAGE_ERROR
    )
    assert run_job("reverse-settlement", "--settlement", "unknown") == EXIT_USAGE_ERROR
    assert store.snapshot().run_ids == ()
    assert run_job("fulfil-chosen-transfers", "--transfer", "2") == 0
    assert rows(store.snapshot()["transfer_headers"], "tsf_no", "status") == [
        *enumerate("SCA", 1)
    ]


def test_stream_command_processes_inbox_files(store, tmp_path):
    write_table(tmp_path / "1.parquet", "tran_feed", [make_movement("1", "A", 4, 3)])
    assert run_cli(store, "stream", "keep-net-positions", "--inbox", str(tmp_path)) == 0
    assert rows(store.snapshot()["net_positions"], "net_units") == [(3,)]


def test_settles_feed_loaded_only_from_extracts(store, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    source_dir = str(tmp_path / "others")
    write_extract(store.snapshot()["tran_feed"], inbox_dir)
    shutil.copytree(
        store.source_dir, source_dir, ignore=shutil.ignore_patterns("tran_feed.*")
    )
    store = TableStore(store.spark, store.output_dir, source_dir)

    assert run_cli(store, "stream", "load-extracts", "--inbox", inbox_dir) == 0
    assert run_cli(store, "settle", "--run-id", "a", "--settings", SETTINGS_FILE) == 0
    assert rows(store.snapshot()["commission_postings"], "units") == [(-5,), (-2,)]


def test_lists_queries_and_saves_query_result(spark, store, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "net_positions: " in capsys.readouterr().out
    output_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "query",
                "net_positions",
                "--source",
                store.source_dir,
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2
