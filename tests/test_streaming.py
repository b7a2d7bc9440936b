"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyard import Tables, TableStore
from tallyard.operators.pairing import add_unpaired_outbound
from tallyard.streaming import costs, feed, ledger
from tallyard.streaming.inbox import Inbox
from tests.building import (
    RULES,
    SETTINGS,
    catalog_item,
    make_cost,
    make_movement,
    price_event,
    make_rate,
    source,
    transfer,
    write_table,
)
from tests.comparing import rows

NOON = datetime(2024, 7, 1, 12)


class FailBeforeCheckpoint(TableStore):
    """A store that fails after committing a batch, before the stream checkpoints it."""

    def commit(self, run) -> None:
        super().commit(run)
        raise ConnectionError("lost")


@pytest.fixture(scope="module")
def lookups(spark, make_dir) -> Tables:
    lookup_dir = make_dir(
        code_rules=RULES,
        item_catalog=[catalog_item("A")],
        item_sources=[source("A")],
        cost_history=[make_cost("A", 2)],
        price_events=[price_event("A")],
        fx_rates=[make_rate("EUR", 1)],
        transfer_docs=[transfer(1, "C", context_type="COMM")],
    )
    return Tables(spark, lookup_dir)


@pytest.fixture
def streamed(spark, tmp_path: Path):
    """Run a job on two batches, injecting a failure that forces a replay of the second."""
    inbox_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    file_numbers = count()
    inbox_dir.mkdir()

    def run_with_replay(
        job, table: str, first_batch: list, second_batch: list, *args
    ) -> Tables:
        def process_batch(records: list, store: TableStore) -> None:
            if records:
                write_table(inbox_dir / f"{next(file_numbers)}.parquet", table, records)
            job(Inbox(str(inbox_dir)), store, *args).awaitTermination()

        process_batch(first_batch, TableStore(spark, output_dir))
        with pytest.raises(StreamingQueryException, match="lost"):
            process_batch(second_batch, FailBeforeCheckpoint(spark, output_dir))
        process_batch([], TableStore(spark, output_dir))
        return TableStore(spark, output_dir).snapshot()

    return run_with_replay


def test_net_position_can_return_to_zero(streamed, lookups):
    sales = [make_movement("1", "A", 1, 2, 4)]
    returns = [make_movement("2", "A", 4, 2, 5)]
    tables = streamed(feed.keep_net_positions, "tran_feed", sales, returns, lookups)
    assert rows(tables["net_positions"]) == [(100, "S", "A", 2, 0, 1, 0)]


def test_each_batch_is_posted_in_a_separate_run(streamed, lookups):
    sales = [make_movement("1", "A", 1, 5)]
    returns = [make_movement("2", "A", 4, 2)]
    tables = streamed(
        feed.settle_batches, "tran_feed", sales, returns, lookups, SETTINGS
    )
    assert rows(tables["commission_postings"], "units", "total_cost") == [
        (-5, -10),
        (2, 4),
    ]
    assert rows(tables.written_by("settlement-1", "commission_postings"), "units") == [
        (2,)
    ]


def test_late_arriving_row_updates_its_booking_date_totals(streamed, lookups):
    def make_sale(tran_id: str, booked_at: datetime | None, **overrides) -> dict:
        return make_movement(
            tran_id, "A", 1, 1, None, tran_data_timestamp=booked_at, **overrides
        )

    later_time = NOON + timedelta(days=9)
    first_batch = [make_sale("1", NOON), make_sale("2", later_time)]
    late_batch = [
        make_sale("3", NOON, tran_date=NOON.date() - timedelta(days=1)),
        make_sale("4", None),
    ]
    tables = streamed(
        feed.keep_daily_commission, "tran_feed", first_batch, late_batch, lookups
    )
    assert rows(tables["daily_commission"].drop("loc", "loc_type")) == [
        (NOON.date(), 2, -2, 0, 1),
        (later_time.date(), 1, -1, 0, 0),
    ]


def test_deduplicates_across_restarts(streamed):
    def make_sale(tran_id: str, program: str | None, **overrides) -> dict:
        return make_movement(tran_id, "A", 1, 1, pgm_name=program, **overrides)

    first_batch = [
        make_sale("1", None),
        make_sale("2", None),
        make_sale("3", "undated", tran_date=None),
    ]
    second_batch = [
        make_sale("4", None),
        make_sale("5", ""),
        make_sale("6", "undated", tran_date=None),
    ]
    tables = streamed(
        feed.drop_resent_transactions, "tran_feed", first_batch, second_batch
    )
    assert rows(tables["tran_feed"], "pgm_name") == [("",), ("undated",), (None,)]


def test_deduplication_preserves_unique_row_order_and_handles_hash_collisions(streamed):
    unique_rows = [make_movement(f"single{n:02}", "A", 1, n) for n in range(50)]
    # Spark's hash skips nulls, so the same value in either reference column causes a collision.
    first_batch = [make_movement("1", "B", 1, 1, ref_no_1=5)]
    same_hash_rows = [
        make_movement("2", "B", 1, 1, ref_no_1=5),
        make_movement("3", "B", 1, 1, ref_no_2=5),
    ]
    tables = streamed(
        feed.drop_resent_transactions,
        "tran_feed",
        first_batch,
        unique_rows + same_hash_rows,
    )
    output_ids = [
        row.tran_id for row in tables.written_by("dedup-1", "tran_feed").collect()
    ]
    output_ids.remove("3")
    assert output_ids == [row["tran_id"] for row in unique_rows]


def test_ledger_rows_are_routed_exactly_once(streamed, lookups):
    first_batch = [make_movement("stays", "A", 30, 1, ref_no_1=2)]
    second_batch = [
        make_movement("in", "A", 30, 1, ref_no_1=1),
        make_movement("sale", "A", 1, 1, ref_no_1=1),
    ]
    tables = streamed(
        ledger.drain_ledger,
        "stock_ledger",
        first_batch,
        second_batch,
        lookups,
        SETTINGS,
    )
    assert rows(tables["tran_feed"], "tran_id") == [("in",), ("sale",)]
    assert rows(tables["history"], "tran_id", "supplier_id", "to_loc") == [
        ("in", 7, 200)
    ]
    assert rows(tables["stock_ledger"], "tran_id") == [("stays",)]


@pytest.mark.parametrize("goods_out_first", [True, False])
def test_pairs_transfers_regardless_of_arrival_order(streamed, goods_out_first):
    def make_transfer_side(
        tran_id: str, tran_code: int, units: int, **offset: int
    ) -> dict:
        timestamp = NOON + timedelta(**offset)
        return make_movement(
            tran_id, "A", tran_code, units, ref_no_1=1, ledger_timestamp=timestamp
        )

    outbound = [
        make_transfer_side("out", 32, 5),
        make_transfer_side("lost", 32, 5, days=9),
    ]
    inbound = [
        make_transfer_side("at once", 30, 5),
        make_transfer_side("just in time", 30, 4, hours=24),
        make_transfer_side("too late", 30, 5, hours=24, microseconds=1),
        make_transfer_side("too early", 30, 5, microseconds=-1),
    ]
    batches = (outbound, inbound) if goods_out_first else (inbound, outbound)
    tables = streamed(ledger.pair_transfer_rows, "stock_ledger", *batches)
    result_df = add_unpaired_outbound(
        tables["transfer_pairs"], tables["transfer_sides"]
    )
    assert rows(result_df, "out_id", "in_id", "units_gap") == [
        ("lost", None, None),
        ("out", "at once", 0),
        ("out", "just in time", -1),
    ]


def test_late_arriving_older_cost_does_not_overwrite_current_cost(streamed):
    first_batch = [make_cost("A", 2, since=-5), make_cost("B", 2, since=-5)]
    second_batch = [
        make_cost("A", 1, since=-9),
        make_cost("A", 9, since=1),
        make_cost("B", None, since=-1),
    ]
    tables = streamed(
        costs.keep_current_costs, "cost_history", first_batch, second_batch, SETTINGS
    )
    assert rows(tables["current_costs"], "item", "net_cost") == [("A", 2), ("B", None)]


def test_polling_job_ingests_new_files_while_running(spark, tmp_path, lookups):
    inbox_dir = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "store"))
    inbox_dir.mkdir()
    query = feed.keep_net_positions(
        Inbox(str(inbox_dir), "100 milliseconds"), store, lookups
    )
    try:
        for file_number in (1, 2):
            write_table(
                tmp_path / "draft",
                "tran_feed",
                [make_movement(str(file_number), "A", 4, 1)],
            )
            (tmp_path / "draft").rename(inbox_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert rows(store.snapshot()["net_positions"], "net_units") == [
                (file_number,)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "table", "memory"),
    [
        (feed.drop_resent_transactions, "tran_feed", "seen_transactions"),
        (feed.keep_daily_commission, "tran_feed", "daily_commission"),
        (ledger.pair_transfer_rows, "stock_ledger", "transfer_sides"),
    ],
)
def test_batch_prunes_unrelated_date_partitions(
    spark, tmp_path, lookups, job, table, memory
):
    inbox_dir = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "store"))
    inbox_dir.mkdir()

    def process_batch(name: str, *day_offsets: int) -> None:
        timestamps = [NOON + timedelta(days=offset) for offset in day_offsets]
        time_fields = [
            {"tran_date": ts.date(), "tran_data_timestamp": ts, "ledger_timestamp": ts}
            for ts in timestamps
        ]
        tran_code = 32 if table == "stock_ledger" else 1
        records = [
            make_movement(f"{name}{n}", "A", tran_code, 1, ref_no_1=1, **fields)
            for n, fields in enumerate(time_fields)
        ]
        write_table(inbox_dir / f"{name}.parquet", table, records)
        args = [lookups] if job is feed.keep_daily_commission else []
        job(Inbox(str(inbox_dir)), store, *args).awaitTermination()

    process_batch("first", 0, 10)
    [part] = store.snapshot().current_parts(memory)
    # Deliberately corrupt the first day's partition so that any read of it fails.
    [parquet_file] = Path(part.folders()[0]).glob("*.parquet")
    parquet_file.write_bytes(b"damaged")
    process_batch("second", 10)
    assert store.snapshot().record.sequence == 2


def test_long_running_stream_compacts_parts(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "store"))
    inbox_dir.mkdir()
    inbox = Inbox(str(inbox_dir), parts_per_fold=2)
    part_counts = []
    for file_number in range(5):
        write_table(
            inbox_dir / f"{file_number}.parquet",
            "tran_feed",
            [make_movement(str(file_number), "A", 1, 1)],
        )
        stream_df = inbox.rows(spark, "tran_feed")
        query = inbox.publish_rows(
            stream_df,
            store,
            "copy",
            lambda run, batch_df: run.append("tran_feed", batch_df),
        )
        query.awaitTermination()
        part_counts.append(len(store.snapshot().parts))
    assert part_counts == [1, 1, 2, 1, 2]
    assert rows(store.snapshot()["tran_feed"], "tran_id") == [
        (str(n),) for n in range(5)
    ]
