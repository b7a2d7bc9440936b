"""Tests for CSV extracts: lossless round trips, invalid record rejection and exactly-once loading."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyard import Tables, TableStore
from tallyard.queries.streams import load_feed_extract
from tallyard.sources.schemas import FEED_SCHEMA
from tallyard.streaming.feed import load_extracts
from tallyard.streaming.inbox import Inbox
from tests.building import make_movement
from tests.comparing import assert_same_rows, rows

# Synthetic edge-case strings that text formats often corrupt.
FRAGMENTS = [
    "",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\0",
    "#",
    "\ufeff",
    "\u2028",
    "ß",
    "007",
]


def test_extract_round_trip_is_lossless_in_non_utc_time_zone(spark, make_dir, set_conf):
    set_conf({"spark.sql.session.timeZone": "America/New_York"})
    texts = [
        *map("".join, product(FRAGMENTS, repeat=3)),
        None,
        "null",
        "\\N",
        "x" * 100_000,
    ]
    feed = [
        make_movement(f"{text}{n}", text, 1, 1, ref_pack_no=text)
        for n, text in enumerate(texts)
    ]
    boundary_values = {
        "units": [Decimal("-99999999.9999"), Decimal("0.0001")],
        "total_cost": [Decimal("9999999999999999.9999")],
        "vat_rate": [Decimal(0), Decimal("0.0000000001"), Decimal("999999.9999999999")],
        "ref_no_1": [-(2**63), 2**63 - 1],
        "tran_date": [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
        "tran_data_timestamp": [
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(1, 1, 1),
            datetime(9999, 12, 31, 23, 59, 59, 999999),
        ],
    }
    for column, values in boundary_values.items():
        feed += [
            {**make_movement(f"{column} {value}", "A", 1, 1), column: value}
            for value in values
        ]

    input_dir = make_dir(tran_feed=feed)
    loaded = load_feed_extract(spark, input_dir).toArrow()
    assert_same_rows(loaded, pq.read_table(f"{input_dir}/tran_feed.parquet"))


def record(tran_id: str, **overrides: str) -> str:
    values = {
        "tran_id": tran_id,
        "loc_type": "S",
        "loc": "100",
        "tran_code": "1",
        **overrides,
    }
    return ",".join(values.get(column, "") for column in FEED_SCHEMA)


def load(spark, tmp_path: Path, filename: str, *lines: str) -> Tables:
    (tmp_path / "inbox").mkdir(exist_ok=True)
    (tmp_path / "inbox" / filename).write_text("".join(f"{line}\n" for line in lines))
    store = TableStore(spark, str(tmp_path / "store"))
    load_extracts(Inbox(str(tmp_path / "inbox")), store).awaitTermination()
    return store.snapshot()


def test_invalid_records_are_rejected_with_reason(spark, tmp_path):
    # All records except the first are intentionally invalid.
    lines = [
        record("good", units="1.500000", tran_data_timestamp="2024-07-01T12:00:00"),
        "too,short",
        record("too long") + ",",
        record("no number", dept="x"),
        record("no date", tran_date="2024-02-30"),
        record("nowhere", loc=""),
        record("too fine", units="1.00001"),
        record("too large", units="123456789"),
        record("no amount", total_cost='"1,5"'),
    ]
    tables = load(spark, tmp_path, "monday.csv", ",".join(FEED_SCHEMA), *lines)
    assert rows(tables["tran_feed"], "tran_id", "units") == [("good", 1.5)]
    rejected = tables["rejected_records"].collect()
    assert sorted(row.reason for row in rejected) == [
        "loc is missing",
        *["malformed record"] * 4,
        "total_cost is not a decimal(20,4)",
        *["units is not a decimal(12,4)"] * 2,
    ]
    assert all(row.file.endswith("monday.csv") and row.record for row in rejected)


def test_only_new_files_are_loaded(spark, tmp_path):
    for name in ("monday", "monday", "tuesday"):
        tables = load(
            spark, tmp_path, f"{name}.csv", ",".join(FEED_SCHEMA), record(name)
        )
    assert rows(tables["tran_feed"], "tran_id") == [("monday",), ("tuesday",)]


def test_load_fails_when_header_does_not_match_schema(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="header"):
        load(
            spark, tmp_path, "monday.csv", ",".join(reversed(FEED_SCHEMA)), record("1")
        )
