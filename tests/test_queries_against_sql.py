"""Compare each query with its reference SQL on typical and edge-case datasets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.queries.catalog import all_queries
from tallyard.queries.expected import has_sql, build_sql
from tests.comparing import assert_same_rows, expected

QUERIES = all_queries()
GROUP_KEYS = ("loc", "loc_type", "net_sign")
POSITION_KEYS = ("loc", "loc_type", "item")


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = " ".join(
        test.name for test in request.session.items if test.path == request.path
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def checked(results, data_dir) -> Callable[..., pa.Table]:
    """Compare a query result with its reference SQL, ignoring the given generated ID columns."""

    def check_query(query_name: str, sql_name: str, *ignored_columns: str) -> pa.Table:
        result = results[query_name].result()
        assert_same_rows(result, expected(data_dir, sql_name), ignoring=ignored_columns)
        return result

    return check_query


def read_distinct_values(data_dir: str, table: str, column: str) -> set:
    return set(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
            column
        ].to_pylist()
    )


def read_transfer_numbers(data_dir: str) -> set:
    references = [
        ("transfer_docs", "tsf_no"),
        ("transfer_docs", "tsf_parent_no"),
        ("shipment_lines", "distro_no"),
        ("stock_ledger", "ref_no_1"),
        ("tran_feed", "ref_no_1"),
    ]
    return set().union(
        *(read_distinct_values(data_dir, *reference) for reference in references)
    )


def group_values_by_key(
    result: pa.Table, keys: tuple[str, ...], column: str
) -> list[list]:
    groups = defaultdict(list)
    for row in result.select([*{*keys, column}]).to_pylist():
        groups[tuple(row[key] for key in keys)].append(row[column])
    return list(groups.values())


def assert_new_ids(values: list, existing_ids: set = frozenset()) -> None:
    assert len(set(values)) == len(values)
    assert not set(values) & {None, *existing_ids}


def assert_unique_id_per_key(
    result: pa.Table, keys: tuple[str, ...], column: str, existing_ids=frozenset()
):
    """Assert that keys map one-to-one to non-null IDs that are not already in use."""
    groups = group_values_by_key(result, keys, column)
    assert all(len(set(values)) == 1 for values in groups)
    assert_new_ids([values[0] for values in groups], existing_ids)


def assert_sequential_per_key(
    result: pa.Table, keys: tuple[str, ...], column: str
) -> None:
    for numbers in group_values_by_key(result, keys, column):
        assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_stage_transactions(checked):
    assert_sequential_per_key(
        checked("stage_transactions", "staged_rows", "row_no"), POSITION_KEYS, "row_no"
    )


def test_representative_rows(results, data_dir):
    positions = (
        results["representative_rows"].result().select([*POSITION_KEYS, "net_sign"])
    )
    assert_same_rows(positions, expected(data_dir, "net_positions"))


def test_virtual_transfer_headers(checked, data_dir):
    headers = checked("virtual_transfer_headers", "unnumbered_headers", "tsf_no")
    assert_new_ids(headers["tsf_no"].to_pylist(), read_transfer_numbers(data_dir))


def test_create_virtual_transfers(checked, data_dir):
    lines = checked(
        "create_virtual_transfers", "unnumbered_lines", "tsf_no", "tsf_seq_no"
    )
    assert_unique_id_per_key(
        lines, (*GROUP_KEYS, "leg"), "tsf_no", read_transfer_numbers(data_dir)
    )
    assert_sequential_per_key(lines, ("tsf_no",), "tsf_seq_no")


def test_run_counts(checked):
    assert_new_ids(
        checked("run_counts", "counts_per_leg", "tsf_no")["tsf_no"].to_pylist()
    )


def test_settlement_lineage(checked):
    id_columns = ("ref_tsf_no", "id_30", "id_32", "id_95")
    lineage = checked("settlement_lineage", "lineage_links", *id_columns)
    assert_unique_id_per_key(lineage, (*GROUP_KEYS, "leg"), "ref_tsf_no")
    assert_unique_id_per_key(lineage, GROUP_KEYS, "id_95")
    has_lines = lineage["line_item"].is_valid()
    for column in ("id_30", "id_32"):
        assert lineage[column].is_valid().equals(has_lines)
        assert_unique_id_per_key(
            lineage.filter(has_lines), (*GROUP_KEYS, "leg"), column
        )


def test_ship_transfers(checked, data_dir):
    lines = checked("ship_transfers", "unnumbered_shipments", "shipment", "bol_no")
    for column in ("shipment", "bol_no"):
        assert_unique_id_per_key(
            lines,
            ("distro_no",),
            column,
            read_distinct_values(data_dir, "shipment_lines", column),
        )


def test_post_transfer_ledger(checked, data_dir):
    ledger_rows = checked("post_transfer_ledger", "transfer_ledger_rows", "tran_id")
    assert_new_ids(
        ledger_rows["tran_id"].to_pylist(),
        read_distinct_values(data_dir, "stock_ledger", "tran_id"),
    )


def test_stream_feed_dedup(checked, data_dir):
    deduplicated = checked("stream_feed_dedup", "distinct_transactions", "tran_id")
    feed = pq.read_table(f"{data_dir}/tran_feed.parquet")
    assert_same_rows(
        deduplicated,
        feed.join(deduplicated.select(["tran_id"]), "tran_id", join_type="left semi"),
    )
