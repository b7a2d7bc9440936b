"""Tests comparing approximate aggregations and samples with exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from tallyard import Tables
from tallyard.queries import reports
from tallyard.reports.feed_audits import audit_sample
from tallyard.reports.sketches import approx_busiest_items
from tests.building import make_movement
from tests.comparing import expected, rows, sql_rows


def test_approx_active_item_counts_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT date_trunc('month', tran_date)::DATE AS month, loc, count(*), count(DISTINCT item)
        FROM tran_feed JOIN item_catalog USING (item)
        WHERE tran_date IS NOT NULL AND list_contains(comm_flags, 'Y')
        GROUP BY GROUPING SETS ((month, loc), (month)) ORDER BY ALL""",
    )
    estimated = rows(reports.approx_active_items(spark, data_dir))
    for (*group, estimate), (*expected_group, n_items) in zip(
        estimated, exact, strict=True
    ):
        assert group == expected_group
        assert abs(estimate - n_items) <= max(2, 0.05 * n_items)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT dept, tran_code, list_sort(list(abs(total_cost)))
        FROM tran_feed WHERE total_cost IS NOT NULL GROUP BY ALL""",
    )
    values_by_group = {(dept, code): values for dept, code, values in exact}
    for row in reports.approx_movement_value_quantiles(spark, data_dir).collect():
        values = values_by_group.pop((row.dept, row.tran_code))
        assert (row.n_rows, row.max_value) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not values_by_group


def test_quantiles_preserve_precision_of_large_decimals(spark, make_dir):
    amounts = [Decimal("1234567890123.4567"), Decimal("9999999999999999.9999")]
    feed = [
        make_movement(str(code), "A", code, 1, -amount)
        for code, amount in enumerate(amounts)
    ]
    actual = reports.approx_movement_value_quantiles(
        spark, make_dir(tran_feed=feed)
    ).collect()
    assert sorted(row[3:] for row in actual) == [(amount,) * 4 for amount in amounts]


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    reported_items = {item for item, _, _ in actual}
    assert {
        item for item, count in exact_counts.items() if count >= 0.001 * total
    } <= reported_items
    for item, estimate, total_rows in actual:
        assert exact_counts[item] >= 0.0005 * total
        assert abs(estimate - exact_counts[item]) <= 0.0005 * total
        assert total_rows == total


def test_heavy_hitter_counts_are_within_tolerance(spark, data_dir):
    counts_sql = (
        "SELECT item, count(*) FROM tran_feed WHERE item IS NOT NULL GROUP BY item"
    )
    exact_counts = sql_rows(data_dir, counts_sql)
    assert_heavy_hitters(
        rows(reports.approx_busiest_items(spark, data_dir)), dict(exact_counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = (
        "CAST(IF(id % 10 = 0, -1 - FLOOR(SQRT(id % 50000)), id) AS string) AS item"
    )
    feed_df = spark.range(0, 400_000, numPartitions=4).selectExpr(item_expr)
    actual = rows(approx_busiest_items(feed_df))
    assert actual
    assert_heavy_hitters(actual, dict(rows(feed_df.groupBy("item").count())))


def test_audit_sample_has_expected_stratum_sizes_and_is_unbiased(spark, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for row in expected(data_dir, "eligible_transactions").to_pylist():
        populations[row["loc"], row["loc_type"]].add(row["tran_id"])
    feed = pq.read_table(
        f"{data_dir}/tran_feed.parquet", columns=["tran_id", "item", "units"]
    )
    feed_by_id = {
        row["tran_id"]: (row["item"], row["units"]) for row in feed.to_pylist()
    }
    for row in reports.audit_sample(spark, data_dir).collect():
        assert (row.item, row.units) == feed_by_id[row.tran_id]
        samples[row.loc, row.loc_type].append(row)

    assert samples.keys() == populations.keys()
    in_lower_half = []
    for location, population in populations.items():
        sample_size, sampled_ids = min(len(population), 25), {
            row.tran_id for row in samples[location]
        }
        assert sampled_ids <= population and len(sampled_ids) == sample_size
        assert sorted(row.draw_no for row in samples[location]) == list(
            range(1, sample_size + 1)
        )
        assert {row.n_population for row in samples[location]} == {len(population)}
        if len(population) > sample_size:
            median_id = sorted(population)[len(population) // 2]
            in_lower_half += [tran_id < median_id for tran_id in sampled_ids]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2 * math.sqrt(
        len(in_lower_half)
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def draw_sample(feed_df, seed: int) -> list[tuple]:
        return rows(
            audit_sample(
                feed_df, tables["item_catalog"], tables["code_rules"], seed=seed
            )
        )

    feed_df = tables["tran_feed"]
    assert (
        draw_sample(feed_df, 42)
        == draw_sample(feed_df.repartition(7), 42)
        != draw_sample(feed_df, 43)
    )
