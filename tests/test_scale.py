"""Tests that jobs stay parallel on large and skewed tables, using scaled-down size thresholds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    when,
)

from tallyard import Tables, TableStore, run_settlement
from tallyard.operators import joins, numbering
from tallyard.operators.quantiles import compute_lower_median
from tallyard.queries.catalog import all_queries
from tallyard.reports.run_audits import run_counts
from tallyard.sources.store import Run
from tests.building import (
    RULES,
    SETTINGS,
    catalog_item,
    make_cost,
    make_movement,
    source,
)
from tests.comparing import assert_same_rows, expected, rows

QUERIES = all_queries()
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "32"}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 120,000 rows, a third of which have key 0."""
    ids = spark.range(0, 120_000, numPartitions=16)
    return ids.withColumn("key", expr("IF(id % 3 = 0, 0, 1 + id % 5000)"))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key_when_lookup_is_grouped_by_join_key(
    skewed, set_conf
):
    set_conf({**NO_BROADCAST_CONF, **MANY_PARTITIONS_CONF})
    lookup = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(lookup, "key")) > 1 / 3
    assert max_partition_fraction(joins.join_lookup(skewed, lookup, ["key"])) < 0.1


def test_salted_join_distributes_hot_key_without_aqe(skewed, set_conf):
    set_conf(
        {
            **NO_BROADCAST_CONF,
            **MANY_PARTITIONS_CONF,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined = joins.join_salted(
        skewed, skewed.groupBy("key").count(), ["key"], "count", "id"
    )
    assert max_partition_fraction(joined) < 0.1
    assert joined.agg(count("*"), count_distinct("id")).first() == (120_000, 120_000)


def test_salted_join_salts_every_hot_key(spark, set_conf):
    set_conf(
        {
            **NO_BROADCAST_CONF,
            **MANY_PARTITIONS_CONF,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(32_000).withColumn("key", col("id") % 32)
    joined = joins.join_salted(df, df.groupBy("key").count(), ["key"], "count", "id")
    key_partitions = joined.select("key", spark_partition_id().alias("task")).toPandas()
    assert key_partitions.groupby("key")["task"].nunique().min() > 3


@pytest.mark.parametrize("name", ["eligible_transactions", "feed_row_outcomes"])
def test_row_level_queries_distribute_hot_item_across_partitions(
    spark, make_dir, set_conf, name
):
    items = [str(n % 500) if n % 3 else "hot" for n in range(9000)]
    input_dir = make_dir(
        tran_feed=[make_movement(str(n), item, 1, 1) for n, item in enumerate(items)],
        item_catalog=map(catalog_item, set(items)),
        code_rules=RULES,
    )
    # The rules fit under the broadcast threshold, but tables that grow with the data do not.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.adaptive.enabled": "false",
    }
    set_conf({**MANY_PARTITIONS_CONF, **conf})
    assert max_partition_fraction(QUERIES[name](spark, input_dir)) < 0.1


def test_ledger_rows_with_null_reference_are_not_shuffled(
    spark, sample_dir, set_conf, plan_of
):
    set_conf(NO_BROADCAST_CONF)
    plan = plan_of(QUERIES["select_ledger_to_move"](spark, sample_dir))
    assert "IsNull(ref_no_1)" in plan and "IsNotNull(ref_no_1)" in plan


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint to int"):
        joins.join_lookup(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


def test_large_group_is_numbered_across_partitions(skewed, set_conf, monkeypatch):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 500)
    with_group_size = skewed.withColumn(
        "size", when(col("key") == 0, 40_000).otherwise(16)
    )
    numbered = numbering.number_rows(with_group_size, ["key"], ["id"], "size", "no")
    assert max_partition_fraction(numbered) < 0.2
    group_stats = numbered.groupBy("key").agg(
        F.min("no"), F.max("no"), count_distinct("no"), count("*")
    )
    assert all(
        min_no == 1 and max_no == n_distinct == n
        for _, min_no, max_no, n_distinct, n in rows(group_stats)
    )


def test_known_row_count_splits_groups_larger_than_average_partition(skewed, set_conf):
    set_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    with_group_size = skewed.withColumn(
        "size", when(col("key") == 0, 40_000).otherwise(16)
    )
    unsplit, split = (
        numbering.number_rows(
            with_group_size, ["key"], ["id"], "size", "no", n_rows=n_rows
        )
        for n_rows in (None, 120_000)
    )
    assert max_partition_fraction(split) < 0.2 < max_partition_fraction(unsplit)
    assert split.exceptAll(unsplit).isEmpty()


def test_row_numbering_is_single_pass_and_independent_of_slice_size(
    skewed, monkeypatch
):
    rows_read = skewed.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with_group_size = skewed.mapInArrow(count_rows, skewed.schema).selectExpr(
        "*", "40000 size", "-id other"
    )
    row_numbers = []
    for rows_per_slice in (100_000, 700):
        monkeypatch.setattr(numbering, "ROWS_PER_SLICE", rows_per_slice)
        numbered = numbering.number_rows(
            with_group_size, ["key"], ["id"], "size", "no", col("id") == 3
        )
        row_numbers.append(numbered.toArrow().sort_by("id")["no"].to_pylist())
    assert row_numbers[0] == row_numbers[1] and row_numbers[0][3] == 40_000
    assert rows_read.value == 2 * 120_000


def test_medians_are_exact_across_signs_magnitudes_and_weights(spark):
    values = [(-1) ** n * 1.7 ** (n % 60) for n in range(500)] + [
        5 + n / 1e4 for n in range(99)
    ]
    histogram = [(n % 7, round(value, 4), n % 3 + 1) for n, value in enumerate(values)]
    expected_medians = []
    for key in range(7):
        sorted_values = sorted(
            v for k, v, weight in histogram if k == key for _ in range(weight)
        )
        expected_medians.append((key, sorted_values[(len(sorted_values) - 1) // 2]))
    df = spark.createDataFrame(histogram, "key int, value double, times long")
    assert (
        rows(compute_lower_median(df, "key", "value", "times", "median"))
        == expected_medians
    )


def test_skew_handling_preserves_settlement_results(
    spark, awkward_dir, set_conf, monkeypatch, tmp_path
):
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 4)

    staged = QUERIES["stage_transactions"](spark, awkward_dir)
    assert_same_rows(
        staged.toArrow(), expected(awkward_dir, "staged_rows"), ignoring=["row_no"]
    )

    tables = run_settlement(
        TableStore(spark, str(tmp_path), awkward_dir), "hot", SETTINGS
    )
    assert {row.complete for row in run_counts(tables, "hot", SETTINGS).collect()} == {
        True
    }
    item_by_tran_id = dict(rows(tables.published("history"), "tran_id", "item"))
    for link in tables["lineage"].dropna().collect():
        assert (
            item_by_tran_id[link.id_30] == item_by_tran_id[link.id_32] == link.line_item
        )
        assert item_by_tran_id[link.id_95] == link.posting_item


def test_job_count_does_not_scale_with_location_count(spark, make_store):
    def count_jobs(n_locations: int) -> int:
        store = make_store(
            tran_feed=[
                make_movement(str(loc), "A", 1, 1, loc=loc)
                for loc in range(n_locations)
            ],
            code_rules=RULES,
            item_catalog=[catalog_item("A")],
            item_sources=[source("A")],
        )
        sc = spark.sparkContext
        job_group = f"{n_locations} locations"
        sc.setJobGroup(job_group, job_group)
        try:
            run_settlement(store, "run", SETTINGS)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    small_run_jobs = count_jobs(2)
    large_run_jobs = count_jobs(2000)
    assert 0 < large_run_jobs < 1.2 * small_run_jobs


def test_netting_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["net_positions"](spark, sample_dir))
    assert "Not(EqualTo(units,0.0000))" in plan
    assert not re.search("tran_id|total_retail|vat_rates", plan)


def test_transfer_line_filter_is_pushed_down_before_flattening(
    spark, sample_dir, plan_of
):
    lines = (
        Tables(spark, sample_dir)["transfer_lines"].where("status = 'A'").select("item")
    )
    plan = plan_of(lines)
    assert "EqualTo(status,A)" in plan
    assert "Exchange" not in plan


def test_audit_sample_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 25, Partial" in plan_of(
        QUERIES["audit_sample"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "costing_gaps",
        "feed_row_outcomes",
        "virtual_transfer_headers",
        "top_commission_items",
        "commission_rollup",
    ],
)
def test_plans_avoid_nested_loops_python_udfs_and_single_partitions(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "settlement_consecutive_runs",
        "settlement_reversal",
        "settlement_all_or_nothing",
        "stream_batch_settlement",
        "settlement_restart",
    ],
)
def test_settlement_does_not_broadcast_item_level_tables(
    spark, make_dir, monkeypatch, plan_of, name
):
    items = [str(n) for n in range(2000)]
    input_dir = make_dir(
        tran_feed=[make_movement(item, item, 1, 1) for item in items],
        code_rules=RULES,
        item_catalog=map(catalog_item, items),
        item_sources=map(source, items[1:]),
        cost_history=[make_cost(item, 2) for item in items],
    )
    written_dfs, original_write = [], Run._write

    def record_write(run, table, df):
        written_dfs.append(df := df() if callable(df) else df)
        return original_write(run, table, df)

    monkeypatch.setattr(Run, "_write", record_write)
    QUERIES[name](spark, input_dir)
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput (.*)", "".join(map(plan_of, written_dfs))
    )
    assert any("rule_code#" in columns for columns in broadcast_inputs)
    assert [
        columns for columns in broadcast_inputs if re.search(r"\b(exp_)?item#", columns)
    ] == []
