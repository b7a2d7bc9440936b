"""Tests that models outperform their baselines on held-out data and have no target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyard.queries import models
from tallyard.sources.schemas import INPUT_SCHEMAS
from tests.building import catalog_item, make_transfer_line, make_movement, transfer
from tests.comparing import assert_same_rows, expected, rows, sql_rows, sql_table

FIRST_WEEK = date(2024, 6, 17)
SALES_SQL = """(SELECT f.* EXCLUDE (dept), c.dept FROM tran_feed f JOIN item_catalog c USING (item)
    WHERE tran_code = 1 AND list_contains(comm_flags, 'Y'))"""


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def sample(sample_dir) -> dict[str, list[dict]]:
    """Return the sample tables as mutable lists of rows, keyed by table name."""
    return {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def test_forecast_covers_four_weeks_for_each_item_with_sales_history(spark, data_dir):
    forecast = models.commission_sales_forecast(spark, data_dir).toArrow()
    actuals_sql = f"""SELECT item, week_start,
            sum(if(tran_date - week_start BETWEEN 0 AND 6, units, 0))::DECIMAL(20, 4) actual_units
        FROM {SALES_SQL}, (SELECT DATE '{FIRST_WEEK}' + unnest([0, 7, 14, 21]) AS week_start)
        WHERE units > 0 GROUP BY ALL HAVING min(tran_date) < DATE '{FIRST_WEEK}'"""
    assert_same_rows(
        forecast, sql_table(data_dir, actuals_sql), ignoring=["forecast_units"]
    )
    assert all(0 <= units < np.inf for units in forecast["forecast_units"].to_pylist())


def test_forecast_outperforms_naive_last_week_baseline(spark, large_dir):
    last_week_sql = f"""SELECT item, sum(units)::DOUBLE FROM {SALES_SQL}
        WHERE units > 0 AND DATE '{FIRST_WEEK}' - tran_date BETWEEN 1 AND 7 GROUP BY item"""
    last_week_units = dict(sql_rows(large_dir, last_week_sql))
    forecast = rows(models.commission_sales_forecast(spark, large_dir))
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    baseline_error = sum(
        abs(actual - last_week_units.get(item, 0)) for item, _, actual, _ in forecast
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_has_no_leakage_from_holdout_weeks(
    spark, sample_dir, sample, make_dir
):
    training_rows = [
        row
        for row in sample["tran_feed"]
        if (row["tran_date"] or date.max) < FIRST_WEEK
    ]
    input_dirs = (sample_dir, make_dir(**{**sample, "tran_feed": training_rows}))
    full_df, train_only_df = (
        models.commission_sales_forecast(spark, input_dir) for input_dir in input_dirs
    )
    assert rows(full_df.drop("actual_units")) == rows(
        train_only_df.drop("actual_units")
    )


def test_cost_estimate_outperforms_department_median_baseline(spark, large_dir):
    labelled_pdf = (
        models.landed_cost_estimate(spark, large_dir).dropna().toArrow().to_pandas()
    )
    actual_cost = labelled_pdf.known_cost.astype(float)
    dept = labelled_pdf["item"].map(
        dict(sql_rows(large_dir, "SELECT item, dept FROM item_catalog"))
    )

    def median_relative_error(predicted: pd.Series) -> float:
        return (abs(predicted - actual_cost) / actual_cost).median()

    baseline_error = median_relative_error(
        actual_cost.groupby(dept).transform("median")
    )
    assert median_relative_error(labelled_pdf.estimated_cost) <= 0.5 * baseline_error


def test_short_shipment_risk_scores_every_holdout_line(spark, data_dir):
    risks = models.short_shipment_risk(spark, data_dir).toArrow()
    lines_sql = """SELECT *, coalesce(ship_qty, 0) < tsf_qty AS is_short
        FROM (SELECT tsf_no, unnest(tsf_lines, recursive := true) FROM transfer_docs
            WHERE status IN ('S', 'C') AND create_date >= DATE '2024-06-01')
        WHERE tsf_qty > 0"""
    assert_same_rows(risks, sql_table(data_dir, lines_sql), ignoring=["risk"])
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())


def test_short_shipment_risk_auc_meets_threshold_and_matches_log(
    spark, large_dir, caplog
):
    with caplog.at_level("INFO", "tallyard"):
        scored_pdf = models.short_shipment_risk(spark, large_dir).toArrow().to_pandas()
    n_short = scored_pdf.is_short.sum()
    n_full = (~scored_pdf.is_short).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.is_short].mean() - (n_short + 1) / 2
    ) / n_full
    assert auc >= 0.7
    assert caplog.records[-1].args[1] == pytest.approx(auc, abs=0.001)


def test_short_shipment_risk_has_no_target_leakage(spark, sample_dir, sample, make_dir):
    for doc in sample["transfer_docs"]:
        if doc["create_date"] >= date(2024, 6, 1) and doc["status"] in "SC":
            doc.update(status="S", close_date=None, close_queue=None)
            for line in doc["tsf_lines"] or []:
                line.update(ship_qty=0, cancelled_qty=1)
    before, after = (
        models.short_shipment_risk(spark, input_dir).toArrow()
        for input_dir in (sample_dir, make_dir(**sample))
    )
    assert_same_rows(after, before, ignoring=["is_short"])


def test_short_shipment_risk_defaults_to_half_without_training_data(spark, make_dir):
    input_dir = make_dir(transfer_docs=[transfer(1, "S", make_transfer_line("A", 1))])
    assert rows(models.short_shipment_risk(spark, input_dir), "risk") == [(0.5,)]


def assert_valid_segments(spark, input_dir: str) -> float:
    """Validate segment rows and centroid assignments; return the fraction of unexplained variance."""
    segments_pdf = (
        models.location_segments(spark, input_dir)
        .toArrow()
        .to_pandas()
        .set_index("loc")
    )
    sales_pdf = sql_table(input_dir, f"SELECT loc, dept FROM {SALES_SQL}").to_pandas()
    counts = pd.crosstab(sales_pdf["loc"], sales_pdf.dept)
    assert segments_pdf.n_sales.to_dict() == counts.sum(axis=1).to_dict()
    if segments_pdf.empty:
        return 0
    assert segments_pdf.top_dept.to_dict() == counts.idxmax(axis=1).to_dict()
    assert set(segments_pdf.segment) <= {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments_pdf.segment).mean()
    assigned_sq_dist = (
        (profiles - profiles.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).sum(axis=1)
    for _, centroid in centroids.iterrows():
        assert (
            assigned_sq_dist <= ((profiles - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    return assigned_sq_dist.sum() / max(
        ((profiles - profiles.mean()) ** 2).sum().sum(), 1e-12
    )


def test_locations_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_valid_segments(spark, data_dir)


def test_segments_meet_explained_variance_threshold(spark, large_dir):
    assert assert_valid_segments(spark, large_dir) <= 0.8


def test_single_location_forms_one_segment(spark, make_dir):
    input_dir = make_dir(
        tran_feed=[make_movement("1", "A", 1, 1)], item_catalog=[catalog_item("A")]
    )
    assert rows(models.location_segments(spark, input_dir)) == [(100, 1, 1, 0)]


def test_model_quality_reports_metrics_for_each_model(spark, sample_dir):
    metrics = models.model_quality(spark, sample_dir).collect()
    assert len({row.model for row in metrics}) == 3
    assert all(row.measure and row.score != row.baseline for row in metrics)
