"""Test approximate and iterative results against exact values computed in pandas."""

import numpy as np
import pandas as pd
import pytest

from lanewise.analytics.correlations import pairwise_correlations
from lanewise.analytics.seasonality import seasonally_adjusted_volume
from lanewise.analytics.trends import active_locations_approx
from lanewise.quality.outliers import (
    metric_quartiles_approx,
    remove_outliers_approx,
    remove_outliers_one_pass,
    trim_approximately,
    remove_outliers_single_pass,
)
from lanewise.reports.rows import REPORT_METRICS
from lanewise.storage.editions import get_latest_version_path
from tests.support.compare import assert_near_quantile, run_sql_definition
from tests.support.tables import collect_column


def test_approx_quartiles_are_within_rank_error(spark, medium_tables):
    clean_pdf = run_sql_definition(medium_tables, "report_clean_rows")
    quartile_rows = metric_quartiles_approx(spark, medium_tables).collect()
    assert {row.metric for row in quartile_rows} == set(REPORT_METRICS)
    for row in quartile_rows:
        values = clean_pdf[row.metric].dropna()
        assert row.value_count == len(values)
        assert_near_quantile(row.q1, values, 0.25, 0.05)
        assert_near_quantile(row.q3, values, 0.75, 0.05)


def test_each_outlier_removal_step_reports_correct_fences_and_row_counts(
    spark, medium_tables, out
):
    remaining_pdf = run_sql_definition(medium_tables, "report_clean_rows")
    steps = (
        remove_outliers_approx(spark, medium_tables, out).orderBy("step_no").collect()
    )
    assert tuple(step.metric for step in steps) == REPORT_METRICS
    for step in steps:
        assert step.rows_in == len(remaining_pdf)
        assert_near_quantile(step.q1, remaining_pdf[step.metric].dropna(), 0.25, 0.05)
        assert_near_quantile(step.q3, remaining_pdf[step.metric].dropna(), 0.75, 0.05)
        iqr_margin = 1.5 * (step.q3 - step.q1)
        assert (step.lower_fence, step.upper_fence) == (
            step.q1 - iqr_margin,
            step.q3 + iqr_margin,
        )
        remaining_pdf = remaining_pdf[
            remaining_pdf[step.metric].between(step.lower_fence, step.upper_fence)
        ]
        assert step.rows_out == len(remaining_pdf)
    written_df = spark.read.parquet(
        f"{get_latest_version_path(spark, out)}/trimmed_readings.parquet"
    )
    assert collect_column(written_df, "traffic_id") == sorted(remaining_pdf.traffic_id)


def test_one_pass_keeps_rows_within_all_iqr_fences(spark, small_tables):
    clean_pdf = run_sql_definition(small_tables, "report_clean_rows")
    metrics = clean_pdf[list(REPORT_METRICS)]
    q1, q3 = np.nanquantile(metrics, [0.25, 0.75], axis=0, method="inverted_cdf")
    within_fences = (metrics >= q1 - 1.5 * (q3 - q1)) & (
        metrics <= q3 + 1.5 * (q3 - q1)
    )
    inliers_df = remove_outliers_one_pass(spark, small_tables, rank_error=1e-5)
    assert collect_column(inliers_df, "traffic_id") == sorted(
        clean_pdf.traffic_id[within_fences.all(axis=1)]
    )


def test_single_pass_computes_all_fences_before_filtering(spark):
    typical_rows = [(1.0, 5.0)] * 8
    df = spark.createDataFrame(
        [*typical_rows, (1.0, 6.0), *[(99.0, 6.0)] * 2], "a double, b double"
    )
    assert collect_column(remove_outliers_single_pass(df, ["a", "b"]), "b") == [
        5.0
    ] * 8 + [6.0]
    assert collect_column(trim_approximately(df, ["a", "b"])[0], "b") == [5.0] * 8


def test_all_null_column_filters_out_every_row(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    inliers_df, steps = trim_approximately(df, ["a", "b"])
    assert (
        inliers_df.isEmpty() and remove_outliers_single_pass(df, ["a", "b"]).isEmpty()
    )
    assert [(step.rows_in, step.q1) for step in steps] == [(1, None), (0, None)]


def test_approx_active_locations_are_within_five_percent(spark, medium_tables):
    exact_pdf = (
        run_sql_definition(medium_tables, "active_locations")
        .set_index("reading_date")
        .sort_index()
    )
    approx_pdf = active_locations_approx(spark, medium_tables).toPandas()
    approx_pdf = approx_pdf.set_index("reading_date").sort_index()
    assert approx_pdf.readings.equals(exact_pdf.readings)
    assert ((approx_pdf - exact_pdf).abs() <= np.maximum(0.05 * exact_pdf, 2)).all(
        axis=None
    )


def test_correlations_are_numerically_stable_with_large_mean(spark):
    samples_pdf = pd.DataFrame(
        np.random.default_rng(1).normal(1e9, 1, (200, 2)), columns=["a", "b"]
    )
    samples_pdf["flat"] = 0.1
    correlations = pairwise_correlations(
        spark.createDataFrame(samples_pdf), ["a", "b", "flat"]
    ).collect()
    assert {(row.metric_a, row.metric_b): row.correlation for row in correlations} == {
        ("a", "b"): pytest.approx(samples_pdf.a.corr(samples_pdf.b)),
        ("a", "flat"): None,
        ("b", "flat"): None,
    }
