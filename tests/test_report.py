"""Tests for the report's file export and query plans."""

import csv
import shutil

import pytest

from lanewise.analytics.conditions import speed_density_curve
from lanewise.plans.full_run import run_all_jobs
from lanewise.reports.export import traffic_report_export
from lanewise.reports.profiles import report_row_frequency
from lanewise.reports.volumes import volume_by_weather
from lanewise.schemas import FLOW_METRICS
from lanewise.warehouse.star import STAR_TABLES
from tests.support.work import rows_moved


def test_volume_summaries_share_single_report_scan(spark, medium_tables, tmp_path, out):
    with rows_moved(spark, tmp_path / "log") as metrics:
        report_df = traffic_report_export(spark, medium_tables, out)
    star_row_count = sum(spark.table(name).count() for name in STAR_TABLES)
    # Expect two scans for the export sort, one for row frequencies and one for volume summaries.
    assert round((metrics["read"] - star_row_count) / report_df.count()) == 4


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            speed_density_curve,
            [f"GreaterThanOrEqual({metric},0.0)" for metric in FLOW_METRICS],
        ),
        (report_row_frequency, ["Not(EqualTo(traffic_density,0.0))"]),
    ],
)
def test_filters_are_pushed_down_through_salted_join(
    spark, small_tables, capsys, job, pushed
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    job(session, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    scan_filters = " ".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "_salt" in plan
    assert [
        predicate
        for predicate in [*pushed, "IsNotNull(reading_ts)"]
        if predicate not in scan_filters
    ] == []


def test_summary_prunes_columns_and_avoids_fact_shuffle(spark, small_tables, capsys):
    volume_by_weather(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "traffic_speed" not in plan and "SortMergeJoin" not in plan
    assert "IsNotNull(reading_ts)" in plan and "partial_sum" in plan


def test_dimensions_above_threshold_are_not_broadcast(as_if_huge, small_tables, capsys):
    volume_by_weather(as_if_huge, small_tables).explain()
    assert "Broadcast" not in capsys.readouterr().out
