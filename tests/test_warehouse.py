"""Tests for warehouse load guarantees: ID assignment, quarantining and idempotent reruns."""

import pytest

from lanewise.analytics.locations import daily_location_summary
from lanewise.reports.volumes import volume_by_weather
from lanewise.schemas import METRICS
from lanewise.storage import files
from lanewise.warehouse.backfill import replace_restated_days
from lanewise.warehouse.history import unified_reading_history
from lanewise.warehouse.integrity import repair_repeated_loads, star_integrity_audit
from lanewise.warehouse.star import FACT_CONTENT_COLUMNS, Star, read_timed_facts
from tests.support.tables import add_file, collect_column, utc


def crash_before_commit(monkeypatch, target, job, *job_args):
    """Run a job and simulate a crash just before ``target`` is renamed to its final path."""
    original_promote = files.promote

    def promote_or_raise(spark, staging_path, path):
        if target in path:
            raise InterruptedError(path)
        original_promote(spark, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "promote", promote_or_raise)
        job(*job_args)


def assert_new_ids(spark, data_dir, appended_df):
    ids = collect_column(appended_df, "traffic_id")
    assert len(set(ids)) == len(ids)
    assert ids[0] > collect_column(Star.read(spark, data_dir).facts, "traffic_id")[-1]


def test_reports_reflect_restated_day_and_its_reversal(spark, tmp_path, out):
    time_row = {
        "time_id": 1,
        "reading_ts": utc("2024-03-04"),
        "hour_of_day": 0,
        "day_of_week": 0,
    }
    add_file(tmp_path, "dim_time", [time_row])
    add_file(tmp_path, "dim_weather", [{"weather_id": 1, "weather_condition": "Fog"}])
    for name in ("incident", "location", "congestion"):
        add_file(tmp_path, f"dim_{name}", [{f"{name}_id": 1}])
    add_file(
        tmp_path,
        "fact_traffic",
        [dict.fromkeys(("traffic_id", *FACT_CONTENT_COLUMNS), 1)],
    )
    for i, volume in enumerate([100, 200, 100]):
        record = {"timestamp_text": "2024-03-04 00:00:00", "weather_conditions": "Fog"}
        delivery_dir = str(tmp_path / f"delivery-{i}")
        add_file(
            delivery_dir,
            "wide_readings",
            [{**record, **dict.fromkeys(METRICS, volume)}],
        )
        replace_restated_days(spark, str(tmp_path), out, delivery_dir)
        assert collect_column(volume_by_weather(spark, out), "total_volume") == [volume]


def test_date_filter_is_pushed_down_to_fact_scan(spark, small_tables, capsys):
    facts_df = read_timed_facts(spark, small_tables, ["2024-03-04"])
    facts_df.explain("formatted")
    assert "GreaterThanOrEqual(time_id," in capsys.readouterr().out
    assert 0 < facts_df.count() < read_timed_facts(spark, small_tables).count() / 10
    assert read_timed_facts(spark, small_tables, ["1999-01-01"]).isEmpty()
