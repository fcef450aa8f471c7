"""Tests for stream restarts, batch replays, failures and streams with nondeterministic output."""

import shutil
import threading
import time
from pathlib import Path

import pytest

from lanewise.catalog import JOBS
from lanewise.plans.full_run import run_all_jobs
from lanewise.streaming.episodes import read_episodes
from lanewise.streaming.ingest import legacy_stream_normalize, stream_sensor_ingest
from lanewise.streaming.monitoring import (
    LOGGED_FILES_PER_BATCH,
    read_outages,
    stream_batch_log,
)
from lanewise.streaming.notices import stream_alert_throttle
from lanewise.streaming.options import StreamOptions
from lanewise.streaming.upserts import stream_dedup_readings, stream_drop_resends
from lanewise.streaming.warehouse_load import stream_warehouse_load
from lanewise.streaming.windows import (
    read_sliding_road_speed,
    stream_hourly_location_stats,
    stream_speed_quantiles,
)
from tests.support.tables import add_file, collect_column, payload, make_reading, utc

ONE_FILE_PER_BATCH = StreamOptions(batch_limit=1)
JOB_INPUT_TABLES = {
    "legacy_stream_normalize": "legacy_messages",
    "stream_report_refresh": "fact_traffic",
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def send_readings(data_dir, arrivals, **fields):
    """Write one file of identical readings for location 1, given arrival times by message ID."""
    common_fields = {
        "topic_partition": 0,
        "location_id": 1,
        "payload": payload(make_reading(**fields)),
    }
    rows = [
        {"message_id": n, "arrived_ts": utc(ts), **common_fields}
        for n, ts in arrivals.items()
    ]
    add_file(data_dir, "sensor_messages", rows)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, out):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while not Path(out, "batch_log", f"{batch_id:012d}.json").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    send_readings(tmp_path, {1: "2024-03-01"})
    job_args = (spark, str(tmp_path), out, StreamOptions(interval="100 milliseconds"))
    job_thread = threading.Thread(
        target=stream_sensor_ingest, args=job_args, daemon=True
    )
    job_thread.start()
    try:
        wait_for_batch(0)
        send_readings(tmp_path, {2: "2024-03-01"})
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join(60)
    assert collect_column(
        spark.read.parquet(f"{out}/readings.parquet"), "message_id"
    ) == [1, 2]


def test_alert_cooldown_persists_across_midnight_and_restarts(spark, tmp_path, out):
    send_readings(
        tmp_path, {1: "2024-03-01 23:50:00", 2: "2024-03-02 00:10:00"}, Traffic_Speed=1
    )
    stream_alert_throttle(spark, str(tmp_path), out)
    send_readings(
        tmp_path, {3: "2024-03-03 00:00:00", 4: "2024-03-03 00:30:00"}, Traffic_Speed=1
    )
    notifications_df = stream_alert_throttle(spark, str(tmp_path), out)
    assert dict(notifications_df["message_id", "held_back"].collect()) == {
        1: 1,
        3: 0,
        4: 0,
    }


def test_resends_are_deduplicated_only_within_horizon(spark, tmp_path, out):
    def run_dedup():
        deduplicated_df = stream_drop_resends(
            spark, str(tmp_path), out, horizon="1 hour"
        )
        return collect_column(deduplicated_df, "message_id")

    send_readings(tmp_path, {1: "2024-03-01 08:00:00"})
    assert run_dedup() == [1]
    send_readings(tmp_path, {2: "2024-03-01 08:30:00"})
    send_readings(tmp_path, {3: "2024-03-01 20:00:00"}, Traffic_Volume=11)
    assert run_dedup() == [1, 3]
    send_readings(tmp_path, {4: "2024-03-01 21:00:00"})
    assert run_dedup() == [1, 3, 4]


def test_dedup_keeps_first_occurrences_when_topic_is_out_of_order(spark, tmp_path, out):
    for message_id, day in enumerate(
        ["2024-04-20", "2024-04-30", "2024-03-01", "2024-02-01"]
    ):
        send_readings(
            tmp_path, {message_id: day, message_id + 10: day}, Traffic_Volume=message_id
        )
    deduplicated_df = stream_drop_resends(spark, str(tmp_path), out, ONE_FILE_PER_BATCH)
    assert collect_column(deduplicated_df, "message_id") == [0, 1, 2, 3]


def test_batch_log_applies_default_file_limit_and_picks_up_new_files(
    spark, tmp_path, out
):
    for message_id in range(LOGGED_FILES_PER_BATCH + 1):
        send_readings(tmp_path, {message_id: "2024-03-01"})
    stream_batch_log(spark, str(tmp_path), out)
    send_readings(tmp_path, {100: "2024-03-01", 101: "2024-03-01"})
    log_df = stream_batch_log(spark, str(tmp_path), out).orderBy("batch_id")
    assert log_df["rows_read", "backlog"].collect() == [
        (LOGGED_FILES_PER_BATCH, 3),
        (1, 2),
        (2, 0),
    ]


def test_echo_prints_rows_written_to_each_sink(spark, tmp_path, out, capsys):
    send_readings(tmp_path, {1: "2024-03-01"}, Traffic_Speed=1)
    stream_sensor_ingest(spark, str(tmp_path), out, StreamOptions(echo=True))
    assert (
        "Congestion: Low Speed"
        in capsys.readouterr().out.partition("Batch 0, alerts:")[2]
    )


@pytest.mark.parametrize(
    ("name", "read", "column", "expected"),
    [
        ("stream_congestion_episodes", read_episodes, "alerts", [1, 2]),
        ("stream_silent_locations", read_outages, "silent_seconds", [7200]),
        (
            "stream_sliding_road_speed",
            read_sliding_road_speed,
            "readings",
            [1] * 6 + [2] * 3,
        ),
    ],
)
def test_results_are_readable_while_stream_is_active(
    spark, tmp_path, out, name, read, column, expected
):
    add_file(tmp_path, "dim_location", [])
    job_args = (spark, str(tmp_path), out, StreamOptions(interval="100 milliseconds"))
    job_thread = threading.Thread(target=JOBS[name], args=job_args, daemon=True)
    send_readings(
        tmp_path,
        {1: "2024-03-01 23:55:00"},
        time="2024-03-01 23:55:00",
        Traffic_Speed=1,
    )
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    [query] = spark.streams.active
    try:
        for message_id, ts in enumerate(
            ["2024-03-02 00:05:00", "2024-03-02 02:05:00"], 2
        ):
            send_readings(tmp_path, {message_id: ts}, time=ts, Traffic_Speed=1)
        query.processAllAvailable()
        assert collect_column(read(spark, out), column) == expected and query.isActive
    finally:
        query.stop()
        job_thread.join(60)
