"""Test that micro-batch write and shuffle volume scales with batch size, not state size."""

import pytest

from lanewise.catalog import JOBS
from lanewise.operators.joins import lookup_join
from lanewise.warehouse.star import DIMENSION_IDS
from tests.support.tables import add_file, payload, make_reading, utc
from tests.support.work import rows_moved

TIMES = [f"2024-03-01 {hour:02d}:00:00" for hour in range(10)]


def messages(num_locations, hours):
    """Build one low-speed sensor message per location and hour."""
    return [
        {
            "message_id": location_id * 100 + hour,
            "topic_partition": 0,
            "location_id": location_id,
            "arrived_ts": utc(TIMES[hour]),
            "payload": payload(
                make_reading(
                    TIMES[hour], Traffic_Speed=1, Traffic_Volume=location_id, speed=1
                )
            ),
        }
        for location_id in range(num_locations)
        for hour in hours
    ]


def write_network(data_dir, num_locations):
    facts = [
        {
            "traffic_id": location_id * 100 + hour,
            **dict(zip(DIMENSION_IDS, (hour, 1, 1, location_id, 1))),
        }
        for location_id in range(num_locations)
        for hour in range(10)
    ]
    tables = {
        "sensor_messages": messages(num_locations, range(5)),
        "legacy_messages": messages(num_locations, range(10)),
        "stream_store": [],
        "fact_traffic": facts,
        "dim_time": [
            {"time_id": n, "reading_ts": utc(timestamp)}
            for n, timestamp in enumerate(TIMES)
        ],
        "dim_location": [
            {"location_id": location_id} for location_id in range(num_locations)
        ],
        **{
            f"dim_{name}": [{f"{name}_id": 1}]
            for name in ("weather", "incident", "congestion")
        },
    }
    for name, rows in tables.items():
        add_file(data_dir, name, rows)


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_state",
        "stream_upsert_store",
        "stream_dedup_readings",
        "stream_feed_matching",
        "stream_silent_locations",
        "stream_hourly_location_stats",
        "stream_alert_throttle",
        "stream_alert_conditions",
        "stream_congestion_episodes",
    ],
)
def test_micro_batch_cost_does_not_grow_with_state_size(
    spark, tmp_path, monkeypatch, name
):
    # Stub out the final episodes table write, which happens once per run, not once per batch.
    monkeypatch.setattr("lanewise.streaming.episodes.write_table", lambda *args: None)
    costs = []
    for num_locations in (20, 200):
        data_dir = tmp_path / f"data-{num_locations}"
        output_dir = str(tmp_path / f"out-{num_locations}")
        write_network(data_dir, num_locations)
        JOBS[name](spark, str(data_dir), output_dir)
        add_file(data_dir, "sensor_messages", messages(20, range(5, 10)))
        with rows_moved(
            spark, tmp_path / f"log-{num_locations}", only_batches=True
        ) as cost:
            JOBS[name](spark, str(data_dir), output_dir)
        costs.append(cost)
    for metric in ("written", "shuffled"):
        assert 0 < costs[1][metric] <= 1.2 * costs[0][metric]


def test_lookup_join_with_small_input_does_not_shuffle_large_table(spark, tmp_path):
    large_df = spark.range(2_000_000).selectExpr("id", "-id AS partner")
    with rows_moved(spark, tmp_path / "log") as cost:
        joined_rows = lookup_join(
            spark.range(-1, 2), large_df, ["id"], "left"
        ).collect()
    assert dict(joined_rows) == {-1: None, 0: 0, 1: -1}
    assert cost["shuffled"] == 0
