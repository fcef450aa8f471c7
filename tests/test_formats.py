"""Tests for parsing sensor messages, legacy messages, CSV deliveries and replay files.

All payloads and files, including the corrupted ones, are synthetic test data.
"""

import json

from lanewise.quality.feed_repair import quarantine_repair
from lanewise.sources.legacy_format import normalize_messages
from lanewise.sources.sensor_format import validate_messages, detect_low_speed_alerts
from lanewise.sources.tables import read_table
from lanewise.storage.editions import get_latest_version_path
from lanewise.streaming.replay import publish_replay_files
from tests.support.tables import (
    add_file,
    collect_column,
    payload,
    make_reading,
    collect_rows,
    utc,
)


def messages(spark, payloads):
    return spark.createDataFrame([(content,) for content in payloads], "payload binary")


def test_validation_reports_first_matching_failure_reason(spark):
    cases = [
        (payload(make_reading()), None),
        (payload(make_reading(Delay_Reduction=-4, Queue_Length_Reduction=None)), None),
        (payload(make_reading(note={"Traffic_Speed": "x"}, _refused="no")), None),
        (b"\n " + payload(make_reading(Traffic_Volume=0)) + b"\r\n", None),
        (None, "empty"),
        (b" \t\r\n", "empty"),
        (b"\xc3\x28", "not_object"),
        (b"null", "not_object"),
        (payload([make_reading()]), "not_object"),
        (payload(make_reading(Traffic_Speed="fast"))[:-1], "not_object"),
        (payload(make_reading("soon", Traffic_Speed="3.5")), "bad_metric"),
        (payload(make_reading(Traffic_Speed="")), "bad_metric"),
        (payload(make_reading(Traffic_Speed="NaN")), "bad_metric"),
        (payload(make_reading(Delay_Reduction={"a": 1})), "bad_metric"),
        (payload(make_reading("", Traffic_Speed=None)), "bad_timestamp"),
        (payload(make_reading(20240301)), "bad_timestamp"),
        (payload(make_reading(None, Traffic_Speed=-1)), "no_timestamp"),
        (payload(make_reading()).lower(), "no_timestamp"),
        (payload(make_reading(Travel_Time=None, Traffic_Speed=-1)), "missing_metric"),
        (payload(make_reading(Emission_Levels=-0.001)), "negative_metric"),
    ]
    results = collect_rows(
        validate_messages(messages(spark, [content for content, _ in cases]))
    )
    assert [(row["payload"], row["reason"]) for row in results] == cases


def test_parsed_values_are_kept_for_rejected_but_not_malformed_messages(spark):
    payloads = [
        payload(make_reading(Traffic_Speed=-1)),
        payload(make_reading(Traffic_Speed="1")),
    ]
    rejected, malformed = collect_rows(validate_messages(messages(spark, payloads)))
    assert (rejected["route"], rejected["traffic_volume"]) == ("rejected", 10)
    assert (malformed["route"], malformed["traffic_volume"]) == ("malformed", None)


def test_alerts_only_on_valid_speeds_strictly_below_threshold(spark):
    payloads = [
        payload(make_reading(Traffic_Speed=speed)) for speed in (-1, 0, 4.999, 5, None)
    ]
    assert collect_column(
        detect_low_speed_alerts(messages(spark, payloads)), "traffic_speed"
    ) == [0, 4.999]


def test_invalid_messages_are_recovered_or_remain_quarantined(spark, tmp_path, out):
    payloads = {
        1: payload(make_reading()),
        2: payload([5, make_reading(Traffic_Speed="007.50")]),
        3: payload(make_reading()).upper(),
        4: payload(make_reading(Traffic_Speed="1", traffic_speed=1)),
        5: payload(make_reading(Traffic_Speed="1e1")),
    }
    add_file(
        tmp_path,
        "sensor_messages",
        [{"message_id": n, "payload": payloads[n]} for n in payloads],
    )
    recovered_df = quarantine_repair(spark, str(tmp_path), out)
    actual = recovered_df["message_id", "element_no", "traffic_speed"].collect()
    assert sorted(actual) == [(2, 2, 7.5), (3, 1, 10)]
    quarantined_df = spark.read.parquet(
        f"{get_latest_version_path(spark, out)}/quarantine.parquet"
    )
    assert collect_column(quarantined_df, "message_id") == [4, 5]


def test_legacy_messages_are_normalized_but_alert_on_raw_speed(spark):
    records = [
        {
            "speed": 4,
            "speed_unit": "mps",
            "timestamp": None,
            "Timestamp": "2024-03-01 08:00:00",
        },
        {
            "speed": 6,
            "direction": "",
            "timestamp": "noon",
            "Timestamp": "2024-03-01 08:00:00",
        },
        {"speed_unit": 1},
    ]
    first, second, third = collect_rows(
        normalize_messages(messages(spark, map(payload, records)))
    )
    assert first["reading_ts"] == utc("2024-03-01 08:00:00")
    assert (first["speed_kmh"], first["alert_type"]) == (14.4, "Congestion: Low Speed")
    assert (first["traffic_speed"], first["direction"]) == (0.0, "unknown")
    assert (second["reading_ts"], second["speed_unit"], second["direction"]) == (
        None,
        "kmh",
        "",
    )
    assert [row["is_well_formed"] for row in (first, second, third)] == [
        True,
        True,
        False,
    ]


def test_replay_publishes_each_array_element_exactly_once(spark, tmp_path, out):
    elements = [
        make_reading(note={"ä": [None, 'q"']}),
        None,
        1.5,
        "text",
        [],
        {"gone": None},
    ]
    (tmp_path / "replay_files").mkdir()
    (tmp_path / "replay_files" / "day.json").write_text(json.dumps(elements, indent=2))
    (tmp_path / "replay_files" / "cut.json").write_text(json.dumps(elements)[:-1])
    publish_replay_files(spark, str(tmp_path), out)
    published = collect_rows(
        publish_replay_files(spark, str(tmp_path), out).orderBy("element_no")
    )
    assert [json.loads(row["payload"]) for row in published] == elements
    skipped_path = (
        f"{get_latest_version_path(spark, f'{out}/publishing')}/skipped_files.parquet"
    )
    [file_name] = collect_column(spark.read.parquet(skipped_path), "file_name")
    assert file_name.endswith("cut.json")
