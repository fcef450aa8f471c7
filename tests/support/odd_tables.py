"""A small, deterministic dataset that covers edge cases in every table.

The data is skewed: one location holds about half of the rows. Timestamps cluster around two
midnights and fall exactly on the boundary values that jobs compare against. Topics span several
files, out of time order. All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from lanewise.schemas import METRIC_FIELDS, METRICS
from tests.support.tables import payload, make_reading, utc

FILES_PER_STREAM = 2

_BASE_DATES = (utc("2024-03-04"), utc("2024-03-11"))
_LABELS = {
    "dim_weather": ["Clear", "Clear", "Rain", "Rain", None, "fog ", 'Sn"ö,w'],
    "dim_incident": ["No Incident", "No Incident", "Minor", "Major", None],
    "dim_congestion": ["Low", "Medium", "High", "High", None, "Gridlock"],
}
_ROADS = [(4, 8250.0), (2, 300.5), (2, 300.5), (None, 12.0), (0, None), (None, None)]
_BAD_TIMES = [None, "", "yesterday", "2024-02-30 10:00:00", "2024-03-04 25:00:00"]
_BAD_PAYLOADS = [
    None,
    b"",
    b" \r\n\t",
    b"hello",
    b"\xff\xfe{}",
    b"null",
    b"42",
    b"{}",
    b"[]",
    payload(make_reading())[:-9],
    payload(
        [
            make_reading(),
            7,
            make_reading(Traffic_Speed="-3"),
            make_reading(Travel_Time="007.50"),
        ]
    ),
    payload({name.upper(): value for name, value in make_reading().items()}),
    payload(make_reading(traffic_speed=1, Traffic_Speed="2")),
    payload(make_reading(Traffic_Volume="12")),
    payload(make_reading(Traffic_Volume="1e2")),
    payload(make_reading(Delay_Reduction=True)),
    payload(make_reading(1709280000)),
    payload(make_reading("soon", Travel_Time=[1])),
    payload({"speed": "fast", "timestamp": "2024-03-04 00:00:00"}),
    payload({"speed": 3, "direction": 90}),
]


def _text(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def _make_dimensions() -> dict[str, list[dict]]:
    minute_offsets = [*range(-90, 91, 15), -20, 7, 0, 15, 180, 195, 270]
    timestamps = [
        midnight + timedelta(minutes=offset)
        for midnight in _BASE_DATES
        for offset in minute_offsets
    ]
    rows_by_table = {
        "dim_time": [
            *(
                {"reading_ts": t, "hour_of_day": t.hour, "day_of_week": t.weekday()}
                for t in timestamps
            ),
            {},
            {},
            {"reading_ts": utc("2024-03-04 09:59:59"), "hour_of_day": 9},
            {
                "reading_ts": utc("2024-03-04 16:00:00"),
                "hour_of_day": 16,
                "day_of_week": 0,
            },
            {"reading_ts": utc("2024-03-04 08:00:00.250")},
        ],
        "dim_location": [
            {"number_of_lanes": n, "population_density": p} for n, p in _ROADS
        ],
        "dim_weather": [
            {"weather_condition": label} for label in _LABELS["dim_weather"]
        ],
        "dim_incident": [{"incident_type": label} for label in _LABELS["dim_incident"]],
        "dim_congestion": [
            {"congestion_level": label} for label in _LABELS["dim_congestion"]
        ],
    }
    return {
        table: [
            {f"{table[4:]}_id": surrogate_key, **row}
            for surrogate_key, row in enumerate(rows, start=1)
        ]
        for table, rows in rows_by_table.items()
    }


def _random_location(rng: random.Random) -> int | None:
    return 1 if rng.random() < 0.45 else rng.choice([2, 3, 4, 5, 7, None])


def _random_metrics(rng: random.Random) -> dict[str, float | None]:
    def random_value() -> float | None:
        if rng.random() < 0.08:
            return rng.choice([None, -1.0, 0.0, 65535.0])
        return round(rng.lognormvariate(2, 0.9), rng.choice([0, 3]))

    return {metric: random_value() for metric in METRICS}


def _make_facts(rng: random.Random, dimensions: dict[str, list[dict]]) -> list[dict]:
    def random_foreign_key(table: str) -> int | None:
        row_count = len(dimensions[table])
        return (
            rng.choice([None, row_count + 1])
            if rng.random() < 0.03
            else rng.randint(1, row_count)
        )

    def make_fact() -> dict:
        foreign_keys = {
            f"{table[4:]}_id": random_foreign_key(table) for table in dimensions
        }
        return {
            **foreign_keys,
            "location_id": _random_location(rng),
            **_random_metrics(rng),
        }

    facts = [make_fact() for _ in range(500)]
    stuck_sensor_fact = {**make_fact(), "location_id": 2, **dict.fromkeys(METRICS, 9.0)}
    facts += [
        {**stuck_sensor_fact, "time_id": time_id}
        for time_id in (1, 2, 3, 5, 6, 7, 7, 8, 16)
    ]
    facts += rng.sample(facts, 30)
    return [{**row, "traffic_id": 2**40 + 3 * i} for i, row in enumerate(facts)]


def _make_wide_records(
    rng: random.Random, dimensions: dict[str, list[dict]], facts: list[dict]
) -> list[dict]:
    def lookup_attribute(fact: dict, table: str, column: str) -> object:
        join_key = f"{table[4:]}_id"
        return next(
            (
                row.get(column)
                for row in dimensions[table]
                if row[join_key] == fact[join_key]
            ),
            None,
        )

    def denormalise(fact: dict) -> dict:
        timestamp = lookup_attribute(fact, "dim_time", "reading_ts")
        return {
            "timestamp_text": _text(timestamp) if timestamp else rng.choice(_BAD_TIMES),
            "weather_conditions": lookup_attribute(
                fact, "dim_weather", "weather_condition"
            ),
            "traffic_incidents": lookup_attribute(
                fact, "dim_incident", "incident_type"
            ),
            "number_of_lanes": lookup_attribute(
                fact, "dim_location", "number_of_lanes"
            ),
            "population_density": lookup_attribute(
                fact, "dim_location", "population_density"
            ),
            "congestion_level": lookup_attribute(
                fact, "dim_congestion", "congestion_level"
            ),
            **{metric: fact[metric] for metric in METRICS},
        }

    overrides = [
        {},
        {"traffic_volume": 77.0},
        {"timestamp_text": "2024-03-12 06:07:08"},
        {"timestamp_text": "2024-03-04T00:00:00"},
        {"number_of_lanes": 6},
        {"population_density": None},
        {"weather_conditions": "clear"},
    ]
    records = [
        {**denormalise(fact), **rng.choice(overrides)} for fact in rng.sample(facts, 80)
    ]
    return records + records[:10]


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=15 * rng.randint(-12, 12), seconds=rng.choice([0, 0, 30, -60, 61])
    )
    return rng.choice(_BASE_DATES) + offset


def _make_sensor_reading(rng: random.Random) -> tuple[datetime, dict]:
    timestamp = _random_timestamp(rng)
    iso_with_offset = (timestamp + timedelta(hours=2)).strftime(
        "%Y-%m-%dT%H:%M:%S.000+02:00"
    )
    fields = {
        METRIC_FIELDS[metric]: value for metric, value in _random_metrics(rng).items()
    }
    fields["Traffic_Volume"] = rng.choice([0, 10, 10.0, 25.5])
    fields["Traffic_Speed"] = rng.choice(
        [0, 1.25, 4.99, 5, 60, fields["Traffic_Speed"]]
    )
    extra_fields = rng.choice(
        [{}, {}, {"größe": {"Traffic_Speed": 1}}, {"ok": False, "tags": []}]
    )
    return timestamp, {
        "Timestamp": rng.choice([_text(timestamp), iso_with_offset]),
        **fields,
        **extra_fields,
    }


def _make_legacy_reading(rng: random.Random) -> tuple[datetime, dict]:
    timestamp = _random_timestamp(rng)
    fields = {
        "timestamp": rng.choice([_text(timestamp), _text(timestamp), None, "noon"]),
        "Timestamp": _text(timestamp + timedelta(seconds=15)),
        "speed": rng.choice([None, -2, 4.5, 5, 30]),
        "speed_unit": rng.choice(["kmh", "mps", "MPS", "", None]),
        "direction": rng.choice(["N", " süd ", ""]),
        "Traffic_Speed": rng.choice([None, 12.5]),
        "Traffic_Volume": 3,
        "Time_of_Day": 0.25,
    }
    return timestamp, dict(rng.sample(sorted(fields.items()), 6))


def _make_messages(
    rng: random.Random, readings: list[tuple[datetime, dict]]
) -> list[dict]:
    messages = [
        (timestamp, _random_location(rng), payload(fields))
        for timestamp, fields in readings
    ]
    messages += rng.sample(messages, 30)
    messages += [
        (_random_timestamp(rng), _random_location(rng), content)
        for content in _BAD_PAYLOADS
    ]
    delays = [0, 0, 0, 1.5, 600, 600.001, 3600, -3600, 3601, 86_400]
    return [
        {
            "message_id": 2**35 - 7 * i,
            "topic_partition": i % 3,
            "location_id": location_id,
            "arrived_ts": timestamp + timedelta(seconds=rng.choice(delays)),
            "payload": content,
        }
        for i, (timestamp, location_id, content) in enumerate(messages)
    ]


def _make_replay_files(readings: list[tuple[datetime, dict]]) -> list[dict]:
    elements = [fields for _, fields in readings[:30]]
    json_array = json.dumps(
        [*elements, None, 5, "text", [1], {}, elements[0]], indent=1
    )
    file_contents = [
        json_array,
        json_array,
        json_array[:-40],
        "",
        "[]",
        json.dumps(elements[0]),
        "null",
    ]
    return [
        {"file_name": f"{n}.json", "file_text": text}
        for n, text in enumerate(file_contents)
    ]


def _make_store_rows(
    rng: random.Random, readings: list[tuple[datetime, dict]]
) -> list[dict]:
    rows = [
        {
            "reading_ts": timestamp,
            **{m: abs(fields[name] or 0) for m, name in METRIC_FIELDS.items()},
        }
        for timestamp, fields in rng.sample(readings, 60)
    ]
    return [
        *rows,
        *rows[:5],
        *({**row, "traffic_volume": 999.0} for row in rows[:3] * 2),
    ]
