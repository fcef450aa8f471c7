"""Tests for analytics jobs on a small fact table with hand-computed expected results."""

import pytest

from lanewise.catalog import JOBS
from lanewise.warehouse.star import DIMENSION_IDS
from tests.support.tables import add_file, utc

# Columns: time, weather, incident, location and congestion IDs; volume, speed, density, travel time.
FACTS = [
    (1, 1, 1, 1, 1, 100, 80, 5, 10),
    (2, 1, 1, 1, 1, 200, 60, 9, 14),
    (3, 2, 2, 1, 2, 60, 10, 40, 40),
    (1, 1, 1, 2, 2, 400, 20, 15, 30),
    (2, 1, 1, 9, 1, 999, 99, 9, 99),
]


@pytest.fixture(scope="module")
def star(tmp_path_factory):
    """Write a star schema with two roads and three 15-minute intervals on a Monday morning.

    The last fact's location_id has no match in dim_location.
    """
    data_dir = tmp_path_factory.mktemp("worked")
    fact_columns = (
        *DIMENSION_IDS,
        "traffic_volume",
        "traffic_speed",
        "traffic_density",
        "travel_time",
    )
    dim_values = {
        ("weather", "weather_condition"): ("Clear", "Rain"),
        ("incident", "incident_type"): ("No Incident", "Major"),
        ("congestion", "congestion_level"): ("Low", "High"),
        ("location", "number_of_lanes"): (2, 4),
        ("time", "reading_ts"): [
            utc(f"2024-03-04 08:{minute:02d}") for minute in (0, 15, 30)
        ],
    }
    for (name, column), values in dim_values.items():
        dim_rows = [
            {f"{name}_id": n + 1, column: value} for n, value in enumerate(values)
        ]
        derived_columns = {"hour_of_day": 8, "day_of_week": 0} if name == "time" else {}
        add_file(data_dir, f"dim_{name}", [row | derived_columns for row in dim_rows])
    fact_rows = [
        {"traffic_id": n, **dict(zip(fact_columns, fact))}
        for n, fact in enumerate(FACTS)
    ]
    add_file(data_dir, "fact_traffic", fact_rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "weekly_traffic_profile",
            [(2, 0, 8, 3, 120, 50, 1 / 3), (4, 0, 8, 1, 400, 20, 1)],
        ),
        (
            "speed_density_curve",
            [
                ("Clear", 0, 2, 70, 75),
                ("Clear", 10, 1, 20, 100),
                ("Rain", 40, 1, 10, 30),
            ],
        ),
        (
            "incident_impact",
            [
                ("Clear", "No Incident", 3, 160 / 3, 160 / 3, 18, 18),
                ("Rain", "Major", 1, 10, 70, 40, 12),
            ],
        ),
        (
            "congestion_transitions",
            [("Clear", "Low", "High", 1, 0.5), ("Clear", "Low", "Low", 1, 0.5)],
        ),
        ("volume_by_weather", [("Clear", 700, 1), ("Rain", 60, 2)]),
    ],
)
def test_job_output_matches_hand_computed_rows(spark, star, name, expected):
    assert sorted(map(tuple, JOBS[name](spark, star).collect())) == expected
