"""Tests for the timestamp and measure column functions."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, struct

from lanewise.functions import measures, times
from tests.support.tables import collect_rows, utc


def apply(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function(col("value")).alias("result")))
    ]


def test_parse_plain_time_requires_exact_format_and_valid_datetime(spark):
    invalid_values = [
        None,
        "2023-02-29 10:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-02-29T10:00:00",
        "2024-02-29 10:00:00\n",
        " 2024-02-29 10:00:00",
        "2024-2-29 10:00:00",
        "2024-02-29",
        "now",
    ]
    actual = apply(
        spark,
        times.parse_plain_time,
        ["2024-02-29 10:00:00", *invalid_values],
        "string",
    )
    assert actual == [utc("2024-02-29 10:00:00"), *[None] * len(invalid_values)]


def test_parse_iso_time_accepts_fractional_seconds_and_utc_offset(spark):
    expected = {
        "2024-03-01 08:00:00": utc("2024-03-01 08:00:00"),
        "2024-03-01T08:00:00.25Z": utc("2024-03-01 08:00:00.250"),
        "2024-03-01 01:00:00.000001+02:00": utc("2024-02-29 23:00:00.000001"),
        "2024-03-01 08:00:00.1234567": None,
        "2024-03-01 08:00:00 UTC": None,
        "2024-03-01 08:00": None,
    }
    assert apply(spark, times.parse_iso_time, expected, "string") == list(
        expected.values()
    )


def test_date_parts_use_utc_even_before_unix_epoch(spark):
    timestamps = [utc("2025-01-01 23:59:59.999"), utc("1969-12-29 00:07:00.500")]

    def extract_date_parts(ts):
        return struct(
            times.utc_date(ts).alias("date"),
            times.utc_hour(ts).alias("hour"),
            times.utc_weekday(ts).alias("weekday"),
            times.floor_time(ts, timedelta(minutes=15)).alias("slot"),
            times.format_time(ts).alias("text"),
        )

    assert [
        tuple(row.values())
        for row in apply(spark, extract_date_parts, timestamps, "timestamp")
    ] == [
        (
            date(2025, 1, 1),
            23,
            2,
            utc("2025-01-01 23:45:00"),
            "2025-01-01 23:59:59.999",
        ),
        (date(1969, 12, 29), 0, 0, utc("1969-12-29"), "1969-12-29 00:07:00.5"),
    ]


def test_peak_category_hour_bounds_are_inclusive(spark):
    actual = apply(
        spark, measures.peak_category, [6, 7, 9, 10, 15, 16, 18, 19, None], "int"
    )
    off = "Off Peak"
    morning = "Morning Peak"
    evening = "Evening Peak"
    assert actual == [off, morning, morning, off, off, evening, evening, off, off]


def test_two_places_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    rng = random.Random(3)
    values = [1.005, -1.005, 2.675, 0.285, -0.001, 1e15 + 0.125, 123456789012.345]
    values += [round(rng.uniform(0, 3), 3) * rng.randint(-9, 5000) for _ in range(3000)]
    precision = Decimal("0.01")
    expected = [
        float(Decimal(repr(value)).quantize(precision, ROUND_HALF_UP))
        for value in values
    ]
    assert apply(spark, measures.two_places, values, "double") == expected
