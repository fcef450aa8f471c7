"""Parsing for the legacy JSON message format, which includes a speed unit and a direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, schema_of_variant

from lanewise.functions.json_values import is_malformed, parse_object, decode_utf8
from lanewise.functions.measures import low_speed_alert, speed_in_kmh
from lanewise.functions.times import parse_iso_time
from lanewise.operators.rows import any_infinite, with_columns_no_pushdown

# Column name to JSON field name. Producers spell the timestamp field in two ways.
_TEXT_FIELDS = {
    "time_text": "timestamp",
    "other_time_text": "Timestamp",
    "speed_unit": "speed_unit",
    "direction": "direction",
}
_NUMBER_FIELDS = {
    "traffic_volume": "Traffic_Volume",
    "traffic_speed": "Traffic_Speed",
    "traffic_density": "Traffic_Density",
    "time_of_day": "Time_of_Day",
    "speed": "speed",
}
# Default values for missing fields.
DEFAULTS = {"traffic_speed": 0.0, "speed_unit": "kmh", "direction": "unknown"}

LEGACY_COLUMNS = (
    "reading_ts",
    *_NUMBER_FIELDS,
    "speed_unit",
    "direction",
    "speed_kmh",
    "alert_type",
)


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_well_formed`` and the parsed reading, with defaults applied and speed in km/h.

    An unparseable timestamp becomes null and does not make the message malformed. The alert is
    based on the raw speed, regardless of its unit.
    """
    # A string field would coerce any JSON value to text. A variant keeps the type for validation.
    fields = {column: (name, "variant") for column, name in _TEXT_FIELDS.items()}
    fields |= {column: (name, "double") for column, name in _NUMBER_FIELDS.items()}
    parsed_df = with_columns_no_pushdown(
        messages, _sent=parse_object(decode_utf8("payload"), fields)
    )
    flattened_df = parsed_df.select(
        "*",
        *(col(f"_sent.{name}").cast("string").alias(name) for name in _TEXT_FIELDS),
        *(f"_sent.{name}" for name in _NUMBER_FIELDS),
    )
    is_well_formed = ~is_malformed("_sent") & ~any_infinite(_NUMBER_FIELDS)
    for name in _TEXT_FIELDS:
        is_well_formed &= _is_text_or_null(col(f"_sent.{name}"))
    reading_ts = parse_iso_time(coalesce("time_text", "other_time_text"))
    return (
        with_columns_no_pushdown(
            flattened_df, is_well_formed=is_well_formed, reading_ts=reading_ts
        )
        .fillna(DEFAULTS)
        .withColumn("speed_kmh", speed_in_kmh("speed", "speed_unit"))
        .withColumn("alert_type", low_speed_alert("speed"))
        .select(*messages.columns, "is_well_formed", *LEGACY_COLUMNS)
    )


def _is_text_or_null(value: Column) -> Column:
    return isnull(value) | schema_of_variant(value).isin("STRING", "VOID")


def parse_valid_legacy_readings(messages: DataFrame) -> DataFrame:
    """Return the well-formed messages that have a parseable timestamp, normalized."""
    return normalize_messages(messages).filter(
        "is_well_formed AND reading_ts IS NOT NULL"
    )
