"""Parsing and validation of sensor JSON messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, try_parse_json, when

from lanewise.functions.json_values import (
    is_malformed,
    object_members,
    parse_object,
    decode_utf8,
)
from lanewise.functions.measures import LOW_SPEED_LIMIT, low_speed_alert
from lanewise.functions.times import parse_iso_time
from lanewise.operators.rows import (
    all_non_negative,
    any_infinite,
    any_null,
    with_columns_no_pushdown,
)
from lanewise.schemas import METRIC_FIELDS, METRICS, NON_NEGATIVE_METRICS, TIME_FIELD

ENVELOPE_COLUMNS = ("message_id", "location_id", "arrived_ts")
READING_COLUMNS = ("reading_ts", *METRICS)
QUARANTINE_COLUMNS = (*ENVELOPE_COLUMNS, "route", "reason", "payload")
MALFORMED_REASONS = ("empty", "not_object", "bad_metric", "bad_timestamp")

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_FIELDS = {
    "time_text": (TIME_FIELD, "string"),
    **{column: (name, "double") for column, name in METRIC_FIELDS.items()},
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` once and add ``reading_ts``, the metrics, ``route`` and ``reason``.

    A message is 'malformed' if it cannot be parsed, in which case its reading columns are null. It
    is 'rejected' if it has no timestamp, or if a metric in ``NON_NEGATIVE_METRICS`` is missing or
    negative. All others are 'valid'. ``reason`` is the first failed check, or null if valid.
    """
    parsed_df = with_columns_no_pushdown(
        messages, _sent=parse_object(decode_utf8("payload"), _FIELDS)
    )
    timestamped_df = with_columns_no_pushdown(
        parsed_df, reading_ts=parse_iso_time("_sent.time_text")
    )
    flattened_df = timestamped_df.select(
        "*", *(f"_sent.{metric}" for metric in METRICS)
    )
    route = (
        when(isnull("reason"), "valid")
        .when(col("reason").isin(*MALFORMED_REASONS), "malformed")
        .otherwise("rejected")
    )
    reading_exprs = (
        f"IF(route = 'malformed', NULL, {name}) AS {name}" for name in READING_COLUMNS
    )
    routed_df = with_columns_no_pushdown(
        flattened_df, reason=_first_failed_check()
    ).withColumn("route", route)
    return routed_df.selectExpr(*messages.columns, *reading_exprs, "route", "reason")


def _first_failed_check() -> Column:
    # The parser does not report why it failed, so re-parse the few failures to find the reason.
    text = decode_utf8("payload")
    parse_failure_reason = (
        when(isnull("payload") | text.rlike(_BLANK_PATTERN), "empty")
        .when(isnull(object_members(try_parse_json(text))), "not_object")
        .otherwise("bad_metric")
    )
    return (
        when(is_malformed("_sent"), parse_failure_reason)
        .when(any_infinite(METRICS), "bad_metric")
        .when(isnull("_sent.time_text"), "no_timestamp")
        .when(isnull("reading_ts"), "bad_timestamp")
        .when(any_null(NON_NEGATIVE_METRICS), "missing_metric")
        .when(~all_non_negative(NON_NEGATIVE_METRICS), "negative_metric")
    )


def valid_readings(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with ``reading_ts`` and the metrics in place of the payload."""
    return (
        validate_messages(messages)
        .filter("reason IS NULL")
        .drop("payload", "route", "reason")
    )


def get_quarantined_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their original payload, route and reason."""
    return (
        validate_messages(messages)
        .filter("reason IS NOT NULL")
        .select(*QUARANTINE_COLUMNS)
    )


def detect_low_speed_alerts(
    messages: DataFrame, limit: float = LOW_SPEED_LIMIT
) -> DataFrame:
    """Return the valid readings with a speed below ``limit``, along with their ``alert_type``."""
    alert_type = low_speed_alert("traffic_speed", limit)
    return (
        valid_readings(messages)
        .withColumn("alert_type", alert_type)
        .dropna(subset="alert_type")
    )
