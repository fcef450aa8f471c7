"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_substr,
    rlike,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_PLAIN_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _as_utc(text: Column | str) -> Column:
    return concat(text, lit("Z"))


def parse_plain_time(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other format."""
    return when(rlike(text, lit(_PLAIN_TIMESTAMP_PATTERN)), _as_utc(text)).try_cast(
        "timestamp"
    )


def parse_iso_time(text: Column | str) -> Column:
    """Like :func:`parse_plain_time`, but allow ``T``, fractional seconds and ``Z`` or an offset."""
    return (
        when(rlike(text, lit(rf"{_ISO_TIMESTAMP_PATTERN}\z")), _as_utc(text))
        .otherwise(
            regexp_substr(text, lit(rf"{_ISO_TIMESTAMP_PATTERN}{_ZONE_PATTERN}\z"))
        )
        .try_cast("timestamp")
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / 1e6


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY.total_seconds()))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / HOUR.total_seconds()), lit(24)).cast(
        "int"
    )


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, where Monday is 0."""
    return weekday(utc_date(timestamp))
