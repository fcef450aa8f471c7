"""Time series analysis of each location's readings.

Readings are first aggregated to one row per location and timestamp or time slot. Each window
partition then covers a single day, or has a size bounded by the date range, however many readings
a location has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lanewise.functions.measures import has_incident, is_heavily_congested
from lanewise.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from lanewise.operators.spans import merge_intervals
from lanewise.reports.rows import read_slim_report_rows
from lanewise.warehouse.star import read_timed_facts

MAX_INTERPOLATION_GAP = HOUR
RECOVERY_HORIZON = timedelta(hours=3)


def find_busiest_hours(readings: DataFrame) -> DataFrame:
    """Find the 60-minute window with the highest volume for each location and date.

    Each window starts at a reading and is truncated at midnight. Ties go to the earliest window.
    """
    timestamp_totals = (
        readings.filter("location_id IS NOT NULL AND traffic_volume >= 0")
        .groupBy("location_id", "reading_ts")
        .agg(count("*").alias("readings"), F.sum("traffic_volume").alias("volume"))
        .withColumns(
            {"reading_date": utc_date("reading_ts"), "at": unix_micros("reading_ts")}
        )
    )
    day_window = Window.partitionBy("location_id", "reading_date").orderBy("at")
    # Subtracting two running sums takes linear time; a sliding frame would recompute every sum.
    before_start = day_window.rangeBetween(Window.unboundedPreceding, -1)
    before_end = day_window.rangeBetween(Window.unboundedPreceding, to_micros(HOUR) - 1)
    hour_sums = {
        f"hour_{name}": F.sum(name).over(before_end)
        - zeroifnull(F.sum(name).over(before_start))
        for name in ("readings", "volume")
    }
    return (
        timestamp_totals.withColumns(
            {**hour_sums, "volume_so_far": F.sum("volume").over(before_end)}
        )
        .withColumn("merit", struct(F.round("hour_volume", 6), -col("at")))
        .groupBy("location_id", "reading_date")
        .agg(
            max_by("reading_ts", "merit").alias("peak_start"),
            max_by("hour_readings", "merit").alias("peak_readings"),
            max_by("hour_volume", "merit").alias("peak_volume"),
            F.max("volume_so_far").alias("day_volume"),
        )
    )


def resample_speeds(readings: DataFrame) -> DataFrame:
    """Resample each location's speed to 15-minute means.

    Gaps between slots at most an hour apart are filled by linear interpolation, with ``readings``
    set to 0.
    """
    slots = (
        readings.filter("location_id IS NOT NULL AND traffic_speed >= 0")
        .groupBy(
            "location_id", floor_time("reading_ts", QUARTER_HOUR).alias("slot_start")
        )
        .agg(count("*").alias("readings"), avg("traffic_speed").alias("speed"))
    )
    slot_micros = to_micros(QUARTER_HOUR)
    max_gap_micros = to_micros(MAX_INTERPOLATION_GAP)
    location_window = Window.partitionBy("location_id").orderBy("slot_start")
    gap_micros = micros_between("slot_start", lead("slot_start").over(location_window))
    return (
        slots.withColumns(
            {"distance": gap_micros, "next_speed": lead("speed").over(location_window)}
        )
        .withColumn(
            "steps",
            expr(f"IF(distance <= {max_gap_micros}, distance DIV {slot_micros}, 1)"),
        )
        .withColumn("step", expr("explode(sequence(0, steps - 1))"))
        .selectExpr(
            "location_id",
            f"timestamp_micros(unix_micros(slot_start) + step * {slot_micros}) AS slot_start",
            "IF(step = 0, readings, 0) AS readings",
            "IF(step = 0, speed, speed + (next_speed - speed) * step / steps) AS speed",
        )
    )


def sessionize_incidents(report_df: DataFrame) -> DataFrame:
    """Group report rows into incidents, each with a start, end, severity and recovery time.

    Incident readings at a location belong to the same incident if they are at most 15 minutes
    apart. ``recovered_ts`` is the first later timestamp with neither an incident nor heavy
    congestion, or null if there is none within three hours.
    """
    agg_exprs = (
        F.max("is_major").alias("is_major"),
        max_by("next_free", "end_ts").alias("next_free"),
    )
    daily_intervals = merge_intervals(
        _incident_intervals(report_df), ["location_id", "day"], QUARTER_HOUR, *agg_exprs
    )
    is_within_horizon = micros_between("end_ts", "next_free") <= to_micros(
        RECOVERY_HORIZON
    )
    return merge_intervals(
        daily_intervals, ["location_id"], QUARTER_HOUR, *agg_exprs
    ).select(
        "location_id",
        "start_ts",
        "end_ts",
        expr("IF(is_major, 'Major', 'Minor') AS severity"),
        when(is_within_horizon, col("next_free")).alias("recovered_ts"),
    )


def _incident_intervals(report_df: DataFrame) -> DataFrame:
    """Return a zero-length interval for each timestamp with an incident.

    ``next_free`` is the next free-flow timestamp (no incident or heavy congestion), if there is
    one on the same day or within ``RECOVERY_HORIZON`` after midnight.
    """
    timestamp_flags = (
        report_df.groupBy("location_id", "reading_ts")
        .agg(
            F.max(has_incident()).alias("is_disturbed"),
            expr("max(incident_type <=> 'Major') AS is_major"),
            F.max(is_heavily_congested()).alias("is_congested"),
        )
        .filter("is_disturbed OR NOT is_congested")
    )
    # Replicate early free-flow rows into the previous day, as they may mark its last recovery.
    reading_date = utc_date("reading_ts")
    lookback_date = utc_date(shift_time("reading_ts", -RECOVERY_HORIZON))
    partition_dates = when(col("is_disturbed"), array(reading_date)).otherwise(
        array_distinct(array(lookback_date, reading_date))
    )
    lookahead_window = Window.partitionBy("location_id", "day").orderBy(
        desc("reading_ts")
    )
    free_flow_ts = when(~col("is_disturbed"), col("reading_ts"))
    return (
        timestamp_flags.withColumn("day", explode(partition_dates))
        .withColumn("next_free", F.min(free_flow_ts).over(lookahead_window))
        .filter("is_disturbed")
        .selectExpr("*", "reading_ts AS start_ts", "reading_ts AS end_ts")
    )


def busiest_hour_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's daily peak hour: the 60-minute window with the highest volume."""
    return find_busiest_hours(read_timed_facts(spark, data_dir))


def resample_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's speeds to a regular 15-minute series, interpolating short gaps."""
    return resample_speeds(read_timed_facts(spark, data_dir))


def incident_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each incident started and ended, and when traffic recovered afterwards."""
    return sessionize_incidents(read_slim_report_rows(spark, data_dir))
