"""Network-wide daily trends. The unpartitioned windows here process only one row per date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    sequence,
    try_divide,
    unix_date,
)

from lanewise.functions.measures import sum_or_zero
from lanewise.functions.times import utc_date
from lanewise.reports.rows import read_slim_report_rows
from lanewise.warehouse.star import read_timed_facts

_DAYS_PER_WEEK = 7
# 2**14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def compute_daily_volumes(report_df: DataFrame) -> DataFrame:
    """Compute the reading count and total volume per date, filling date gaps with zeros."""
    daily_totals = report_df.groupBy(utc_date("reading_ts").alias("reading_date")).agg(
        count("*").alias("readings"),
        sum_or_zero("traffic_volume").alias("total_volume"),
    )
    next_date = lead("reading_date").over(Window.orderBy("reading_date"))
    fill_end_date = coalesce(date_sub(next_date, 1), "reading_date")
    return (
        daily_totals.withColumn("dates", sequence("reading_date", fill_end_date))
        .selectExpr(
            "posexplode(dates) AS (days_on, reading_date)", "readings", "total_volume"
        )
        .selectExpr(
            "reading_date",
            "IF(days_on = 0, readings, 0) AS readings",
            "IF(days_on = 0, total_volume, 0) AS total_volume",
        )
    )


def with_trend(daily_volumes: DataFrame) -> DataFrame:
    """Add a 7-day moving average and week-over-week ratio to :func:`compute_daily_volumes` rows."""
    date_window = Window.orderBy("reading_date")
    return daily_volumes.withColumns(
        {
            "moving_mean": avg("total_volume").over(
                date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
            ),
            "week_ratio": try_divide(
                "total_volume", lag("total_volume", _DAYS_PER_WEEK).over(date_window)
            ),
        }
    )


def estimate_location_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct locations per date and over the trailing seven days.

    Each day is aggregated into a HyperLogLog sketch, and the weekly estimate uses their union.
    """
    trailing_week = Window.orderBy(unix_date("reading_date")).rangeBetween(
        1 - _DAYS_PER_WEEK, 0
    )
    daily_sketches = (
        readings.filter("location_id IS NOT NULL")
        .groupBy(utc_date("reading_ts").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("location_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return daily_sketches.select(
        "reading_date",
        "readings",
        hll_sketch_estimate("sketch").alias("day_locations"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week)).alias(
            "week_locations"
        ),
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily network volume with its 7-day moving average and week-over-week ratio."""
    return with_trend(compute_daily_volumes(read_slim_report_rows(spark, data_dir)))


def active_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor coverage: distinct locations per day and over the trailing seven days."""
    return estimate_location_coverage(read_timed_facts(spark, data_dir))
