"""Summaries and rankings of locations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    lit,
    row_number,
)

from lanewise.functions.measures import (
    LOW_SPEED_LIMIT,
    has_incident,
    is_heavily_congested,
    sum_or_zero,
    total_emissions,
)
from lanewise.functions.times import utc_date, utc_weekday
from lanewise.operators.ordering import running_sums
from lanewise.operators.quantiles import percentile_bounds, compute_order_statistics
from lanewise.reports.rows import build_slim_report_rows, read_slim_report_rows
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.storage.sliced_table import overwrite_date_partitions
from lanewise.warehouse.star import LOCATION, TIME, Star, prune_facts_by_dates

TRAVEL_TIME_PERCENTILES = {"p50_travel_time": 0.5, "p95_travel_time": 0.95}


def aggregate_daily_by_location(report_df: DataFrame) -> DataFrame:
    """Aggregate volume, emissions and speed by location and date.

    Also counts the readings with low speed, an incident or heavy congestion.
    """
    is_slow = expr(f"traffic_speed >= 0 AND traffic_speed < {LOW_SPEED_LIMIT}")
    return report_df.groupBy(
        "location_id", utc_date("reading_ts").alias("reading_date")
    ).agg(
        count("*").alias("readings"),
        sum_or_zero("traffic_volume").alias("total_volume"),
        sum_or_zero(total_emissions()).alias("total_emissions"),
        avg("traffic_speed").alias("mean_speed"),
        count_if(is_slow).alias("slow_readings"),
        count_if(has_incident()).alias("incident_readings"),
        count_if(is_heavily_congested()).alias("high_readings"),
    )


def rank_weekly_congestion(
    report_df: DataFrame, places: int, min_readings: int
) -> DataFrame:
    """Return the top ``places`` locations per week by share of heavily congested readings.

    A location needs at least ``min_readings`` in the week to be ranked. Weeks start on Monday.
    """
    week_start = date_sub(utc_date("reading_ts"), utc_weekday("reading_ts")).alias(
        "week_start"
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("high_share"), desc("readings"), "location_id"
    )
    return (
        report_df.groupBy(week_start, "location_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_heavily_congested()).alias("high_readings"),
        )
        .filter(col("readings") >= min_readings)
        .withColumn("high_share", expr("high_readings / readings"))
        # Spark applies the rank limit before the shuffle, so no task receives a whole week of rows.
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= places)
    )


def rank_by_emissions(report_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank ``locations`` by total emissions, with individual and cumulative shares.

    Sums use decimals so that the ranking does not depend on summation order.
    """
    totals = (
        report_df.filter("emission_levels > 0 AND traffic_volume > 0")
        .groupBy("location_id")
        .agg(F.sum(total_emissions().cast("decimal(38,6)")).alias("emissions"))
        .join(locations, "location_id")
    )
    ranked = running_sums(
        totals,
        [desc("emissions"), "location_id"],
        {"rank_no": lit(1), "running": col("emissions")},
    )
    return ranked.selectExpr(
        "location_id",
        "population_density",
        "double(emissions) AS total_emissions",
        "rank_no",
        "try_divide(double(emissions), double(running_total)) AS emission_share",
        "try_divide(double(running), double(running_total)) AS running_share",
    )


def travel_time_percentiles(report_df: DataFrame) -> DataFrame:
    """Compute the mean, median and p95 of positive travel times, by location and peak category.

    The percentiles are exact, with linear interpolation between adjacent values.
    """
    group_keys = ["location_id", "peak_category"]
    bounds = {}
    for name, quantile in TRAVEL_TIME_PERCENTILES.items():
        bounds[f"{name}_below"], bounds[f"{name}_above"] = percentile_bounds(
            "travel_time", quantile
        )
    statistics = compute_order_statistics(
        materialize(
            report_df.filter("travel_time > 0").select(*group_keys, "travel_time")
        ),
        group_keys,
        bounds,
        count("*").alias("readings"),
        avg("travel_time").alias("mean_travel_time"),
    )

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = (col("readings") - 1) * TRAVEL_TIME_PERCENTILES[name] % 1
        return (lower + (upper - lower) * fraction).alias(name)

    percentiles = map(interpolate, TRAVEL_TIME_PERCENTILES)
    return statistics.select(*group_keys, "readings", "mean_travel_time", *percentiles)


def daily_location_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: list[str] | None = None,
) -> DataFrame:
    """Build the daily per-location summary table for dashboards, partitioned by date.

    If ``dates`` is given, only those partitions are overwritten. Returns the full table.
    """
    star = Star.read(spark, data_dir)
    pruned_star = star.with_facts(
        prune_facts_by_dates(star.facts, star.members(TIME), dates)
    )
    summary = aggregate_daily_by_location(build_slim_report_rows(pruned_star))
    return overwrite_date_partitions(
        f"{resolve_output_folder(spark, output_dir)}/daily_summary", summary, dates
    )


def top_congested_locations(
    spark: SparkSession, data_dir: str, places: int = 10, min_readings: int = 10
) -> DataFrame:
    """Rank each week's most congested locations by their share of heavily congested readings."""
    star = Star.read(spark, data_dir)
    ranked = rank_weekly_congestion(build_slim_report_rows(star), places, min_readings)
    metric_cols = ("readings", "high_readings", "high_share")
    return ranked.join(star.members(LOCATION), LOCATION.id).select(
        "week_start", "rank_no", LOCATION.id, *LOCATION.values, *metric_cols
    )


def emission_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by estimated emissions, with the cumulative share of the network total."""
    star = Star.read(spark, data_dir)
    return rank_by_emissions(build_slim_report_rows(star), star.members(LOCATION))


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 95th percentile travel times for each location and peak category.

    ``planning_ratio`` is p95 / p50: how much longer than usual a traveller should allow.
    """
    percentiles = travel_time_percentiles(read_slim_report_rows(spark, data_dir))
    return percentiles.withColumn(
        "planning_ratio", expr("p95_travel_time / p50_travel_time")
    )
