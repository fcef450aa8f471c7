"""Decomposition of volume into a level per location and a seasonal factor per hour of the week."""

from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from lanewise.functions.times import utc_hour, utc_weekday
from lanewise.storage.editions import write_table
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.warehouse.star import read_timed_facts

HOURS_PER_WEEK = 7 * 24


def _weekly_profiles(facts: DataFrame) -> DataFrame:
    """Return one row per location, with reading count and volume for up to 168 hourly periods."""
    period = utc_weekday("reading_ts") * 24 + utc_hour("reading_ts")
    return (
        facts.groupBy("location_id", period.alias("period"))
        .agg(count("*").alias("readings"), F.sum("traffic_volume").alias("volume"))
        .repartition("location_id")
        .groupBy("location_id")
        .agg(
            collect_list(struct("period", "readings", "volume")).alias("periods"),
            F.sum("readings").alias("readings"),
            F.sum("volume").alias("volume"),
        )
    )


def _with_level(profiles: DataFrame, factors: dict[int, float]) -> DataFrame:
    factors_sql = ", ".join(
        f"{factors.get(period, 1.0)!r}D" for period in range(HOURS_PER_WEEK)
    )
    exposure = f"aggregate(periods, 0D, (sum, p) -> sum + p.readings * array({factors_sql})[p.period])"
    return profiles.withColumn("level", expr(f"volume / {exposure}"))


def _update_factors(profiles_with_level: DataFrame) -> dict[int, float]:
    raw_factors = dict(
        profiles_with_level.selectExpr("level", "inline(periods)")
        .groupBy("period")
        .agg(expr("sum(volume) / sum(readings * level)"))
        .collect()
    )
    mean_factor = fmean(raw_factors.values()) if raw_factors else 1.0
    return {period: factor / mean_factor for period, factor in raw_factors.items()}


def _factor_table(spark: SparkSession, factors: dict[int, float]) -> DataFrame:
    columns = {
        "day_of_week": pa.array([period // 24 for period in factors], pa.int32()),
        "hour_of_day": pa.array([period % 24 for period in factors], pa.int32()),
        "factor": pa.array(factors.values(), pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def fit_levels_and_factors(
    readings: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit an ``adjusted_volume`` per location and a seasonal ``factor`` per weekday and hour.

    Levels and factors are updated alternately. The readings are scanned once; each iteration
    scans the location profiles and shuffles only the sums for the 168 periods.
    """
    valid_df = readings.filter("location_id IS NOT NULL AND traffic_volume > 0")
    profiles = materialize(_weekly_profiles(valid_df))
    factors: dict[int, float] = {}
    for _ in range(iterations):
        factors = _update_factors(_with_level(profiles, factors))
    levels = _with_level(profiles, factors).selectExpr(
        "location_id",
        "readings",
        "volume / readings AS mean_volume",
        "level AS adjusted_volume",
    )
    return levels, _factor_table(readings.sparkSession, factors)


def seasonally_adjusted_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each location's typical volume, adjusted for the hours in which it reported.

    The factor for each weekday and hour is written to the ``seasonal_factors`` table.
    """
    levels, factors = fit_levels_and_factors(
        read_timed_facts(spark, data_dir), iterations
    )
    write_table(resolve_output_folder(spark, output_dir), "seasonal_factors", factors)
    return levels
