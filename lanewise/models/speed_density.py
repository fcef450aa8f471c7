"""Greenshields' model: speed decreases linearly with density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, regr_slope, when

from lanewise.sources.tables import read_table
from lanewise.warehouse.star import FACT_TABLE

# A slope at or above this threshold is treated as never reaching zero speed (no jam density).
_FLAT_SLOPE_THRESHOLD = -1e-6


def fit_speed_density_lines(readings_df: DataFrame) -> DataFrame:
    """Regress speed on density per location and derive the jam density, where speed reaches 0.

    The least-squares coefficients are null for a location with fewer than two distinct densities.
    """
    speed = col("traffic_speed")
    density = col("traffic_density")
    slope = when(
        F.min(density) < F.max(density),
        when(F.min(speed) == F.max(speed), 0.0).otherwise(regr_slope(speed, density)),
    )
    fits_df = (
        readings_df.filter(isnotnull("location_id") & (speed >= 0) & (density >= 0))
        .groupBy("location_id")
        .agg(
            count("*").alias("readings"),
            (avg(speed) - slope * avg(density)).alias("free_flow_speed"),
            slope.alias("slope"),
        )
    )
    is_decreasing = col("slope") < _FLAT_SLOPE_THRESHOLD
    return fits_df.withColumn(
        "jam_density", when(is_decreasing, expr("-free_flow_speed / slope"))
    )


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's free-flow speed and jam density from a speed-density regression."""
    return fit_speed_density_lines(read_table(spark, data_dir, FACT_TABLE))
