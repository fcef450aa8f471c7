"""Estimate travel time from the other columns of a reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, log

from lanewise.models.additive import AdditiveModel, Grouping
from lanewise.models.features import log_bin
from lanewise.models.holdout import split_by_time
from lanewise.reports.rows import read_slim_report_rows

_GROUPINGS = (
    Grouping(("speed_step",), prior_rows=1),
    Grouping(("speed_step", "density_step"), prior_rows=10),
    Grouping(("weather_condition", "incident_type"), prior_rows=10),
)


def estimate_travel_times(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a model to ``train_df`` and add ``predicted_travel_time`` to ``df``.

    ``train_df`` must hold report rows with a positive travel time. The time is modelled as a
    product of factors for speed, density, and the weather-incident interaction. Fitting on a log
    scale keeps predictions positive and limits the influence of outliers.
    """
    bin_cols = {
        "speed_step": log_bin("traffic_speed", 8),
        "density_step": log_bin("traffic_density", 2),
    }
    model = AdditiveModel.fit(
        train_df.withColumns(bin_cols), log("travel_time"), _GROUPINGS
    )
    scored_df = model.estimate(df.withColumns(bin_cols))
    return scored_df.select(*df.columns, exp("estimate").alias("predicted_travel_time"))


def travel_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a travel time model on the other measurements and test it on the last two weeks."""
    splits = split_by_time(read_slim_report_rows(spark, data_dir))
    train_df, test_df = (df.filter("travel_time > 0") for df in splits)
    return estimate_travel_times(train_df, test_df).selectExpr(
        "traffic_id", "travel_time AS actual_travel_time", "predicted_travel_time"
    )
