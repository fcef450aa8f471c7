"""Forecast hourly traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expm1, greatest, lit, log1p

from lanewise.functions.times import HOUR, floor_time, utc_hour, utc_weekday
from lanewise.models.additive import AdditiveModel, Grouping
from lanewise.models.holdout import split_by_time
from lanewise.operators.joins import lookup_join
from lanewise.reports.rows import read_slim_report_rows

_LOCATION = Grouping(("location_id",))
_GROUPINGS = (
    Grouping(("is_weekend", "hour")),
    _LOCATION,
    Grouping(("location_id", "is_weekend", "hour"), prior_rows=3),
)


def hourly_volumes(rows: DataFrame) -> DataFrame:
    """Return the mean volume per location and hour, with hour-of-day and weekend features."""
    return (
        rows.filter("traffic_volume >= 0")
        .groupBy("location_id", floor_time("reading_ts", HOUR).alias("hour_start"))
        .agg(avg("traffic_volume").alias("actual_volume"))
        .withColumns(
            {
                "hour": utc_hour("hour_start"),
                "is_weekend": utc_weekday("hour_start") >= 5,
            }
        )
    )


def forecast(history_df: DataFrame, horizon_df: DataFrame) -> DataFrame:
    """Add ``forecast_volume`` to ``horizon_df``, dropping locations that have no history.

    Volume is modelled as the product of network-wide daily seasonality, a location baseline and a
    location-specific seasonal adjustment. The factors are averaged on a log scale to limit the
    influence of outliers.
    """
    model = AdditiveModel.fit(history_df, log1p("actual_volume"), _GROUPINGS)
    known_locations_df = dict(model.effects)[_LOCATION.keys]
    matched_df = lookup_join(
        horizon_df, known_locations_df, _LOCATION.keys, "left_semi", skewed=False
    )
    scored_df = model.estimate(matched_df)
    volume = greatest(expm1("estimate"), lit(0.0))
    return scored_df.withColumn("forecast_volume", volume).drop("estimate")


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's hourly mean volume for the last two weeks from earlier data."""
    history_df, test_df = map(
        hourly_volumes, split_by_time(read_slim_report_rows(spark, data_dir))
    )
    forecast_df = forecast(history_df, test_df)
    return forecast_df.select(
        "location_id", "hour_start", "actual_volume", "forecast_volume"
    )
