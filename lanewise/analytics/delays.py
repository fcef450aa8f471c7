"""Congestion delay, measured in vehicle-hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, try_divide

from lanewise.functions.times import utc_date
from lanewise.operators.joins import lookup_join
from lanewise.operators.quantiles import OrderStatistic, compute_order_statistics
from lanewise.reports.rows import read_slim_report_rows
from lanewise.storage.scratch import materialize

FREE_FLOW_PERCENTILE = 15


def compute_daily_delays(report_df: DataFrame) -> DataFrame:
    """Compute total vehicle-hours and delay relative to free flow, by location and date."""
    valid_df = materialize(
        report_df.filter("travel_time > 0 AND traffic_volume >= 0").select(
            "location_id",
            utc_date("reading_ts").alias("reading_date"),
            "traffic_volume",
            "travel_time",
        )
    )
    free_flow_stat = OrderStatistic(
        "travel_time", lambda count: ceil(count * FREE_FLOW_PERCENTILE / 100)
    )
    free_flow_times = materialize(
        compute_order_statistics(valid_df, ["location_id"], {"free": free_flow_stat})
    )
    return (
        lookup_join(valid_df, free_flow_times, ["location_id"])
        .groupBy("location_id", "reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.min("free").alias("free_flow_time"),
            expr("sum(traffic_volume * travel_time / 60) AS vehicle_hours"),
            expr(
                "sum(traffic_volume * greatest(travel_time - free, 0) / 60) AS delay_hours"
            ),
        )
        .withColumn("delay_share", try_divide("delay_hours", "vehicle_hours"))
    )


def vehicle_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vehicle-hours of delay relative to free-flow traffic, per location and day.

    A location's free-flow time is the 15th percentile of its travel times over all dates.
    """
    return compute_daily_delays(read_slim_report_rows(spark, data_dir))
