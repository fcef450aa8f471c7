"""Traffic volume aggregations by weather, peak category, congestion level and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from lanewise.functions.measures import CONGESTION_LEVELS, PEAK_HOURS, sum_or_zero
from lanewise.reports.rows import read_slim_report_rows


def _sum_volume_by(rows: DataFrame, group_col: str) -> DataFrame:
    non_null_df = rows.filter(isnotnull(group_col))
    return non_null_df.groupBy(group_col).agg(
        sum_or_zero("traffic_volume").alias("total_volume")
    )


def _add_sort_number(totals_df: DataFrame, *order_by: Column | str) -> DataFrame:
    return totals_df.withColumn("sort_no", row_number().over(Window.orderBy(*order_by)))


def preaggregate_volumes(rows: DataFrame) -> DataFrame:
    """Sum ``traffic_volume`` for each combination of weather, peak category and congestion level.

    Null labels are kept, so the three summaries below give the same results on this output as on
    the original report rows.
    """
    grouped = rows.groupBy("weather_condition", "peak_category", "congestion_level")
    return grouped.agg(F.sum("traffic_volume").alias("traffic_volume"))


def weather_volumes(rows: DataFrame) -> DataFrame:
    """Sum report row volume by non-null weather condition, largest first."""
    totals_df = _sum_volume_by(rows, "weather_condition")
    return _add_sort_number(totals_df, desc("total_volume"), "weather_condition")


def peak_volumes(rows: DataFrame) -> DataFrame:
    """Sum report row volume by peak period, in chronological order."""
    peak_categories = list(PEAK_HOURS)
    totals_df = _sum_volume_by(
        rows.filter(col("peak_category").isin(peak_categories)), "peak_category"
    )
    sort_no = array_position(lit(peak_categories), col("peak_category")).cast("int")
    return totals_df.withColumn("sort_no", sort_no).orderBy("sort_no")


def congestion_volumes(rows: DataFrame) -> DataFrame:
    """Sum report row volume by non-null congestion level, sorted by label."""
    return _add_sort_number(
        _sum_volume_by(rows, "congestion_level"), "congestion_level"
    )


def volume_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total traffic volume for each weather condition, largest first."""
    return weather_volumes(read_slim_report_rows(spark, data_dir))


def volume_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total traffic volume for the morning and evening peaks."""
    return peak_volumes(read_slim_report_rows(spark, data_dir))


def volume_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total traffic volume for each congestion level, sorted by label."""
    return congestion_volumes(read_slim_report_rows(spark, data_dir))


def mean_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean traffic volume for each hour of the day."""
    report_df = read_slim_report_rows(spark, data_dir).filter("hour_of_day IS NOT NULL")
    return report_df.groupBy("hour_of_day").agg(
        avg("traffic_volume").alias("mean_volume")
    )


def weather_congestion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per weather condition, pivoted into one column per congestion level."""
    level = col("congestion_level")
    predicates = {name.lower(): level == name for name in sorted(CONGESTION_LEVELS)}
    predicates["other"] = ~level.isin(*CONGESTION_LEVELS)
    return (
        read_slim_report_rows(spark, data_dir)
        .filter("weather_condition IS NOT NULL AND congestion_level IS NOT NULL")
        .groupBy("weather_condition")
        .agg(
            *(
                count_if(predicate).alias(f"{name}_count")
                for name, predicate in predicates.items()
            )
        )
    )


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube total volume and mean delay and queue reductions by weather, peak and congestion.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up columns (weather = 4, peak
    category = 2, congestion = 1) that distinguishes subtotals from null labels.
    """
    group_cols = ("weather_condition", "peak_category", "congestion_level")
    # Pre-aggregate so that the cube's eightfold expansion applies to a few groups, not every reading.
    preaggregated_df = (
        read_slim_report_rows(spark, data_dir)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("readings"),
            F.sum("traffic_volume").alias("volume"),
            F.sum("delay_reduction").alias("delay_sum"),
            count("delay_reduction").alias("delay_count"),
            F.sum("queue_length_reduction").alias("queue_sum"),
            count("queue_length_reduction").alias("queue_count"),
        )
    )
    cube_df = preaggregated_df.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("readings").alias("readings"),
        sum_or_zero("volume").alias("total_volume"),
        try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias(
            "mean_delay_reduction"
        ),
        try_divide(F.sum("queue_sum"), F.sum("queue_count")).alias(
            "mean_queue_reduction"
        ),
    )
    return cube_df.select("rolled_up", *cube_df.drop("rolled_up").columns)
