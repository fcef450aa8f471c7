"""Effects of weather, incidents, lane count and time of week on traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    max_by,
    posexplode,
    when,
)

from lanewise.functions.measures import is_heavily_congested
from lanewise.functions.times import QUARTER_HOUR, shift_time
from lanewise.operators.joins import lookup_join
from lanewise.operators.rows import all_non_negative
from lanewise.reports.rows import (
    build_slim_report_rows,
    read_slim_report_rows,
    read_report_rows,
)
from lanewise.schemas import FLOW_METRICS
from lanewise.warehouse.star import CONGESTION, WEATHER, Star


def aggregate_weekly_profile(report_df: DataFrame) -> DataFrame:
    """Compute mean volume, mean speed and heavy congestion share by lanes, weekday and hour."""
    return report_df.groupBy("number_of_lanes", "day_of_week", "hour_of_day").agg(
        count("*").alias("readings"),
        avg("traffic_volume").alias("mean_volume"),
        avg("traffic_speed").alias("mean_speed"),
        (count_if(is_heavily_congested()) / count("*")).alias("high_share"),
    )


def aggregate_by_density_band(report_df: DataFrame, band_width: float) -> DataFrame:
    """Compute mean speed and volume per lane of valid report rows, by weather and density band."""
    density = col("traffic_density")
    return (
        report_df.filter("weather_condition IS NOT NULL AND number_of_lanes > 0")
        .filter(all_non_negative(FLOW_METRICS))
        .groupBy(
            "weather_condition", (density - density % band_width).alias("density_from")
        )
        .agg(
            count("*").alias("readings"),
            avg("traffic_speed").alias("mean_speed"),
            expr("avg(traffic_volume / number_of_lanes) AS mean_volume_per_lane"),
        )
    )


def compare_to_baselines(report_df: DataFrame) -> DataFrame:
    """Compute mean speed and travel time by weather and incident type, with their baseline means.

    A row's baseline is clear weather with no incident at the same location and peak category.
    Rows without a baseline are excluded.
    """
    condition_cols = ("weather_condition", "incident_type")
    group_means = (
        report_df.filter(all_non_negative(["traffic_speed", "travel_time"]))
        .dropna(subset=condition_cols)
        .groupBy("location_id", "peak_category", *condition_cols)
        .agg(
            count("*").alias("weight"),
            avg("traffic_speed").alias("mean_speed"),
            avg("travel_time").alias("mean_travel_time"),
        )
    )
    is_baseline = expr("weather_condition = 'Clear' AND incident_type = 'No Incident'")
    location_peak_window = Window.partitionBy("location_id", "peak_category")

    def get_baseline(column: str) -> Column:
        return F.max(when(is_baseline, col(column))).over(location_peak_window)

    mean_cols = (
        "mean_speed",
        "baseline_speed",
        "mean_travel_time",
        "baseline_travel_time",
    )
    return (
        group_means.withColumn("baseline_speed", get_baseline("mean_speed"))
        .withColumn("baseline_travel_time", get_baseline("mean_travel_time"))
        .filter("baseline_speed IS NOT NULL")
        .groupBy(*condition_cols)
        .agg(
            F.sum("weight").alias("readings"),
            *(
                expr(f"sum({name} * weight) / sum(weight) AS {name}")
                for name in mean_cols
            ),
        )
    )


def find_congestion_transitions(star: Star) -> DataFrame:
    """Return one row per pair of readings at the same location exactly 15 minutes apart.

    The weather and ``from_level`` come from the earlier reading, and ``to_level`` from the later
    one. If readings share a location and timestamp, the most recently loaded one is used.
    """
    # Each reading starts one transition and ends the previous one, so one groupBy pairs them up.
    step_starts = array("reading_ts", shift_time("reading_ts", -QUARTER_HOUR))

    def get_last_loaded(column: str, side: int) -> Column:
        return max_by(column, when(col("side") == side, col("traffic_id")))

    transitions = (
        build_slim_report_rows(star)
        .filter("congestion_level IS NOT NULL")
        .select("*", posexplode(step_starts).alias("side", "step_start"))
        .groupBy("location_id", "step_start")
        .agg(
            get_last_loaded(WEATHER.id, 0).alias(WEATHER.id),
            get_last_loaded(CONGESTION.id, 0).alias("from_id"),
            get_last_loaded(CONGESTION.id, 1).alias("to_id"),
        )
    )
    transitions = lookup_join(transitions, star.members(WEATHER), [WEATHER.id])
    for prefix in ("from", "to"):
        congestion_dim = star.members(CONGESTION).toDF(
            f"{prefix}_id", f"{prefix}_level"
        )
        transitions = lookup_join(transitions, congestion_dim, [f"{prefix}_id"])
    return transitions.select(
        "location_id", "step_start", "weather_condition", "from_level", "to_level"
    )


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, speed and congestion by lane count, weekday and hour."""
    return aggregate_weekly_profile(read_report_rows(spark, data_dir))


def speed_density_curve(
    spark: SparkSession, data_dir: str, band_width: float = 10.0
) -> DataFrame:
    """Show how speed and volume per lane vary with traffic density for each weather condition."""
    return aggregate_by_density_band(read_report_rows(spark, data_dir), band_width)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how weather and incidents affect speed and travel time relative to the baseline."""
    return compare_to_baselines(read_slim_report_rows(spark, data_dir))


def congestion_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute transition probabilities between congestion levels, by weather."""
    from_state_window = Window.partitionBy("weather_condition", "from_level")
    return (
        find_congestion_transitions(Star.read(spark, data_dir))
        .groupBy("weather_condition", "from_level", "to_level")
        .agg(count("*").alias("transitions"))
        .withColumn(
            "probability",
            col("transitions") / F.sum("transitions").over(from_state_window),
        )
    )
