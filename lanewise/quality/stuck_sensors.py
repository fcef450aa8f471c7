"""Stuck sensor detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lanewise.functions.times import QUARTER_HOUR, utc_date
from lanewise.operators.joins import lookup_join
from lanewise.operators.spans import merge_intervals
from lanewise.schemas import FLOW_METRICS
from lanewise.storage.scratch import materialize
from lanewise.warehouse.star import read_timed_facts

DEFAULT_MIN_RUN_LENGTH = 4


def find_stuck_runs(
    readings_df: DataFrame, min_times: int = DEFAULT_MIN_RUN_LENGTH
) -> DataFrame:
    """Find runs of readings in which a location reports the same volume, speed and density.

    A run has at least ``min_times`` distinct timestamps, with gaps of at most 15 minutes.
    """
    keys = ["location_id", *FLOW_METRICS]
    hashed_df = readings_df.dropna(subset=keys).withColumn("signature", xxhash64(*keys))
    # Most values are too rare to form a run. Counting hashes rules them out with a small shuffle.
    frequent_df = materialize(
        hashed_df.groupBy("signature").count().filter(col("count") >= min_times)
    )
    intervals_df = (
        lookup_join(hashed_df, frequent_df, ["signature"], "left_semi")
        .select(*keys, "reading_ts")
        .distinct()
        .selectExpr(
            *keys, "reading_ts AS start_ts", "reading_ts AS end_ts", "1L AS time_count"
        )
        .withColumn("day", utc_date("start_ts"))
    )
    time_count = F.sum("time_count").alias("time_count")
    daily_runs_df = merge_intervals(
        intervals_df, [*keys, "day"], QUARTER_HOUR, time_count
    )
    runs_df = merge_intervals(daily_runs_df, keys, QUARTER_HOUR, time_count)
    return runs_df.filter(col("time_count") >= min_times)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_times: int = DEFAULT_MIN_RUN_LENGTH
) -> DataFrame:
    """Find stuck sensors: locations that repeatedly report the same volume, speed and density."""
    return find_stuck_runs(read_timed_facts(spark, data_dir), min_times)
