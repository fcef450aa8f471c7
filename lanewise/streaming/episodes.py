"""Sessionization of each location's low-speed alerts into congestion episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lanewise.functions.times import QUARTER_HOUR, floor_time, utc_date
from lanewise.operators.spans import merge_intervals
from lanewise.sources.sensor_format import detect_low_speed_alerts
from lanewise.storage.editions import write_table
from lanewise.storage.scratch import resolve_output_folder
from lanewise.storage.sliced_table import PartitionedTable, read_partitioned_table
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches

EPISODE_GAP = QUARTER_HOUR
_FRAGMENTS_TABLE = "episodes_by_day"


def build_episode_fragments(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts into one interval per location and time bucket.

    Buckets are ``EPISODE_GAP`` wide, so all alerts in a bucket belong to the same episode.
    """
    bucket = floor_time("reading_ts", EPISODE_GAP).alias("slot")
    return (
        alerts.groupBy("location_id", utc_date("reading_ts").alias("day"), bucket)
        .agg(
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            count("*").alias("alerts"),
            F.min("traffic_speed").alias("min_speed"),
            F.sum("traffic_speed").alias("speed_sum"),
        )
        .drop("slot")
    )


def daily_episodes(fragments: DataFrame) -> DataFrame:
    """Merge fragments into episodes, split at midnight."""
    return _merge_episodes(fragments, ["location_id", "day"])


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the episodes written by :func:`stream_congestion_episodes`, even while it is running."""
    episodes = _merge_episodes(
        daily_episodes(read_partitioned_table(spark, f"{folder}/{_FRAGMENTS_TABLE}")),
        ["location_id"],
    )
    return episodes.withColumn("mean_speed", expr("speed_sum / alerts")).drop(
        "speed_sum"
    )


def _merge_episodes(intervals: DataFrame, keys: list[str]) -> DataFrame:
    return merge_intervals(
        intervals,
        keys,
        EPISODE_GAP,
        F.sum("alerts").alias("alerts"),
        F.min("min_speed").alias("min_speed"),
        F.sum("speed_sum").alias("speed_sum"),
    )


def stream_congestion_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Group each location's alerts into episodes separated by gaps of more than 15 minutes.

    Each batch appends its own fragments, which :func:`read_episodes` merges on read. Once the
    stream has caught up, the merged episodes are also written to the ``episodes`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    alerts = detect_low_speed_alerts(options.messages(spark, data_dir)).filter(
        "location_id IS NOT NULL"
    )
    alerts = alerts.select("location_id", "reading_ts", "traffic_speed")
    schema = build_episode_fragments(alerts).schema
    fragments_table = PartitionedTable(
        spark, f"{folder}/{_FRAGMENTS_TABLE}", schema, col("day")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fragments_table.append(
            build_episode_fragments(batch), batch_id, fold=daily_episodes
        )

    run_batches(alerts, folder, options, process_batch)
    return write_table(folder, "episodes", read_episodes(spark, folder))
