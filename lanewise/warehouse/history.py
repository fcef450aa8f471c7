"""Build a unified history of readings from all sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise.functions.times import utc_date
from lanewise.operators.rows import union_all
from lanewise.sources.legacy_format import parse_valid_legacy_readings
from lanewise.sources.sensor_format import valid_readings
from lanewise.sources.tables import read_messages, read_table
from lanewise.storage.scratch import resolve_output_folder
from lanewise.storage.sliced_table import overwrite_date_partitions
from lanewise.warehouse.star import read_timed_facts


def combine_readings(
    facts_df: DataFrame,
    store_df: DataFrame,
    sensor_messages_df: DataFrame,
    legacy_messages_df: DataFrame,
) -> DataFrame:
    """Union the four sources with a common schema and units, tagging rows with their ``origin``."""
    sources = {
        "warehouse": (facts_df, "traffic_speed"),
        "store": (
            store_df.selectExpr("*", "bigint(NULL) AS location_id"),
            "traffic_speed",
        ),
        "sensor": (valid_readings(sensor_messages_df), "traffic_speed"),
        "legacy": (parse_valid_legacy_readings(legacy_messages_df), "speed_kmh"),
    }
    return union_all(
        readings_df.select(
            lit(origin).alias("origin"),
            utc_date("reading_ts").alias("reading_date"),
            "reading_ts",
            "location_id",
            "traffic_volume",
            col(speed_column).alias("speed_kmh"),
            "traffic_density",
        )
        for origin, (readings_df, speed_column) in sources.items()
    )


def unified_reading_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: list[str] | None = None,
) -> DataFrame:
    """Combine the warehouse, the stream store and both topics into one date-partitioned table.

    If ``dates`` is given, only those partitions are overwritten. Returns the full history table.
    """
    history_df = combine_readings(
        read_timed_facts(spark, data_dir, dates),
        read_table(spark, data_dir, "stream_store"),
        read_messages(spark, data_dir, "sensor_messages"),
        read_messages(spark, data_dir, "legacy_messages"),
    )
    return overwrite_date_partitions(
        f"{resolve_output_folder(spark, output_dir)}/reading_history", history_df, dates
    )
