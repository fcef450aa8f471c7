"""Reconciliation of the legacy and current sensor feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, isnotnull, struct, when

from lanewise.functions.times import floor_time, micros_between, shift_time, utc_date
from lanewise.operators.joins import lookup_join
from lanewise.operators.rows import union_all
from lanewise.operators.time_joins import nearest_join
from lanewise.sources.legacy_format import parse_valid_legacy_readings
from lanewise.sources.sensor_format import valid_readings
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.storage.sliced_table import PartitionedTable, read_partitioned_table
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches

MATCH_TOLERANCE = timedelta(seconds=60)

_LEGACY_RENAMES = {
    "message_id": "legacy_message_id",
    "reading_ts": "legacy_ts",
    "speed_kmh": "legacy_speed_kmh",
}
_SENSOR_RENAMES = {
    "message_id": "sensor_message_id",
    "reading_ts": "sensor_ts",
    "traffic_speed": "sensor_speed",
}
_JOIN_KEYS = ("location_id",)


def union_feeds(legacy_messages: DataFrame, sensor_messages: DataFrame) -> DataFrame:
    """Union both feeds' valid readings in separate columns, dropping those without a location."""
    legacy = parse_valid_legacy_readings(legacy_messages).select(
        "message_id", "location_id", "reading_ts", "speed_kmh"
    )
    sensor = valid_readings(sensor_messages).select("location_id", *_SENSOR_RENAMES)
    feeds = [
        legacy.withColumnsRenamed(_LEGACY_RENAMES),
        sensor.withColumnsRenamed(_SENSOR_RENAMES),
    ]
    return union_all(feeds).filter("location_id IS NOT NULL")


def match_feeds(readings: DataFrame) -> DataFrame:
    """Join each legacy reading from :func:`union_feeds` to the sensor reading nearest in time."""
    legacy = readings.filter("legacy_message_id IS NOT NULL").select(
        *_JOIN_KEYS, *_LEGACY_RENAMES.values()
    )
    sensor = readings.filter("sensor_message_id IS NOT NULL").select(
        *_JOIN_KEYS, *_SENSOR_RENAMES.values()
    )
    return nearest_join(
        legacy,
        sensor,
        _JOIN_KEYS,
        "legacy_ts",
        "sensor_ts",
        tolerance=MATCH_TOLERANCE,
        record_id="sensor_message_id",
    )


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the match nearest in time for each legacy reading."""
    distance = F.abs(micros_between("legacy_ts", "sensor_ts")).alias("distance")
    candidate = when(
        isnotnull("sensor_message_id"), struct(distance, *_SENSOR_RENAMES.values())
    )
    nearest = pairs.groupBy(*_JOIN_KEYS, *_LEGACY_RENAMES.values()).agg(
        F.min(candidate).alias("partner")
    )
    return nearest.select("*", "partner.*").select(*pairs.columns)


def read_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs written by :func:`stream_feed_matching`, even while it is running."""
    return nearest_pairs(read_partitioned_table(spark, f"{folder}/pairs"))


def _get_match_candidates(
    readings_table: PartitionedTable, batch: DataFrame
) -> DataFrame:
    """Return the other feed's stored readings in each batch row's own or adjacent time buckets."""
    is_legacy = isnotnull("legacy_message_id")
    bucket = floor_time(coalesce("legacy_ts", "sensor_ts"), MATCH_TOLERANCE)
    nearby_buckets = array(
        *(shift_time(bucket, offset * MATCH_TOLERANCE) for offset in (-1, 0, 1))
    )
    lookup_keys = batch.select(
        *_JOIN_KEYS,
        (~is_legacy).alias("is_legacy"),
        explode(nearby_buckets).alias("slot"),
    )
    days = [day for (day,) in lookup_keys.select(utc_date("slot")).distinct().collect()]
    bucketed = readings_table.read(days).withColumns(
        {"is_legacy": is_legacy, "slot": bucket}
    )
    candidates = lookup_join(
        bucketed, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
    )
    return materialize(candidates.select(*batch.columns))


def stream_feed_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Match each legacy reading to the nearest sensor reading at its location within one minute.

    A closer match can arrive at any time, so each batch is joined to the stored readings near it in
    time and appends its matches. :func:`read_feed_matches` keeps only the nearest one on read.
    """
    folder = resolve_output_folder(spark, output_dir)
    stream = union_feeds(
        options.legacy_messages(spark, data_dir), options.messages(spark, data_dir)
    )
    reading_date = utc_date(coalesce("legacy_ts", "sensor_ts"))
    readings_table = PartitionedTable(
        spark, f"{folder}/readings", stream.schema, reading_date
    )
    pairs_table = PartitionedTable(
        spark, f"{folder}/pairs", stream.schema, reading_date
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        matches = match_feeds(
            batch.unionByName(_get_match_candidates(readings_table, batch))
        )
        pairs_table.append(matches, batch_id, fold=nearest_pairs)
        readings_table.append(batch, batch_id)

    run_batches(stream, folder, options, process_batch)
    return read_feed_matches(spark, folder)
