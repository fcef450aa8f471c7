"""Health monitoring for the sensor feed."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    try_parse_json,
    when,
    zeroifnull,
)

from lanewise.functions.json_values import json_type, object_members, decode_utf8
from lanewise.functions.times import HOUR, floor_time, seconds_between, utc_date
from lanewise.operators.ordering import running_sums
from lanewise.operators.rows import with_columns_no_pushdown
from lanewise.schemas import METRIC_FIELDS, TIME_FIELD
from lanewise.sources.sensor_format import validate_messages
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.store import STORE, store_output
from lanewise.streaming.totals import maintain_aggregates, read_aggregates

LATE_THRESHOLD = timedelta(minutes=10)
OUTAGE_THRESHOLD = timedelta(minutes=30)
LOGGED_FILES_PER_BATCH = 8

_QUALITY_COUNTS = (
    "messages",
    "valid_count",
    "rejected_count",
    "malformed_count",
    "late_count",
)
_QUALITY_AGGREGATES = {
    **dict.fromkeys(_QUALITY_COUNTS, F.sum),
    "max_delay_seconds": F.max,
}
_CENSUS_AGGREGATES = {"messages": F.sum, "first_arrived_ts": F.min}
_HEARTBEAT_AGGREGATES = {"first_ts": F.min, "last_ts": F.max}


def with_backlog(batch_log: DataFrame, topic_size: int) -> DataFrame:
    """Add a ``backlog`` column with the number of messages still unread after each batch."""
    cumulative = running_sums(
        batch_log, ["batch_id"], {"read_so_far": col("rows_read")}
    )
    return cumulative.select(
        *batch_log.columns, (topic_size - col("read_so_far")).alias("backlog")
    )


def compute_quality_metrics(messages: DataFrame) -> DataFrame:
    """Compute per-message counters and delay, to be aggregated by topic partition and hour."""
    route = col("route")
    delay = when(route == "valid", seconds_between("reading_ts", "arrived_ts"))
    count_conditions = {
        "messages": lit(True),
        "valid_count": route == "valid",
        "rejected_count": route == "rejected",
        "malformed_count": route == "malformed",
        "late_count": zeroifnull(delay) > LATE_THRESHOLD.total_seconds(),
    }
    return validate_messages(messages).select(
        "topic_partition",
        floor_time("arrived_ts", HOUR).alias("hour_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        delay.alias("max_delay_seconds"),
    )


def explode_payload_fields(messages: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field, with its JSON type."""
    parsed = with_columns_no_pushdown(
        messages, members=object_members(try_parse_json(decode_utf8("payload")))
    )
    fields = parsed.select(
        utc_date("arrived_ts").alias("arrival_date"),
        "arrived_ts",
        explode("members").alias("field_name", "value"),
    )
    return fields.withColumn("json_type", json_type("value")).drop("value")


def detect_outages(heartbeats: DataFrame) -> DataFrame:
    """Find each location's gaps above ``OUTAGE_THRESHOLD`` from per-bucket first and last arrivals.

    Window partitions are bounded by the number of time buckets, regardless of message volume.
    """
    latest_ts = heartbeats.agg(F.max("last_ts")).scalar()
    location_window = Window.partitionBy("location_id").orderBy("slot_start")
    gaps = heartbeats.filter("location_id IS NOT NULL").select(
        "location_id",
        col("last_ts").alias("silent_from"),
        lead("first_ts").over(location_window).alias("resumed_at"),
    )
    gap_seconds = seconds_between("silent_from", coalesce("resumed_at", latest_ts))
    return gaps.withColumn("silent_seconds", gap_seconds).filter(
        col("silent_seconds") > OUTAGE_THRESHOLD.total_seconds()
    )


def read_quality_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics written by :func:`stream_quality_by_hour`, even while it is running."""
    return read_aggregates(spark, folder, _QUALITY_AGGREGATES)


def read_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Read the field counts written by :func:`stream_field_census`, even while it is running."""
    is_declared = (
        col("field_name").isin(TIME_FIELD, *METRIC_FIELDS.values()).alias("is_declared")
    )
    return read_aggregates(spark, folder, _CENSUS_AGGREGATES).select(
        "arrival_date",
        "field_name",
        "json_type",
        is_declared,
        "messages",
        "first_arrived_ts",
    )


def read_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outages tracked by :func:`stream_silent_locations`, even while it is running."""
    return detect_outages(read_aggregates(spark, folder, _HEARTBEAT_AGGREGATES))


def stream_batch_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Store valid readings with a rate limit and return each batch with its remaining backlog.

    The default batch limit is 100 messages from a broker, or eight files from a folder.
    The backlog is measured against the size of the topic when the job ends.
    """
    folder = resolve_output_folder(spark, output_dir)
    topic = options.topic(spark, data_dir)
    if not (options.brokers or options.batch_limit):
        options = replace(options, batch_limit=LOGGED_FILES_PER_BATCH)
    batch_log = store_output(options.stream(topic), folder).run(options).batch_log()
    batch_log = batch_log.withColumn("rows_written", col("rows_written")[STORE])
    return with_backlog(batch_log, topic.read().count())


def stream_quality_by_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count valid, rejected, malformed and late messages by topic partition and hour of arrival.

    A valid reading is late if it arrives more than ten minutes after its event time.
    """
    folder = resolve_output_folder(spark, output_dir)
    metrics = compute_quality_metrics(options.messages(spark, data_dir))
    maintain_aggregates(
        metrics,
        folder,
        options,
        slice_by=utc_date("hour_start"),
        totals=_QUALITY_AGGREGATES,
    )
    return read_quality_by_hour(spark, folder)


def stream_field_census(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Detect schema drift by counting the payload field names and JSON types received each day."""
    field_occurrences = explode_payload_fields(
        options.messages(spark, data_dir)
    ).selectExpr(
        "arrival_date",
        "field_name",
        "json_type",
        "1L AS messages",
        "arrived_ts AS first_arrived_ts",
    )
    folder = resolve_output_folder(spark, output_dir)
    maintain_aggregates(
        field_occurrences,
        folder,
        options,
        slice_by=col("arrival_date"),
        totals=_CENSUS_AGGREGATES,
    )
    return read_field_census(spark, folder)


def stream_silent_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Detect sensor outages: gaps of more than 30 minutes with no messages from a location.

    Such a gap cannot fit inside a 30-minute bucket, so only the first and last arrival per location
    and bucket are stored. ``resumed_at`` is null for an outage still open at the latest message.
    """
    arrivals = options.messages(spark, data_dir).select(
        "location_id",
        floor_time("arrived_ts", OUTAGE_THRESHOLD).alias("slot_start"),
        col("arrived_ts").alias("first_ts"),
        col("arrived_ts").alias("last_ts"),
    )
    folder = resolve_output_folder(spark, output_dir)
    maintain_aggregates(
        arrivals,
        folder,
        options,
        slice_by=utc_date("slot_start"),
        totals=_HEARTBEAT_AGGREGATES,
    )
    return read_outages(spark, folder)
