"""Ingestion of the sensor topics into readings, alerts and quarantine outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from lanewise.functions.measures import LOW_SPEED_LIMIT, low_speed_alert
from lanewise.operators.rows import union_all
from lanewise.sources.database import Database, resolve_database
from lanewise.sources.legacy_format import LEGACY_COLUMNS, normalize_messages
from lanewise.sources.sensor_format import (
    ENVELOPE_COLUMNS,
    QUARANTINE_COLUMNS,
    READING_COLUMNS,
    validate_messages,
    get_quarantined_messages,
)
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.outputs import Output, StreamOutputs
from lanewise.streaming.sinks import append_stream
from lanewise.streaming.store import DATABASE_TABLE, database_sink


def build_sensor_outputs(
    messages: DataFrame, folder: str, alert_below: float = LOW_SPEED_LIMIT
) -> StreamOutputs:
    """Build the 'readings', 'alerts' and 'quarantine' outputs for a stream of sensor messages."""
    is_valid = col("route") == "valid"
    validated = validate_messages(messages).withColumns(
        {
            "alert_type": when(is_valid, low_speed_alert("traffic_speed", alert_below)),
            "payload": when(~is_valid, col("payload")),
        }
    )
    output_columns = (*ENVELOPE_COLUMNS, "route", *READING_COLUMNS, "alert_type")
    outputs = {
        "readings": Output(is_valid, output_columns),
        "alerts": Output(isnotnull("alert_type"), output_columns),
        "quarantine": Output(~is_valid, (*QUARANTINE_COLUMNS, *READING_COLUMNS)),
    }
    return StreamOutputs(validated, folder, outputs)


def build_legacy_outputs(messages: DataFrame, folder: str) -> StreamOutputs:
    """Build the 'readings', 'alerts' and 'quarantine' outputs for a stream of legacy messages."""
    is_well_formed = col("is_well_formed")
    normalized = normalize_messages(messages).withColumn(
        "payload", when(~is_well_formed, col("payload"))
    )
    output_columns = (*ENVELOPE_COLUMNS, *LEGACY_COLUMNS)
    outputs = {
        "readings": Output(is_well_formed, output_columns),
        "alerts": Output(is_well_formed & isnotnull("alert_type"), output_columns),
        "quarantine": Output(~is_well_formed, (*ENVELOPE_COLUMNS, "payload")),
    }
    return StreamOutputs(normalized, folder, outputs)


def stream_sensor_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    alert_below: float = LOW_SPEED_LIMIT,
    database: Database | None = None,
    database_table: str | None = None,
) -> DataFrame:
    """Ingest the sensor topic: store valid readings, emit low-speed alerts and quarantine the rest.

    If ``database`` or ``database_table`` is set, valid readings are also appended there exactly
    once, without re-reading the topic. Returns one row per message, read from the three outputs.
    """
    folder = resolve_output_folder(spark, output_dir)
    outputs = build_sensor_outputs(
        options.messages(spark, data_dir), folder, alert_below
    )
    extra_sinks = {}
    if database or database_table:
        database = resolve_database(spark, database, folder)
        table = database_table or DATABASE_TABLE
        extra_sinks["readings"] = database_sink(
            database, table, outputs.table("readings").schema
        )
    outputs.run(options, **extra_sinks)
    non_alert_readings = outputs.read("readings").filter("alert_type IS NULL")
    all_messages = union_all(
        [non_alert_readings, outputs.read("alerts"), outputs.read("quarantine")]
    )
    raw_payload = when(col("route") == "malformed", col("payload")).alias("raw_payload")
    return all_messages.select(
        "message_id", "route", *READING_COLUMNS, "alert_type", raw_payload
    )


def legacy_stream_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest the legacy topic: fill missing values, convert to km/h, alert and quarantine.

    Returns the normalized readings, read back from the output.
    """
    messages = options.legacy_messages(spark, data_dir)
    outputs = build_legacy_outputs(
        messages, resolve_output_folder(spark, output_dir)
    ).run(options)
    return outputs.read("readings").select("message_id", *LEGACY_COLUMNS)


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Quarantine every invalid message, along with its payload and rejection reason."""
    invalid_messages = get_quarantined_messages(options.messages(spark, data_dir))
    return append_stream(
        invalid_messages,
        resolve_output_folder(spark, output_dir),
        "quarantine",
        options,
    )
