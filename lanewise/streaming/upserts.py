"""Maintain tables with one row per reading or location through deduplication and upserts."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    lit,
    min_by,
    nvl,
    struct,
)

from lanewise.functions.measures import LOW_SPEED_LIMIT
from lanewise.functions.times import to_micros, micros_between, utc_date
from lanewise.operators.joins import lookup_join
from lanewise.operators.throttle import throttle_event_times
from lanewise.schemas import METRICS
from lanewise.sources.sensor_format import (
    ENVELOPE_COLUMNS,
    READING_COLUMNS,
    valid_readings,
)
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.storage.sliced_table import PartitionedTable, read_partitioned_table
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches
from lanewise.streaming.store import STORE
from lanewise.streaming.totals import maintain_aggregates, read_aggregates

# Messages with the same timestamp and volume are treated as the same reading.
READING_KEY = ("reading_ts", "traffic_volume")
_OTHER_METRICS = tuple(metric for metric in METRICS if metric not in READING_KEY)
_LATEST_STATE_AGGREGATES = {"newest": F.max, "readings": F.sum}


def deduplicate_readings(readings_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on timestamp, volume and ``extra_keys``, keeping the lowest ``message_id``."""
    keys = (*READING_KEY, *extra_keys)
    value_columns = (column for column in readings_df.columns if column not in keys)
    agg_exprs = (min_by(column, "message_id").alias(column) for column in value_columns)
    return readings_df.groupBy(*keys).agg(*agg_exprs)


def drop_resent_readings(
    batch_df: DataFrame, stored_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Drop readings that arrive less than ``horizon`` from a retained reading with the same key."""
    stored_arrivals_df = stored_df.groupBy(*READING_KEY).agg(
        collect_list("arrived_ts").alias("kept_at")
    )
    is_resend = exists(
        "kept_at",
        lambda stored_ts: F.abs(micros_between(stored_ts, "arrived_ts"))
        < to_micros(horizon),
    )
    joined_df = lookup_join(batch_df, stored_arrivals_df, READING_KEY, "left")
    new_df = materialize(joined_df.where(~nvl(is_resend, lit(False))).drop("kept_at"))
    throttled_df = throttle_event_times(new_df, READING_KEY, "arrived_ts", horizon)
    retained_df = lookup_join(new_df, throttled_df, throttled_df.columns, "left_semi")
    return deduplicate_readings(retained_df, "arrived_ts")


def upsert_readings(rows: DataFrame) -> DataFrame:
    """Replace all rows sharing a timestamp and volume with the latest message for that key.

    Messages are ordered by arrival time. Rows without a ``message_id`` predate the stream and are
    replaced by any matching message.
    """
    latest_df = _get_latest_per_reading(rows.where("message_id IS NOT NULL"))
    initial_df = rows.where("message_id IS NULL").select(*READING_COLUMNS)
    unmatched_df = lookup_join(
        initial_df, latest_df.select(*READING_KEY), READING_KEY, "left_anti"
    )
    return latest_df.unionByName(unmatched_df, allowMissingColumns=True)


def read_upserted_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`stream_upsert_store` from ``folder``, even while it runs."""
    stored_df = read_partitioned_table(spark, f"{folder}/readings")
    return upsert_readings(stored_df).select(*stored_df.drop("arrived_ts").columns)


def read_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`stream_latest_state` from ``folder``, even while it runs."""
    state_df = read_aggregates(spark, folder, _LATEST_STATE_AGGREGATES).select(
        "*", "newest.*"
    )
    is_congested = (col("traffic_speed") < LOW_SPEED_LIMIT).alias("is_congested")
    return state_df.select(
        "location_id", "message_id", *READING_COLUMNS, is_congested, "readings"
    )


def _get_latest_per_reading(messages_df: DataFrame) -> DataFrame:
    latest_struct = F.max(struct("arrived_ts", "message_id", *_OTHER_METRICS)).alias(
        "newest"
    )
    return (
        messages_df.groupBy(*READING_KEY)
        .agg(latest_struct)
        .select(*READING_KEY, "newest.*")
    )


def _get_matching_stored_rows(
    table: PartitionedTable, batch_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the stored rows whose timestamp and volume appear in the batch, avoiding a shuffle."""
    stored_df = table.read(table.slices_of(batch_df)).select(*READING_KEY, *columns)
    keys_df = batch_df.select(*READING_KEY).distinct()
    return materialize(
        lookup_join(stored_df, keys_df, READING_KEY, "left_semi", skewed=False)
    )


def stream_dedup_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate valid readings on timestamp and volume, however far apart the duplicates arrive.

    The output table serves as the deduplication state: each batch is checked against the date
    partitions it touches.
    """
    folder = resolve_output_folder(spark, output_dir)
    readings_df = valid_readings(options.messages(spark, data_dir))
    readings_df = readings_df.select("message_id", "location_id", *READING_COLUMNS)
    table = PartitionedTable(
        spark, f"{folder}/readings", readings_df.schema, utc_date("reading_ts")
    )

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(deduplicate_readings(batch_df))
        stored_df = _get_matching_stored_rows(table, deduped_df)
        table.append(
            lookup_join(deduped_df, stored_df, READING_KEY, "left_anti", skewed=False),
            batch_id,
        )

    run_batches(readings_df, folder, options, append_new_readings)
    return table.read()


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    horizon: str = "3 days",
) -> DataFrame:
    """Drop duplicate readings that arrive within ``horizon`` of a retained one.

    Unlike in :func:`stream_dedup_readings`, a timestamp and volume that recur outside the horizon
    count as a new reading. The topic may be read in any order: every key is retained at least once.
    """
    folder = resolve_output_folder(spark, output_dir)
    horizon_delta = pd.Timedelta(horizon).to_pytimedelta()
    readings_df = valid_readings(options.messages(spark, data_dir)).select(
        *ENVELOPE_COLUMNS, *READING_COLUMNS
    )
    table = PartitionedTable(
        spark, f"{folder}/readings", readings_df.schema, utc_date("reading_ts")
    )

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        stored_df = _get_matching_stored_rows(table, batch_df, "arrived_ts")
        table.append(drop_resent_readings(batch_df, stored_df, horizon_delta), batch_id)

    run_batches(readings_df, folder, options, append_new_readings)
    return table.read()


def stream_upsert_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the stream into a copy of the readings table, so that corrections replace readings.

    This is merge-on-read: each batch appends only its latest row per key, and
    :func:`read_upserted_store` filters out the superseded rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    initial_df = read_table(spark, data_dir, STORE).selectExpr(
        "*", "bigint(NULL) AS message_id", "timestamp(NULL) AS arrived_ts"
    )
    table = PartitionedTable(
        spark, f"{folder}/readings", initial_df.schema, utc_date("reading_ts")
    )
    table.append(initial_df, "initial")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_get_latest_per_reading(batch_df), batch_id, fold=upsert_readings)

    readings_df = valid_readings(options.messages(spark, data_dir)).select(
        *initial_df.columns
    )
    run_batches(readings_df, folder, options, upsert_batch)
    return read_upserted_store(spark, folder)


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a live table with the latest reading and the reading count for each location."""
    readings_df = valid_readings(options.messages(spark, data_dir)).where(
        "location_id IS NOT NULL"
    )
    reading_struct = struct("reading_ts", "arrived_ts", "message_id", *METRICS)
    updates_df = readings_df.select(
        "location_id", reading_struct.alias("newest"), expr("1L AS readings")
    )
    folder = resolve_output_folder(spark, output_dir)
    maintain_aggregates(
        updates_df,
        folder,
        options,
        slice_by=lit("all"),
        totals=_LATEST_STATE_AGGREGATES,
    )
    return read_latest_state(spark, folder)
