"""Streaming statistics over event-time windows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
    window,
)

from lanewise.functions.measures import LOW_SPEED_LIMIT
from lanewise.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
)
from lanewise.operators.joins import lookup_join, materialize_for_lookup
from lanewise.session import run_concurrently
from lanewise.sources.sensor_format import (
    ENVELOPE_COLUMNS,
    READING_COLUMNS,
    valid_readings,
)
from lanewise.sources.tables import read_table
from lanewise.storage.append_table import AppendTable
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches
from lanewise.streaming.totals import (
    AggregateTable,
    maintain_aggregates,
    read_aggregates,
)
from lanewise.warehouse.star import LOCATION

ARRIVAL_TOLERANCE = HOUR
SPEED_QUANTILES = {"p15_speed": 0.15, "p50_speed": 0.5, "p85_speed": 0.85}
# A KLL sketch of this size has a rank error of about 0.15 percent.
_SKETCH_SIZE = 2000

_HOURLY_AGGREGATES = {
    "readings": F.sum,
    "total_volume": F.sum,
    "speed_sum": F.sum,
    "min_speed": F.min,
    "alerts": F.sum,
}
_QUARTER_HOUR_AGGREGATES = dict.fromkeys(
    ("readings", "traffic_volume", "speed_sum"), F.sum
)
_DAILY_AGGREGATES = {"readings": F.sum, "sketch": kll_merge_agg_double}


def is_on_time() -> Column:
    """Return whether a reading arrived at most one hour before or after its event time."""
    return (
        F.abs(seconds_between("reading_ts", "arrived_ts"))
        <= ARRIVAL_TOLERANCE.total_seconds()
    )


def prepare_hourly_metrics(readings: DataFrame) -> DataFrame:
    """Map each reading to the input columns of the hourly aggregates for its location."""
    speed = col("traffic_speed")
    return readings.select(
        "location_id",
        floor_time("reading_ts", HOUR).alias("window_start"),
        expr("1L AS readings"),
        col("traffic_volume").alias("total_volume"),
        speed.alias("speed_sum"),
        speed.alias("min_speed"),
        (speed < LOW_SPEED_LIMIT).cast("long").alias("alerts"),
    )


def compute_moving_avg_speeds(quarter_hour_df: DataFrame) -> DataFrame:
    """Compute volume-weighted speeds over one-hour sliding windows from 15-minute aggregates."""
    return (
        quarter_hour_df.select("*", window("quarter_start", "1 hour", "15 minutes"))
        .groupBy("number_of_lanes", col("window.start").alias("window_start"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("traffic_volume").alias("total_volume"),
            try_divide(F.sum("speed_sum"), F.sum("traffic_volume")).alias(
                "weighted_speed"
            ),
        )
    )


def daily_speed_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable KLL sketch of speeds for each date."""
    return readings.groupBy(utc_date("reading_ts").alias("reading_date")).agg(
        count("*").alias("readings"),
        kll_sketch_agg_double("traffic_speed", _SKETCH_SIZE).alias("sketch"),
    )


def read_hourly_location_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :func:`stream_hourly_location_stats` output from ``folder``, even while it runs."""
    hourly_df = read_aggregates(spark, folder, _HOURLY_AGGREGATES)
    with_mean_df = hourly_df.withColumn("speed_sum", expr("speed_sum / readings"))
    return with_mean_df.withColumnRenamed("speed_sum", "mean_speed")


def read_sliding_road_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :func:`stream_sliding_road_speed` output from ``folder``, even while it runs."""
    return compute_moving_avg_speeds(
        read_aggregates(spark, folder, _QUARTER_HOUR_AGGREGATES)
    )


def read_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :func:`stream_speed_quantiles` output from ``folder``, even while it runs."""
    quantile_exprs = (
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in SPEED_QUANTILES.items()
    )
    return read_aggregates(spark, folder, _DAILY_AGGREGATES).select(
        "reading_date", "readings", *quantile_exprs
    )


def stream_hourly_location_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain hourly volume, speed and alert counts per location.

    Readings that arrive more than an hour before or after their event time are excluded and written
    to ``untimely_readings``. Unlike a watermark, this rule does not depend on batch boundaries.
    """
    folder = resolve_output_folder(spark, output_dir)
    stream_df = valid_readings(options.messages(spark, data_dir)).select(
        *ENVELOPE_COLUMNS, *READING_COLUMNS
    )
    hourly_table = AggregateTable(
        prepare_hourly_metrics(stream_df),
        folder,
        utc_date("window_start"),
        _HOURLY_AGGREGATES,
    )
    untimely_table = AppendTable(spark, f"{folder}/untimely_readings", stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = materialize(batch_df)
        run_concurrently(
            spark,
            partial(
                hourly_table.add,
                prepare_hourly_metrics(readings.filter(is_on_time())),
                batch_id,
            ),
            partial(untimely_table.append, readings.filter(~is_on_time()), batch_id),
        )

    run_batches(stream_df, folder, options, process_batch)
    return read_hourly_location_stats(spark, folder)


def stream_sliding_road_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain volume-weighted speed by lane count over one-hour windows sliding every 15 minutes.

    The stream stores 15-minute aggregates, and only these are expanded into their four overlapping
    windows.
    """
    readings = valid_readings(options.messages(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    locations_df = read_table(spark, data_dir, LOCATION.table)

    def prepare_quarter_hour_metrics(batch_df: DataFrame) -> DataFrame:
        return lookup_join(
            materialize_for_lookup(batch_df, locations_df),
            locations_df,
            [LOCATION.id],
            "left",
        ).select(
            "number_of_lanes",
            floor_time("reading_ts", QUARTER_HOUR).alias("quarter_start"),
            expr("1L AS readings"),
            "traffic_volume",
            expr("traffic_speed * traffic_volume AS speed_sum"),
        )

    maintain_aggregates(
        readings.select(LOCATION.id, "reading_ts", "traffic_volume", "traffic_speed"),
        folder,
        options,
        prepare=prepare_quarter_hour_metrics,
        slice_by=utc_date("quarter_start"),
        totals=_QUARTER_HOUR_AGGREGATES,
    )
    return read_sliding_road_speed(spark, folder)


def stream_speed_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Estimate daily 15th, 50th and 85th percentile speeds, with a rank error well below 1%.

    Each batch appends one small sketch per day, and the sketches for each day are merged.
    """
    folder = resolve_output_folder(spark, output_dir)
    maintain_aggregates(
        valid_readings(options.messages(spark, data_dir)).select(
            "reading_ts", "traffic_speed"
        ),
        folder,
        options,
        prepare=daily_speed_sketches,
        slice_by=col("reading_date"),
        totals=_DAILY_AGGREGATES,
    )
    return read_speed_quantiles(spark, folder)
