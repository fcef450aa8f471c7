"""Streaming alerts enriched with warehouse data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, max_by, unix_date
from pyspark.sql.types import StructType

from lanewise.functions.measures import LOW_SPEED_LIMIT, peak_category
from lanewise.functions.times import utc_date, utc_hour
from lanewise.operators.joins import lookup_join, materialize_for_lookup
from lanewise.operators.quantiles import compute_order_statistics, discrete_quantile
from lanewise.operators.time_joins import as_of_join
from lanewise.reports.rows import build_slim_report_rows
from lanewise.sources.sensor_format import (
    READING_COLUMNS,
    detect_low_speed_alerts,
    valid_readings,
)
from lanewise.sources.tables import read_table
from lanewise.storage.append_table import AppendTable
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import append_batches, run_batches
from lanewise.warehouse.star import LABEL_DIMENSIONS, LOCATION, Star, read_timed_facts

MIN_HISTORY_ROWS = 10
ANOMALY_SPEED_RATIO = 0.5


def compute_baseline_speeds(timed_facts: DataFrame) -> DataFrame:
    """Compute the median speed for each location and peak category with enough history."""
    keys = ["location_id", "peak_category"]
    history = timed_facts.filter("location_id IS NOT NULL AND traffic_speed >= 0")
    medians = compute_order_statistics(
        history.withColumn("peak_category", peak_category(utc_hour("reading_ts"))),
        keys,
        {"usual_speed": discrete_quantile("traffic_speed", 0.5)},
        count("*").alias("history_rows"),
    )
    return medians.filter(col("history_rows") >= MIN_HISTORY_ROWS)


def detect_speed_anomalies(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the readings below half their baseline from :func:`compute_baseline_speeds`.

    ``readings`` can be a batch or streaming DataFrame.
    """
    categorized = readings.select(
        "message_id",
        "location_id",
        "reading_ts",
        peak_category(utc_hour("reading_ts")).alias("peak_category"),
        "traffic_speed",
    )
    return (
        lookup_join(categorized, baselines, ["location_id", "peak_category"])
        .filter(col("traffic_speed") < col("usual_speed") * ANOMALY_SPEED_RATIO)
        .select(*categorized.columns, "usual_speed", "history_rows")
    )


class ConditionHistory:
    """Point-in-time lookup of weather, incident and congestion by location in a star schema.

    Facts with the same location and timestamp are deduplicated, keeping the last one loaded. Each
    day's final record is stored separately, so an alert needs the full history only for its own
    location and day. ``schema`` describes the columns of a condition record.
    """

    def __init__(self, star: Star):
        report_rows = build_slim_report_rows(star).withColumn(
            "recorded_ts", col("reading_ts")
        )
        label_columns = (
            column for dimension in LABEL_DIMENSIONS for column in dimension.values
        )
        self.schema = report_rows.select(
            "traffic_id", "recorded_ts", *label_columns
        ).schema
        self._star = star
        facts = report_rows.select(
            "location_id",
            _epoch_day().alias("day"),
            "recorded_ts",
            "traffic_id",
            *(dimension.id for dimension in LABEL_DIMENSIONS),
        )
        deduplicated = _get_latest_per_key(
            facts, ["location_id", "day", "recorded_ts"], "traffic_id"
        )
        self._moments = materialize(deduplicated.sortWithinPartitions("day"))
        self._day_ends = materialize(
            _get_latest_per_key(self._moments, ["location_id", "day"], "recorded_ts")
        )

    def explain(self, alerts: DataFrame) -> DataFrame:
        """Join each alert to its location's latest record at or before the alert time.

        The condition columns are null if there is no such record.
        """
        join_keys = ["location_id", "day"]
        alert_days = materialize(
            alerts.select("location_id", _epoch_day().alias("day")).distinct()
        )
        first_day, last_day = alert_days.agg(F.min("day"), F.max("day")).first()
        records_in_range = self._moments.filter(col("day").between(first_day, last_day))
        # collect_list is bounded here: each location has at most one entry per calendar day.
        days_by_location = alert_days.groupBy("location_id").agg(
            collect_list("day").alias("days")
        )
        prior_records = (
            lookup_join(
                self._day_ends.filter(col("day") < last_day),
                days_by_location,
                ["location_id"],
            )
            .withColumn("days", expr("array_min(filter(days, asked -> asked > day))"))
            .dropna(subset="days")
        )
        carried_forward = _get_latest_per_key(
            prior_records, ["location_id", "days"], "recorded_ts"
        ).drop("days")
        candidates = materialize(
            lookup_join(
                records_in_range, alert_days, join_keys, "left_semi"
            ).unionByName(carried_forward)
        )
        matched = as_of_join(
            alerts, candidates.distinct(), ["location_id"], "reading_ts", "recorded_ts"
        )
        enriched = self._star.with_facts(matched).joined(LABEL_DIMENSIONS, "left")
        return enriched.select(*alerts.columns, *self.schema.names)


def _epoch_day() -> Column:
    return unix_date(utc_date("reading_ts"))


def _get_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Assumes no ties within a key."""
    value_columns = (column for column in df.columns if column not in keys)
    return df.groupBy(*keys).agg(
        *(max_by(column, order_by).alias(column) for column in value_columns)
    )


def stream_low_speed_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    alert_below: float = LOW_SPEED_LIMIT,
) -> DataFrame:
    """Emit an alert for each low-speed reading, enriched with road attributes where available."""
    alerts = detect_low_speed_alerts(options.messages(spark, data_dir), alert_below)
    roads = read_table(spark, data_dir, LOCATION.table)
    columns = (
        "message_id",
        LOCATION.id,
        *LOCATION.values,
        *READING_COLUMNS,
        "alert_type",
    )

    def add_road_attributes(batch: DataFrame) -> DataFrame:
        return lookup_join(
            materialize_for_lookup(batch, roads), roads, [LOCATION.id], "left"
        ).select(*columns)

    return append_batches(
        alerts,
        resolve_output_folder(spark, output_dir),
        "alerts",
        options,
        add_road_attributes,
    )


def stream_speed_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Flag streaming readings below half the baseline speed for their location and time of day.

    Baselines are recomputed from the warehouse each time the job starts.
    """
    baselines = materialize(compute_baseline_speeds(read_timed_facts(spark, data_dir)))
    readings = valid_readings(options.messages(spark, data_dir))
    return append_batches(
        readings.select("message_id", "location_id", "reading_ts", "traffic_speed"),
        resolve_output_folder(spark, output_dir),
        "anomalies",
        options,
        lambda batch: detect_speed_anomalies(
            materialize_for_lookup(batch, baselines), baselines
        ),
    )


def stream_alert_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Enrich each low-speed alert with its location's last recorded conditions, regardless of age.

    Conditions are reloaded from the warehouse each time the job starts.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = ConditionHistory(Star.read(spark, data_dir))
    alerts = detect_low_speed_alerts(options.messages(spark, data_dir))
    alerts = alerts.select("message_id", "location_id", "reading_ts", "traffic_speed")
    schema = StructType([*alerts.schema, *history.schema])
    table = AppendTable(spark, f"{folder}/explained_alerts", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(history.explain(materialize(batch)), batch_id)

    run_batches(alerts, folder, options, process_batch)
    return table.read()
