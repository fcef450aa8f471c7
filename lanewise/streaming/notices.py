"""Throttling of each location's low-speed alerts into rate-limited notices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, min_by

from lanewise.functions.times import floor_time, shift_time, utc_date
from lanewise.operators.joins import lookup_join
from lanewise.operators.throttle import throttle_event_times
from lanewise.sources.sensor_format import ENVELOPE_COLUMNS, detect_low_speed_alerts
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.storage.sliced_table import PartitionedTable, read_partitioned_table
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches

NOTICE_COOLDOWN = timedelta(minutes=30)


def throttle_alerts(
    alerts: DataFrame, cooldown: timedelta = NOTICE_COOLDOWN
) -> DataFrame:
    """Keep the alerts that arrive at least ``cooldown`` after their location's last sent alert.

    ``held_back`` counts the alerts suppressed during each sent alert's cooldown. Ties on arrival
    time are broken by the lowest message ID.
    """
    # A cooldown spans two buckets of its own length, so each alert joins to at most two cooldowns.
    buckets = array(floor_time("sent_ts", cooldown), floor_time("wait_end", cooldown))
    cooldown_windows = (
        throttle_event_times(alerts, ["location_id"], "arrived_ts", cooldown)
        .withColumnRenamed("arrived_ts", "sent_ts")
        .withColumn("wait_end", shift_time("sent_ts", cooldown))
        .withColumn("slot", explode(buckets))
    )
    bucketed = alerts.withColumn("slot", floor_time("arrived_ts", cooldown))
    candidate_id = expr("IF(arrived_ts = sent_ts, message_id, NULL)")
    value_columns = [column for column in alerts.columns if column != "location_id"]
    return (
        lookup_join(bucketed, cooldown_windows, ["location_id", "slot"])
        .filter("arrived_ts >= sent_ts AND arrived_ts < wait_end")
        .groupBy("location_id", "sent_ts")
        .agg(
            *(min_by(column, candidate_id).alias(column) for column in value_columns),
            (count("*") - 1).alias("held_back"),
        )
        .select(*alerts.columns, "held_back")
    )


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the notices written by :func:`stream_alert_throttle`, even while it is running."""
    return _apply_retractions(read_partitioned_table(spark, f"{folder}/notices")).drop(
        "sign"
    )


def _apply_retractions(changes: DataFrame) -> DataFrame:
    """Cancel each inserted notice (``sign`` 1) against its retraction (``sign`` -1)."""
    net_changes = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_changes.filter("sign != 0")


def _compute_notice_changes(
    batch: DataFrame, alerts_table: PartitionedTable, notices_table: PartitionedTable
) -> DataFrame:
    """Compute the notices to insert and retract. ``alerts_table`` must already contain the batch."""

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("location_id").agg(F.min("arrived_ts").alias("since"))
        )

    lookback_starts = get_first_arrivals(batch).withColumn(
        "since", shift_time("since", -NOTICE_COOLDOWN)
    )
    first_day = lookback_starts.agg(F.min(utc_date("since"))).first()[0]
    days = [day for day in alerts_table.slices() if day >= first_day.isoformat()]
    recent_changes = lookup_join(
        notices_table.read(days), lookback_starts, ["location_id"]
    ).filter("arrived_ts > since")
    affected_notices = materialize(_apply_retractions(recent_changes.drop("since")))

    replay_starts = get_first_arrivals(
        batch.unionByName(affected_notices.select(*batch.columns))
    )
    alerts_to_replay = lookup_join(
        alerts_table.read(days), replay_starts, ["location_id"]
    ).filter("arrived_ts >= since")
    recomputed_notices = throttle_alerts(
        materialize(alerts_to_replay.drop("since"))
    ).withColumn("sign", expr("1L"))
    return _apply_retractions(
        recomputed_notices.unionByName(
            affected_notices.withColumn("sign", -col("sign"))
        )
    )


def stream_alert_throttle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Limit congestion notices to one per location in any 30 minutes, counting suppressed alerts.

    A batch only affects notices for its own locations, starting from the cooldown that was active
    at its first alert for each. Those notices are recomputed from the ``alerts`` table, and the
    differences are appended to the ``notices`` changelog, which :func:`read_notices` merges on read.
    """
    folder = resolve_output_folder(spark, output_dir)
    stream = detect_low_speed_alerts(options.messages(spark, data_dir)).filter(
        "location_id IS NOT NULL"
    )
    stream = stream.select(*ENVELOPE_COLUMNS, "reading_ts", "traffic_speed")
    notice_schema = stream.selectExpr("*", "0L AS held_back", "0L AS sign").schema
    alerts_table = PartitionedTable(
        spark, f"{folder}/alerts", stream.schema, utc_date("arrived_ts")
    )
    notices_table = PartitionedTable(
        spark, f"{folder}/notices", notice_schema, utc_date("arrived_ts")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        alerts_table.append(batch, batch_id)
        if not (notices_table.has(batch_id) or batch.isEmpty()):
            notices_table.append(
                _compute_notice_changes(batch, alerts_table, notices_table),
                batch_id,
                fold=_apply_retractions,
            )

    run_batches(stream, folder, options, process_batch)
    return read_notices(spark, folder)
