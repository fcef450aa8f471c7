"""Test the JDBC connector against an embedded database, and Kafka options and record conversion."""

import pytest

from lanewise.reports.volumes import volume_by_peak
from lanewise.schemas import MESSAGE_SCHEMA
from lanewise.sources.database import Database, resolve_database
from lanewise.sources.topics import from_kafka_records, to_kafka_records
from lanewise.streaming.ingest import stream_sensor_ingest
from lanewise.streaming.options import StreamOptions
from tests.support.tables import collect_column, collect_rows, utc


def test_append_missing_inserts_only_new_rows(spark, out):
    database = Database.embedded(spark, out)
    database.append(spark.range(3), "numbers")
    database.append_missing(spark.range(100), "numbers", "id")
    stored_df = database.read("numbers", "id")
    assert collect_column(stored_df, "id") == list(range(100))
    assert stored_df.rdd.getNumPartitions() == database.connections


def test_retried_partition_write_does_not_create_duplicates(spark, out, monkeypatch):
    original_append = Database.append
    pending_retries = [spark.range(0, 10, numPartitions=1)]

    def append_with_task_retry(database, rows, table):
        if pending_retries and not rows.isEmpty():
            original_append(database, pending_retries.pop(), table)
        original_append(database, rows, table)

    monkeypatch.setattr(Database, "append", append_with_task_retry)
    database = Database.embedded(spark, out)
    for _ in range(2):
        database.append_missing(spark.range(0, 20, numPartitions=2), "numbers", "id")
    assert not pending_retries and collect_column(
        database.read("numbers", "id"), "id"
    ) == list(range(20))


def test_max_offsets_per_trigger_defaults_to_100_and_can_be_overridden(spark):
    topic = StreamOptions(brokers="broker.invalid:9092").topic(spark, "unused")
    assert topic.stream_options() == {
        **topic.source_options(),
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.stream_options(7)["maxOffsetsPerTrigger"] == "7"


def test_jdbc_options_come_from_session_config_and_repr_hides_password(spark, out):
    session = spark.newSession()
    # The URL and password are dummy test values.
    jdbc_options = {
        "url": "jdbc:mysql://db.invalid/roads",
        "password": "made-up",
        "connections": "3",
    }
    for name, value in jdbc_options.items():
        session.conf.set(f"spark.lanewise.jdbc.{name}", value)
    database = resolve_database(session, None, out)
    assert (database.connections, database.options["password"]) == (3, "made-up")
    assert "made-up" not in repr(database)


def test_kafka_source_starts_from_earliest_offset(spark):
    session = spark.newSession()
    session.conf.set("spark.lanewise.broker.kafka.security.protocol", "SSL")
    options = StreamOptions(brokers="broker.invalid:9092", sensor_topic="roads")
    assert options.topic(session, "unused").source_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "roads",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


@pytest.mark.parametrize("location_id", [2**40, None])
def test_message_round_trips_through_kafka_records(spark, location_id):
    sent_df = spark.createDataFrame(
        [(0, 0, location_id, None, b"\xff{", {"file": "ä"})], MESSAGE_SCHEMA
    )
    kafka_df = to_kafka_records(sent_df, "first").selectExpr(
        "*",
        "1 AS partition",
        "5L AS offset",
        "TIMESTAMP '2024-03-01 00:00:00Z' AS timestamp",
    )
    [received] = collect_rows(from_kafka_records(kafka_df))
    assert received == {
        "message_id": 2**44 + 5,
        "topic_partition": 1,
        "location_id": location_id,
        "arrived_ts": utc("2024-03-01"),
        "payload": b"\xff{",
        "headers": [("file", "ä"), ("delivery", "first")],
    }
