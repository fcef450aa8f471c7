"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return the same schema, so jobs can use them interchangeably.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    expr,
    lit,
    map_concat,
    map_entries,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from lanewise.operators.ids import highest_id, generate_ids
from lanewise.schemas import MESSAGE_SCHEMA
from lanewise.storage.append_table import AppendTable

DEFAULT_MESSAGES_PER_BATCH = 100
DEFAULT_FILES_PER_BATCH = 10_000

_OFFSET_BITS = 44


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a growing directory of them, as a stream, oldest files first."""
    # The file source requires a directory or a glob, and only a glob can match a single file.
    parent, name = posixpath.split(path)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch or DEFAULT_FILES_PER_BATCH)
        .parquet(posixpath.join(parent, f"{{{name}}}"))
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic or topic archive stored as Parquet files. Micro-batches are limited by file count."""

    spark: SparkSession
    path: str
    # Whether republishing a delivery after an interruption can produce duplicates.
    may_repeat: ClassVar[bool] = False

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return stream_files(self.spark, self.path, MESSAGE_SCHEMA, batch_limit)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Append messages (``location_id``, ``payload``, ``headers``), once per ``delivery_id``."""
        last_id = highest_id(self._table().read(), "message_id")
        metadata_columns = {
            "message_id": generate_ids(last_id),
            "topic_partition": spark_partition_id(),
            "arrived_ts": current_timestamp(),
        }
        self.restore(messages.withColumns(metadata_columns), delivery_id)

    def restore(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append archived messages, preserving their IDs and arrival times.

        The append is idempotent if ``delivery_id`` is given.
        """
        self._table().append(messages, delivery_id)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    may_repeat: ClassVar[bool] = True

    def source_options(self) -> dict[str, str]:
        """Return the connector options for reading from the earliest offset.

        ``minPartitions`` splits the hot partition of a busy location across several tasks.
        """
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the connector options for at most ``batch_limit`` messages per micro-batch."""
        limit = batch_limit or DEFAULT_MESSAGES_PER_BATCH
        return {**self.source_options(), "maxOffsetsPerTrigger": str(limit)}

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``batch_limit`` messages per micro-batch."""
        records = self.spark.readStream.load(
            format="kafka", **self.stream_options(batch_limit)
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish messages at least once. The ``delivery`` header lets consumers deduplicate."""
        write_options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages, delivery_id).write.save(
            format="kafka", **write_options
        )


Topic = FolderTopic | KafkaTopic


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming messages by delivery, file name and element number.

    Messages without a ``delivery`` header are also keyed by ``message_id``. Streaming state grows
    with every message, so this is only suitable for bounded topics.
    """
    dedup_keys = {
        "_origin": expr(
            "array(headers.delivery, headers.file_name, headers.element_no)"
        ),
        "_unmarked": expr("IF(headers.delivery IS NULL, message_id, NULL)"),
    }
    return (
        messages.withColumns(dedup_keys)
        .dropDuplicates(list(dedup_keys))
        .drop(*dedup_keys)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The record key is the producer's location ID as text."""
    return records.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "partition AS topic_partition",
        "try_cast(string(key) AS bigint) AS location_id",
        "timestamp AS arrived_ts",
        "value AS payload",
        """map_from_entries(transform(
               filter(headers, (header, i) -> array_position(headers.key, header.key) = i + 1),
               header -> (header.key, string(header.value)))) AS headers""",
    )


def to_kafka_records(messages: DataFrame, delivery_id: str) -> DataFrame:
    """Convert messages to Kafka records, adding the ``delivery`` header."""
    headers = map_concat("headers", create_map(lit("delivery"), lit(delivery_id)))
    return messages.select(
        expr("binary(string(location_id)) AS key"),
        col("payload").alias("value"),
        map_entries(headers.cast("map<string, binary>")).alias("headers"),
    )
