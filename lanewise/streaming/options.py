"""Source, rate limit and trigger options for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.sizes import repartition_if_small
from lanewise.session import get_settings_by_prefix
from lanewise.sources.tables import table_path
from lanewise.sources.topics import FolderTopic, KafkaTopic, Topic

SENSOR_TOPIC = "sensor_messages"
LEGACY_TOPIC = "legacy_messages"
BROKER_SETTINGS_PREFIX = "spark.lanewise.broker."


@dataclass(frozen=True)
class StreamOptions:
    """Settings shared by all streaming jobs.

    ``brokers`` specifies a Kafka cluster; additional connector options come from the session's
    ``spark.lanewise.broker.*`` settings. If unset, each topic is read from the table of the same
    name in the data folder. ``batch_limit`` is the maximum number of messages (Kafka) or files
    (folder) per micro-batch. With a trigger ``interval`` such as '30 seconds', a job runs until
    stopped; without one, it processes the available data and exits. With ``echo``, ingestion jobs
    also print the first rows that each batch writes to each output.
    """

    brokers: str | None = None
    batch_limit: int | None = None
    interval: str | None = None
    echo: bool = False
    sensor_topic: str = SENSOR_TOPIC
    legacy_topic: str = LEGACY_TOPIC

    def topic(
        self, spark: SparkSession, data_dir: str, name: str | None = None
    ) -> Topic:
        """Return the named topic, defaulting to the sensor topic."""
        name = name or self.sensor_topic
        if not self.brokers:
            return FolderTopic(spark, table_path(data_dir, name))
        return KafkaTopic(
            spark,
            self.brokers,
            name,
            get_settings_by_prefix(spark, BROKER_SETTINGS_PREFIX),
        )

    def stream(self, topic: Topic) -> DataFrame:
        """Read a topic as a stream, starting from its earliest message."""
        messages = topic.stream(self.batch_limit)
        if self.brokers or self.interval:
            return messages
        return repartition_if_small(messages, "message_id", measured=topic.read())

    def messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the sensor topic as a stream."""
        return self.stream(self.topic(spark, data_dir))

    def legacy_messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the legacy topic as a stream."""
        return self.stream(self.topic(spark, data_dir, self.legacy_topic))

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


DEFAULT_STREAM_OPTIONS = StreamOptions()
