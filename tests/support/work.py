"""Collect I/O and shuffle metrics for a block of code from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(
    spark: SparkSession, log_folder: Path, only_batches: bool = False
) -> Iterator[Counter]:
    """Yield a counter of rows 'read', 'written' and 'shuffled', populated when the block exits.

    'shuffled_bytes' holds the shuffle write size. ``only_batches`` excludes stages that are not
    part of a streaming micro-batch.
    """
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    log_folder.mkdir()
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield counts
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    tracked_stage_ids = set()
    for line in (log_folder / "events").read_text(encoding="utf-8").splitlines():
        event = json.loads(line)
        if not only_batches or "streaming.sql.batchId" in event.get("Properties", {}):
            tracked_stage_ids.update(event.get("Stage IDs", []))
        if (metrics := event.get("Task Metrics")) and event[
            "Stage ID"
        ] in tracked_stage_ids:
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["written"] += metrics["Output Metrics"]["Records Written"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
