"""Publish recorded readings to the sensor topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, posexplode

from lanewise.functions.json_values import parse_array
from lanewise.operators.rows import with_columns_no_pushdown
from lanewise.operators.sizes import TEXT_SPLIT_BYTES, repartition_if_small
from lanewise.session import run_concurrently
from lanewise.sources.sensor_format import READING_COLUMNS, validate_messages
from lanewise.sources.tables import read_table, table_path
from lanewise.sources.topics import Topic
from lanewise.storage import files
from lanewise.storage.append_table import fingerprint_of
from lanewise.storage.editions import write_table
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions


def read_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``replay_files`` table, falling back to the raw files in the folder of that name."""
    if files.exists(spark, table_path(data_dir, "replay_files")):
        return read_table(spark, data_dir, "replay_files")
    files_df = spark.read.text(f"{data_dir}/replay_files", wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS file_name", "value AS file_text")


def explode_to_messages(files_df: DataFrame) -> DataFrame:
    """Explode each JSON array file into one message per element, without validating the elements.

    The headers record each message's source file and 1-based position in the array.
    """
    elements = posexplode(parse_array("file_text")).alias("place", "element")
    return files_df.select("file_name", elements).selectExpr(
        "bigint(NULL) AS location_id",
        "binary(coalesce(to_json(element), 'null')) AS payload",
        "map('file_name', file_name, 'element_no', string(place + 1)) AS headers",
    )


def publish_files(files_df: DataFrame, topic: Topic, folder: str) -> None:
    """Publish each file's array elements and record non-array files in ``skipped_files``.

    A marker file in ``folder`` prevents a rerun from republishing the same set of files.
    """
    spark = files_df.sparkSession
    fingerprint = fingerprint_of(files_df)
    marker_path = f"{folder}/receipts/{fingerprint}"
    if files.exists(spark, marker_path):
        return
    files_df = repartition_if_small(files_df, "file_name", split_bytes=TEXT_SPLIT_BYTES)
    skipped_df = with_columns_no_pushdown(
        files_df, is_skipped=isnull(parse_array("file_text"))
    ).filter("is_skipped")
    run_concurrently(
        spark,
        partial(topic.publish, explode_to_messages(files_df), fingerprint),
        partial(write_table, folder, "skipped_files", skipped_df.select("file_name")),
    )
    files.write_text(spark, marker_path, "")


def publish_replay_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish each record in the JSON array files to the sensor topic as a separate message.

    If no broker is configured, the topic is stored in ``output_dir``, which streaming jobs can then
    use as their ``data_dir``. Returns the published messages, read back and parsed.
    """
    folder = resolve_output_folder(spark, output_dir)
    topic = options.topic(spark, folder)
    publish_files(read_replay_files(spark, data_dir), topic, f"{folder}/publishing")
    return validate_messages(
        topic.read().filter("headers.file_name IS NOT NULL")
    ).selectExpr(
        "headers.file_name AS file_name",
        "int(headers.element_no) AS element_no",
        "string(payload) AS payload",
        *READING_COLUMNS,
    )
