"""End-to-end pipeline that publishes messages, consumes them and exports the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lanewise.functions.measures import sum_or_zero
from lanewise.operators.rows import union_all
from lanewise.reports.export import export_report, read_export
from lanewise.sources.topics import deduplicate_messages
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.ingest import build_sensor_outputs
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.replay import publish_files, read_replay_files
from lanewise.warehouse.star import Star


def _summarize_output(name: str, df: DataFrame, *totals: Column) -> DataFrame:
    return df.agg(
        lit(name).alias("output_name"), count("*").alias("row_count"), *totals
    )


def _count_quarantine_routes(quarantine_df: DataFrame, *routes: str) -> DataFrame:
    counts_df = quarantine_df.agg(
        *(count_if(col("route") == route).alias(route) for route in routes)
    )
    return counts_df.unpivot([], routes, "output_name", "row_count")


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish the replay files, consume them as a stream, and export the report.

    The first failing stage aborts the run with its error; rerunning completes the remaining work.
    Returns the row count and total volume of each output, computed from the written data.
    """
    if options.interval:
        raise ValueError(
            "the report follows the stream, so the stream must end: give no interval"
        )
    folder = resolve_output_folder(spark, output_dir)
    topic = options.topic(spark, folder)
    publish_files(read_replay_files(spark, data_dir), topic, f"{folder}/publishing")
    published_df = topic.read()
    messages_df = topic.stream(options.batch_limit)
    if topic.may_repeat:
        published_df = deduplicate_messages(published_df)
        messages_df = deduplicate_messages(messages_df)
    outputs = build_sensor_outputs(messages_df, f"{folder}/stream").run(options)
    report_df = export_report(Star.read(spark, data_dir), f"{folder}/report")

    total_volume = sum_or_zero("traffic_volume").alias("total_volume")
    return union_all(
        [
            _summarize_output("published", published_df),
            _count_quarantine_routes(
                outputs.read("quarantine"), "malformed", "rejected"
            ),
            _summarize_output("valid", outputs.read("readings"), total_volume),
            _summarize_output("alerts", outputs.read("alerts"), total_volume),
            _summarize_output(
                "report",
                read_export(spark, f"{folder}/report", report_df.schema),
                total_volume,
            ),
        ]
    )
