"""Export the denormalized traffic report as CSV, along with its summaries."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lanewise.functions.times import format_time
from lanewise.operators.sizes import repartition_if_small
from lanewise.reports.profiles import count_row_frequencies
from lanewise.reports.rows import REPORT_COLUMNS, build_report_rows
from lanewise.reports.volumes import (
    congestion_volumes,
    peak_volumes,
    preaggregate_volumes,
    weather_volumes,
)
from lanewise.storage.editions import get_latest_version_path, write_version
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.warehouse.star import Star

EXPORT_NAME = "traffic_report.csv"
VOLUME_SUMMARIES = {
    "volume_by_weather": weather_volumes,
    "volume_by_peak": peak_volumes,
    "volume_by_congestion": congestion_volumes,
}
# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_sorted_csv_writer(report_df: DataFrame) -> DataFrameWriter:
    # Break ties by ID so that rows with a skewed timestamp can be split across files.
    sorted_df = report_df.orderBy("reading_ts", "traffic_id")
    formatted_df = sorted_df.withColumn("reading_ts", format_time("reading_ts"))
    return formatted_df.write.format("csv").options(**_CSV_OPTIONS)


def export_report(star: Star, folder: str) -> DataFrame:
    """Write the CSV export and all summaries as a single version, and return the exported rows.

    The star schema is joined once for all outputs. Sorting the CSV files by name gives
    chronological order.
    """
    star.register_views()
    repartitioned_star = star.with_facts(repartition_if_small(star.facts, "traffic_id"))
    report_df = materialize(
        build_report_rows(repartitioned_star).select(*REPORT_COLUMNS)
    )
    # There is only one row per label combination, and a single partition avoids further shuffles.
    preaggregated_df = materialize(preaggregate_volumes(report_df)).coalesce(1)
    writers = {
        EXPORT_NAME: _build_sorted_csv_writer(report_df),
        "row_frequency.parquet": count_row_frequencies(report_df).write.format(
            "parquet"
        ),
    }
    for name, summarize in VOLUME_SUMMARIES.items():
        writers[f"{name}.parquet"] = summarize(preaggregated_df).write.format("parquet")
    write_version(report_df.sparkSession, folder, writers)
    return report_df


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the latest CSV export in ``folder``."""
    reader = spark.read.schema(schema).options(
        multiLine=True, timeZone="UTC", **_CSV_OPTIONS
    )
    return reader.csv(f"{get_latest_version_path(spark, folder)}/{EXPORT_NAME}")


def traffic_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report rows as CSV, with their frequencies and the three volume summaries.

    Also registers the star schema tables as views for ``spark.sql``. Returns the exported rows.
    """
    star = Star.read(spark, data_dir)
    return export_report(star, resolve_output_folder(spark, output_dir))
