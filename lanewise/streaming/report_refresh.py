"""Incrementally refresh the report summaries as facts are loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lanewise.functions.measures import OFF_PEAK, sum_or_zero
from lanewise.operators.joins import materialize_for_lookup
from lanewise.reports.rows import build_slim_report_rows
from lanewise.schemas import TABLE_SCHEMAS
from lanewise.sources.tables import table_path
from lanewise.sources.topics import stream_files
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.totals import maintain_aggregates, read_aggregates
from lanewise.warehouse.star import FACT_TABLE, LOCATION, Star

_SUMMARIES = ["weather", "congestion", "peak"]
_SUMMARY_AGGREGATES = {"row_count": F.sum, "total_volume": F.sum}


def read_report_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`stream_report_refresh` from ``folder``, even while it runs."""
    return read_aggregates(spark, folder, _SUMMARY_AGGREGATES)


def _summarize_batch(star: Star, batch: DataFrame) -> DataFrame:
    labelled_df = build_slim_report_rows(
        star.with_facts(materialize_for_lookup(batch, star.members(LOCATION)))
    ).selectExpr(
        "weather_condition AS weather",
        "congestion_level AS congestion",
        f"nullif(peak_category, '{OFF_PEAK}') AS peak",
        "traffic_volume",
    )
    return (
        labelled_df.groupBy(*_SUMMARIES)
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("traffic_volume").alias("total_volume"),
        )
        .unpivot(["row_count", "total_volume"], _SUMMARIES, "summary", "label")
        .filter("label IS NOT NULL")
        .select("summary", "label", "row_count", "total_volume")
    )


def stream_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain volume totals by weather, congestion and peak band, reading each fact file once."""
    facts_df = stream_files(
        spark,
        table_path(data_dir, FACT_TABLE),
        TABLE_SCHEMAS[FACT_TABLE],
        options.batch_limit,
    )
    folder = resolve_output_folder(spark, output_dir)
    summarize = partial(_summarize_batch, Star.read(spark, data_dir))
    maintain_aggregates(
        facts_df,
        folder,
        options,
        prepare=summarize,
        slice_by=lit("all"),
        totals=_SUMMARY_AGGREGATES,
    )
    return read_report_summaries(spark, folder)
