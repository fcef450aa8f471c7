"""Data profiling: null counts, complete rows and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, isnull, xxhash64

from lanewise.reports.rows import (
    REPORT_COLUMNS,
    REPORT_METRICS,
    drop_incomplete_rows,
    read_report_rows,
)
from lanewise.sources.tables import read_table
from lanewise.warehouse.star import DIMENSION_VALUES, FACT_TABLE


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*(count_if(isnull(column)).alias(column) for column in df.columns))


def count_row_frequencies(df: DataFrame) -> DataFrame:
    """Count occurrences of each report row that has no nulls, ignoring ID columns."""
    value_cols = [*DIMENSION_VALUES, *REPORT_METRICS]
    # A density of 0 makes the derived ratio null.
    complete_df = df.dropna(subset=value_cols).filter("traffic_density != 0")
    return complete_df.groupBy(*value_cols).agg(F.count("*").alias("row_count"))


def sort_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Sort the output of :func:`count_row_frequencies` by descending count.

    Only duplicated rows are sorted; rows that occur once are appended without a shuffle.
    Write, collect and show preserve the order, but sort again before a ``limit`` in a larger plan.
    """
    # A sort reads its input twice (first to sample it), so shuffle the duplicates beforehand.
    duplicates_df = counts_df.filter("row_count > 1").hint("rebalance")
    # Break ties by hash to avoid skew, or one task would sort every row of a batch loaded twice.
    sorted_df = duplicates_df.orderBy(desc("row_count"), xxhash64(*counts_df.columns))
    return sorted_df.unionByName(counts_df.filter("row_count = 1"))


def report_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the report."""
    return count_nulls(read_report_rows(spark, data_dir).select(*REPORT_COLUMNS))


def report_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows with a non-null timestamp, volume, speed and density."""
    return drop_incomplete_rows(read_report_rows(spark, data_dir)).select(
        *REPORT_COLUMNS
    )


def report_row_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each complete report row to detect readings loaded more than once.

    Results are sorted by descending frequency.
    """
    return sort_by_frequency(count_row_frequencies(read_report_rows(spark, data_dir)))


def preview_complete_facts(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` fact rows with no nulls, ordered by ``traffic_id``."""
    return (
        read_table(spark, data_dir, FACT_TABLE)
        .dropna()
        .orderBy("traffic_id")
        .limit(count)
    )
