"""Tests for the sort order and shuffle cost of the row frequency report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.reports.profiles import sort_by_frequency, report_row_frequency
from tests.support.work import rows_moved


def test_unique_rows_are_shuffled_once(spark, small_tables, tmp_path):
    with rows_moved(spark, tmp_path / "log") as metrics:
        counts = [
            row.row_count for row in report_row_frequency(spark, small_tables).collect()
        ]
    num_duplicate_groups = sum(count > 1 for count in counts)
    assert 0 < metrics["shuffled"] <= sum(counts) + 2 * num_duplicate_groups


@pytest.mark.parametrize("counts", [[], [1] * 50, [2] * 50, [1, 2, 1, 700, 3, 1] * 50])
def test_part_files_sorted_by_name_contain_all_rows_in_descending_order(
    spark, out, counts
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (number, None if number % 7 else "", count)
        for number, count in enumerate(counts)
    ]
    counts_df = session.createDataFrame(
        rows, "number int, label string, row_count long"
    )
    sort_by_frequency(counts_df.repartition("number")).write.parquet(out)
    part_files = sorted(Path(out).glob("*.parquet"))
    written = [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert [count for *_, count in written] == sorted(counts, reverse=True)
    assert sorted(written) == rows


def test_head_returns_most_frequent_rows(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sorted_df = report_row_frequency(session, small_tables)
    top_counts = sorted((row.row_count for row in sorted_df.collect()), reverse=True)[
        :5
    ]
    assert (
        top_counts[0] > 1 and [row.row_count for row in sorted_df.head(5)] == top_counts
    )
