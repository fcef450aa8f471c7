"""Tests for atomic, idempotent writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lanewise.session import run_concurrently
from lanewise.storage import sliced_table
from lanewise.storage.append_table import AppendTable, fingerprint_of
from lanewise.storage.editions import get_latest_version_path, write_tables
from lanewise.storage.scratch import materialize, scratch_scope, get_shared_folder
from lanewise.storage.sliced_table import (
    PartitionedTable,
    list_current_folders,
    list_superseded_folders,
)
from tests.support.tables import collect_column


def make_failing_df(spark):
    return spark.range(8).filter("assert_true(id < 7) IS NULL")


def make_partitioned_table(spark, path):
    return PartitionedTable(spark, path, spark.range(0).schema, expr("id DIV 10"))


def test_append_is_atomic_and_idempotent(spark, out):
    table = AppendTable(spark, out, spark.range(0).schema)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), "first")
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    table.append(spark.range(1))
    table.start_with(spark.range(9))
    assert collect_column(spark.read.parquet(out), "id") == [0, 0, 1]


def test_append_table_rejects_externally_written_data(spark, out):
    spark.range(1).write.parquet(out)
    with pytest.raises(ValueError, match="belongs to no load"):
        AppendTable(spark, out, spark.range(0).schema).start_with(spark.range(1))


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint(*rows):
        return fingerprint_of(spark.createDataFrame(list(rows), "a int, b int"))

    assert fingerprint((1, None), (2, 3)) == fingerprint((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint(),
                fingerprint((1, None)),
                fingerprint((None, 1)),
                fingerprint((1, None), (1, None)),
            }
        )
        == 4
    )


def test_failed_write_keeps_previous_version_current(spark, out):
    write_tables(out, {"a": spark.range(1)})
    first_version_path = get_latest_version_path(spark, out)
    with pytest.raises(PySparkException):
        write_tables(out, {"a": spark.range(2), "b": make_failing_df(spark)})
    assert get_latest_version_path(spark, out) == first_version_path
    assert write_tables(out, {"a": spark.range(3)})["a"].count() == 3


def test_replace_rewrites_only_target_partitions_and_is_idempotent(spark, out):
    make_partitioned_table(spark, out).append(spark.range(8, 12), 0)
    untouched, rewritten = list_current_folders(spark, out)
    for _ in range(2):
        table = make_partitioned_table(spark, out)
        table.replace([1], table.read([1]).union(spark.range(19, 21)), "restated")
    assert collect_column(make_partitioned_table(spark, out).read(), "id") == [
        8,
        9,
        10,
        11,
        19,
        20,
    ]
    assert list_current_folders(spark, out, [0]) == [untouched]
    assert list_superseded_folders(spark, out) == [rewritten]


def test_long_run_bounds_folder_count_and_retains_previous_run_folders(
    spark, out, monkeypatch
):
    monkeypatch.setattr(sliced_table, "FOLDERS_PER_TIER", 2)
    monkeypatch.setattr(sliced_table, "KEPT_VERSIONS", 2)
    make_partitioned_table(spark, out).append(spark.range(1), 0)
    previous_run_folders = list_current_folders(spark, out)
    table = make_partitioned_table(spark, out)
    for batch_id in range(1, 8):
        snapshot_df = spark.read.parquet(*list_current_folders(spark, out))
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert snapshot_df.count() == batch_id
    assert collect_column(table.read(), "id") == list(range(8))
    assert len(list_current_folders(spark, out)) == 2
    assert list_superseded_folders(spark, out) == previous_run_folders


def test_compaction_merges_only_newest_folders(spark, out, monkeypatch):
    monkeypatch.setattr(sliced_table, "FOLDERS_PER_TIER", 2)
    table = make_partitioned_table(spark, out)
    oldest_folders = []
    for batch_id in range(6):
        table.append(spark.range(2), batch_id, fold=lambda df: df.distinct())
        oldest_folders.append(list_current_folders(spark, out)[0])
    assert len(set(oldest_folders[2:])) == 1
    assert collect_column(sliced_table.read_partitioned_table(spark, out), "id") == [
        0,
        0,
        1,
        1,
    ]


def test_failed_replace_leaves_table_unchanged(spark, out):
    table = make_partitioned_table(spark, out)
    table.append(spark.range(2), "initial")
    with pytest.raises(PySparkException):
        table.replace([0], make_failing_df(spark), "restated")
    reopened = make_partitioned_table(spark, out)
    assert not reopened.has("restated")
    assert collect_column(reopened.read(), "id") == [0, 1]


def test_concurrent_writer_is_rejected(spark, out):
    first = make_partitioned_table(spark, out)
    second = make_partitioned_table(spark, out)
    first.append(spark.range(1), "one")
    with pytest.raises(FileExistsError):
        second.append(spark.range(1), "other")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_df.inputFiles()[0]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
