"""A Parquet table whose partitions, usually dates, can be read and overwritten independently."""

import json
import logging
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from lanewise.storage import files
from lanewise.storage.append_table import read_folders

# Identifies a commit: either a streaming batch ID or the name of a load.
CommitId = int | str

# Once a partition has this many folders in one compaction tier, they are compacted into one. A row
# is therefore rewritten only each time its partition grows by this factor.
FOLDERS_PER_TIER = 16
# Number of versions retained. After this many commits, a reader's folders may be deleted.
KEPT_VERSIONS = 20

_log = logging.getLogger(__name__)
_PARTITION_COLUMN = "slice"
_NULL_PARTITION = "none"
_SCHEMA_FILE = "schema.json"


@dataclass
class _Version:
    """A table manifest: each partition's folders and compaction tiers, plus the applied commits."""

    number: int = 0
    changes: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    loads: list[str] = field(default_factory=list)
    tiers: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "_Version":
        manifests = files.list_names(spark, f"{folder}/versions")
        if not manifests:
            return cls()
        return cls(
            **json.loads(files.read_text(spark, f"{folder}/versions/{manifests[-1]}"))
        )

    def paths(self, folder: str, slices: Iterable[object] | None = None) -> list[str]:
        partitions = self.changes if slices is None else sorted(set(map(str, slices)))
        return [
            f"{folder}/data/{commit_dir}/{_PARTITION_COLUMN}={partition}"
            for partition in partitions
            for commit_dir in self.changes.get(partition, [])
        ]


class PartitionedTable:
    """A table partitioned by ``slice_by``, which must be a date, small integer or simple string.

    Overwriting partitions in place loses rows if a job fails midway, and gives no way to tell
    whether a batch was already merged. Instead, each commit writes its partitions to a new folder,
    then lists the current folders in a small manifest file. Commits are idempotent. Only one writer
    is supported at a time; a concurrent writer fails when it tries to write its manifest.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, slice_by: Column
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._slice = coalesce(slice_by.cast("string"), lit(_NULL_PARTITION)).alias(
            _PARTITION_COLUMN
        )
        self._version = _Version.latest(spark, folder)
        self._kept_versions: deque[_Version] = deque(maxlen=KEPT_VERSIONS)
        self._own_changes: list[files.StagingPath] = []
        if not is_partitioned_table(spark, folder):
            files.write_text(spark, f"{folder}/{_SCHEMA_FILE}", schema.json())

    def slices(self) -> list[str]:
        """Return the sorted names of the stored partitions."""
        return sorted(self._version.changes)

    def last_load(self) -> str | None:
        """Return the name of the latest load, if any."""
        return self._version.loads[-1] if self._version.loads else None

    def slices_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions ``df`` maps to, or none if the table is empty."""
        if not self._version.changes:
            return []
        return [
            partition for (partition,) in df.select(self._slice).distinct().collect()
        ]

    def has(self, commit_id: CommitId) -> bool:
        """Return whether the commit was already applied. Assumes batches arrive in ID order."""
        if isinstance(commit_id, int):
            return commit_id <= self._version.last_batch
        return commit_id in self._version.loads

    def read(self, slices: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        return read_folders(
            self._spark, self._schema, self._version.paths(self._folder, slices)
        )

    def replace(
        self, slices: Iterable[object], df: DataFrame, load_id: str | None = None
    ) -> None:
        """Atomically truncate the given partitions and add ``df``.

        This is a no-op if ``load_id`` is the latest load. An older load can be replayed, since
        later loads may have overwritten its rows.
        """
        if load_id is None or load_id != self.last_load():
            self._change(df, dict.fromkeys(map(str, slices), 0), {}, load_id)

    def append(
        self,
        df: DataFrame,
        commit_id: CommitId,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` and compact the newest folders of fragmented partitions.

        ``fold`` may pre-aggregate rows during compaction. Readers must then apply it again across
        all rows.
        """
        if self.has(commit_id):
            return
        promoted_tiers = {
            partition: tiers[-1] + 1
            for partition, tiers in self._version.tiers.items()
            if tiers[-FOLDERS_PER_TIER:] == tiers[-1:] * FOLDERS_PER_TIER
        }
        if promoted_tiers:
            partition_paths = (
                self._version.paths(self._folder, [partition])
                for partition in promoted_tiers
            )
            paths_to_compact = [
                path for paths in partition_paths for path in paths[-FOLDERS_PER_TIER:]
            ]
            df = fold(
                df.unionByName(
                    read_folders(self._spark, self._schema, paths_to_compact)
                )
            )
        self._change(
            df,
            dict.fromkeys(promoted_tiers, -FOLDERS_PER_TIER),
            promoted_tiers,
            commit_id,
        )

    def _change(
        self,
        df: DataFrame,
        replace_from: Mapping[str, int],
        promoted_tiers: Mapping[str, int],
        commit_id: CommitId | None,
    ) -> None:
        """Commit ``df``, replacing each partition's folders from its ``replace_from`` index on."""
        commit_dir = files.StagingPath(self._spark, f"{self._folder}/data", "change")
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        rebalanced_df = df.select(*self._schema.names, self._slice).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(commit_dir.path)

        previous = self._version
        changes, tiers = (
            {
                name: retained
                for name, entries in mapping.items()
                if (retained := entries[: replace_from.get(name)])
            }
            for mapping in (previous.changes, previous.tiers)
        )
        partition_dirs = files.list_names(self._spark, commit_dir.path)
        written_partitions = [
            name.removeprefix(f"{_PARTITION_COLUMN}=") for name in partition_dirs
        ]
        for name in written_partitions:
            changes.setdefault(name, []).append(commit_dir.name)
            tiers.setdefault(name, []).append(promoted_tiers.get(name, 0))
        last_batch = commit_id if isinstance(commit_id, int) else previous.last_batch
        loads = (
            [*previous.loads, commit_id]
            if isinstance(commit_id, str)
            else previous.loads
        )
        new_version = _Version(previous.number + 1, changes, last_batch, loads, tiers)
        manifest_path = f"{self._folder}/versions/{new_version.number:012d}.json"
        files.write_text(self._spark, manifest_path, json.dumps(asdict(new_version)))
        self._version = new_version
        self._kept_versions.append(new_version)
        _log.info(
            "%s: version %d wrote %d slices",
            self._folder,
            new_version.number,
            len(written_partitions),
        )
        self._own_changes.append(commit_dir)
        self._remove_own_superseded_changes()

    def _remove_own_superseded_changes(self) -> None:
        """Delete this writer's commit folders that no retained version references.

        Otherwise a long-running stream would keep a copy of its partitions for every batch.
        """
        retained_dirs = (
            dirs for version in self._kept_versions for dirs in version.changes.values()
        )
        in_use = set().union(*retained_dirs)
        for commit_dir in [
            own_dir for own_dir in self._own_changes if own_dir.name not in in_use
        ]:
            commit_dir.remove()
            self._own_changes.remove(commit_dir)


def is_partitioned_table(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a partitioned table."""
    return files.exists(spark, f"{folder}/{_SCHEMA_FILE}")


def read_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a partitioned table, even while a job is writing to it."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
    )
    return read_folders(spark, schema, list_current_folders(spark, folder))


def list_current_folders(
    spark: SparkSession, folder: str, slices: Iterable[object] | None = None
) -> list[str]:
    """List the folders in a partitioned table's current snapshot, for use by any Parquet reader."""
    return _Version.latest(spark, folder).paths(folder, slices)


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List unreferenced folders left by earlier runs. Delete them only while no job is running."""
    all_folders = {
        f"{folder}/data/{commit_dir}/{partition_dir}"
        for commit_dir in files.list_names(spark, f"{folder}/data")
        for partition_dir in files.list_names(spark, f"{folder}/data/{commit_dir}")
    }
    return sorted(all_folders - set(list_current_folders(spark, folder)))


def overwrite_date_partitions(
    folder: str, df: DataFrame, dates: list[str] | None = None
) -> DataFrame:
    """Write ``df`` partitioned by ``reading_date`` and return the full table.

    Only the given ISO ``dates`` are overwritten. If omitted, the whole table is overwritten.
    """
    reading_date = col("reading_date")
    table = PartitionedTable(df.sparkSession, folder, df.schema, reading_date)
    if dates is None:
        table.replace(table.slices(), df)
    else:
        partition_dates = [date.fromisoformat(iso_date) for iso_date in dates]
        table.replace(partition_dates, df.filter(reading_date.isin(partition_dates)))
    return table.read()
