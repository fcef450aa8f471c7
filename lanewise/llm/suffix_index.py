"""Incremental suffix array index, stored in levels using the logarithmic method (Bentley and Saxe).

Each new batch of documents gets a suffix array, which is merge-scanned against every level. Levels
with the same number of batches are merged, like carries in a binary counter. After ``n`` batches
there are at most ``log2(n) + 1`` levels, and no suffix has been rewritten more often than that.

The arrays are sparse (Grabowski and Raniszewski, 2015). Each window of ``min_length`` bytes selects
one minimizer suffix based only on its content, so equal windows select the same suffix and adjacent
windows usually share one. Only minimizer suffixes are stored, sorted bytewise by prefix (``head``).
This takes about half a byte per byte of text and misses no repeat of ``min_length`` bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    pack_by_bucket,
    find_runs,
    mix64,
    pack,
    concat_ranges,
    unpack,
)
from lanewise.llm.frames import num_partitions_for, step_settings, stored
from lanewise.llm.text import Texts, slices
from lanewise.storage.files import StagingPath
from lanewise.storage.scratch import scratch_scope, get_shared_folder

PREFIX_BYTES = 32
# A suffix's prefix (head) and the span of windows that selected it: the first window's offset, the
# number of windows, and a hash of the span's bytes.
SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{PREFIX_BYTES}"),
        ("digest", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
    ]
)
MATCHES_SCHEMA = "seed long, digest long, doc_id long, start int, windows int"

_SCAN_SCHEMA = "bucket long, suffixes binary, matches binary"
_BUCKET_SUFFIXES = 50_000
_BLOCK_BYTES = 4 * 2**20
_MINIMIZER_CHUNK_BYTES = 2**17
# Sentinel level numbers for suffixes from the new batch and those already known to match.
_NEW, _MATCHED = -1, -2
# Small row groups keep writers and readers from buffering many packed arrays at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class IndexLevel(NamedTuple):
    """A suffix array over one or more batches, stored as a sorted, packed array per ``bucket``."""

    batches: int
    arrays: DataFrame
    folder: StagingPath


class SuffixIndex:
    """Incrementally indexes batches of documents and finds candidate duplicate spans.

    Levels are stored in the shared folder and hash-partitioned by prefix into enough buckets for
    ``capacity`` bytes of text. Each task processes one bucket at a time.
    """

    def __init__(self, spark: SparkSession, capacity: int, min_length: int = 200):
        if min_length < 1:
            raise ValueError("min_length must be positive")
        self.min_length = min_length
        self.levels: list[IndexLevel] = []
        self._spark = spark
        bytes_per_suffix = max(min_length - PREFIX_BYTES, 0) // 2 + 1
        self._buckets = num_partitions_for(
            capacity // bytes_per_suffix, _BUCKET_SUFFIXES
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index documents (``doc_id``, ``text``) with new, distinct ids, and return their matches.

        A match is a new or previously indexed span whose suffix shares its prefix (hashed as
        ``seed``) with another. Every repeated window lies in a span returned by this call or an
        earlier one.
        """
        num_kept_levels, batches = len(self.levels), 1
        while num_kept_levels and self.levels[num_kept_levels - 1].batches == batches:
            num_kept_levels = num_kept_levels - 1
            batches = 2 * batches
        folder = StagingPath(
            self._spark, get_shared_folder(self._spark), "lanewise-suffixes"
        )
        with scratch_scope(self._spark), step_settings(self._spark):
            texts = docs.select(col("doc_id").cast("long"), "text")
            self._scanned(texts, num_kept_levels).write.options(
                **_LARGE_ROW_PARQUET_OPTIONS
            ).parquet(folder.path)
        scan_result = self._spark.read.schema(_SCAN_SCHEMA).parquet(folder.path)
        self._drop_levels(num_kept_levels)
        self.levels.append(IndexLevel(batches, scan_result.drop("matches"), folder))
        return stored(
            scan_result.select("matches").mapInArrow(_unpack_matches, MATCHES_SCHEMA)
        )

    def close(self) -> None:
        """Delete all levels. Matches returned by ``add`` remain readable."""
        self._drop_levels(0)

    def _scanned(self, docs: DataFrame, num_kept_levels: int) -> DataFrame:
        """Return each bucket's matches and its merged suffix array.

        The array combines the new batch with all levels after the first ``num_kept_levels``.
        """
        bucket_suffixes = partial(_bucket_suffixes, self.min_length, self._buckets)
        # Bucket assignment depends on row order, so materialize it before the shuffle.
        suffixes = stored(
            docs.mapInArrow(bucket_suffixes, "bucket long, suffixes binary, level int")
        )
        for i, level in enumerate(self.levels):
            suffixes = suffixes.unionByName(level.arrays.withColumn("level", lit(i)))
        return suffixes.groupBy("bucket").applyInArrow(
            lambda bucket: _insert(bucket, num_kept_levels), _SCAN_SCHEMA
        )

    def _drop_levels(self, num_kept_levels: int) -> None:
        while len(self.levels) > num_kept_levels:
            self.levels.pop().folder.remove()


def select_minimizer_suffixes(
    texts: Texts, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Select each window's minimizer: the leftmost suffix whose leading bytes hash lowest."""
    prefix_length = min(PREFIX_BYTES, min_length)
    window_starts = concat_ranges(
        texts.bounds[:-1], np.maximum(np.diff(texts.bounds) - min_length + 1, 0)
    )
    if not len(window_starts):
        return np.empty(0, SUFFIX_DTYPE)
    min_keys = texts.octets() << np.uint64(8 * max(8 - prefix_length, 0))
    min_keys *= GOLDEN_GAMMA
    min_keys &= np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    num_covered = 1
    num_candidates = min_length - prefix_length + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered = num_covered + step
    minimizer_positions = min_keys.astype(np.uint32)[window_starts]
    run_starts, run_lengths = find_runs(minimizer_positions)
    starts = window_starts[run_starts]
    doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1

    suffixes = np.empty(len(starts), SUFFIX_DTYPE)
    prefixes = np.ndarray(
        len(texts.data) - prefix_length + 1,
        f"S{prefix_length}",
        texts.data,
        strides=(1,),
    )
    suffixes["head"] = prefixes[minimizer_positions[run_starts]]
    suffixes["digest"] = texts.hashes(
        starts, starts + run_lengths + min_length - 1
    ).view(np.int64)
    suffixes["doc_id"] = doc_ids[doc_indices]
    suffixes["start"] = starts - texts.bounds[doc_indices]
    suffixes["windows"] = run_lengths
    return suffixes


def build_suffix_array(suffixes: np.ndarray) -> np.ndarray:
    """Sort the suffixes bytewise by prefix."""
    return suffixes[np.argsort(suffixes["head"], kind="stable")]


def merge_scan(array: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's insertion point in ``level`` and whether its prefix is already there."""
    positions = np.searchsorted(level["head"], array["head"])
    is_match = positions < len(level)
    is_match[is_match] = level["head"][positions[is_match]] == array["head"][is_match]
    return positions, is_match


def merge(array: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Merge two suffix arrays without re-sorting, keeping one suffix per prefix."""
    positions, is_match = merge_scan(array, level)
    return np.insert(level, positions[~is_match], array[~is_match])


def _seed_hashes(suffixes: np.ndarray) -> np.ndarray:
    prefix_words = (
        np.ascontiguousarray(suffixes["head"])
        .view(np.uint64)
        .reshape(-1, PREFIX_BYTES // 8)
    )
    return reduce(lambda acc, word: mix64(acc + word), prefix_words.T, GOLDEN_GAMMA)


def _bucket_suffixes(
    min_length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket suffixes by prefix, up to two per prefix in each block.

    The rest are known matches, so they are spread across buckets to avoid skew from hot prefixes.
    """
    for block in slices(batches, limit=_BLOCK_BYTES):
        suffix_chunks = [
            select_minimizer_suffixes(
                Texts.of(chunk["text"]), chunk["doc_id"].to_numpy(), min_length
            )
            for chunk in slices([block], limit=_MINIMIZER_CHUNK_BYTES)
        ]
        array = build_suffix_array(np.concatenate(suffix_chunks))
        is_overflow = concat_ranges(0, find_runs(array["head"])[1]) >= 2
        new = array[~is_overflow]
        matched = array[is_overflow]
        for level, packed in (
            (_NEW, pack_by_bucket(_seed_hashes(new), buckets, suffixes=new)),
            (
                _MATCHED,
                pack_by_bucket(
                    mix64(matched["doc_id"] + matched["start"]),
                    buckets,
                    suffixes=matched,
                ),
            ),
        ):
            yield packed.append_column(
                "level", pa.array(np.full(len(packed), level, np.int32))
            )


def _insert(bucket: pa.Table, num_kept_levels: int) -> pa.Table:
    """Sort a bucket's new suffixes and scan them against all levels for matches.

    The new suffixes are then merged with all levels after the first ``num_kept_levels``.
    """

    def unpack_level(level: int) -> np.ndarray:
        return unpack(
            bucket["suffixes"].filter(pc.equal(bucket["level"], level)), SUFFIX_DTYPE
        )[0]

    new_suffixes = build_suffix_array(unpack_level(_NEW))
    run_starts, run_lengths = find_runs(new_suffixes["head"])
    array = new_suffixes[run_starts]
    is_repeated = run_lengths > 1
    matches = [unpack_level(_MATCHED)]
    levels = [unpack_level(i) for i in range(pc.max(bucket["level"]).as_py() + 1)]
    for level in levels:
        positions, is_match = merge_scan(array, level)
        matches.append(level[positions[is_match]])
        is_repeated |= is_match
    all_matches = np.concatenate(
        [*matches, new_suffixes[np.repeat(is_repeated, run_lengths)]]
    )
    merged = reduce(merge, reversed(levels[num_kept_levels:]), array)
    return pa.table(
        {
            "bucket": bucket["bucket"][:1],
            "suffixes": pack(merged, [0, len(merged)]),
            "matches": pack(all_matches, [0, len(all_matches)]),
        }
    )


def _unpack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches, _ = unpack(batch["matches"], SUFFIX_DTYPE)
        fields = {
            name: np.ascontiguousarray(matches[name]) for name in SUFFIX_DTYPE.names[1:]
        }
        yield pa.record_batch({"seed": _seed_hashes(matches).view(np.int64), **fields})
