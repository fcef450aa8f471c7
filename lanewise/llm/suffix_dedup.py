"""Exact substring deduplication: remove long strings that repeat in a corpus (Lee et al., 2022).

A ``SuffixIndex`` returns candidate text spans whose suffixes match. In identical spans, every
window is a duplicate. To find partial matches, one representative of each distinct span is re-read,
and all of its suffixes are compared at full length with those of the spans that share its seed.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    counts_to_segment_ids,
    pack,
    concat_ranges,
    segment_sums,
)
from lanewise.llm.frames import deduplicate_by_id, num_partitions_for, stored, tidy
from lanewise.llm.suffix_index import SuffixIndex
from lanewise.llm.text import Texts, limit_arrow_batch_size, slices

_RANGES_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)
_GROUP_BYTES = 2**19


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, batches: int = 4, crowd: int = 10_000
) -> DataFrame:
    """Remove repeated substrings of at least ``min_length`` bytes from (``doc_id``, ``text``) rows.

    Every occurrence is removed, including the first. Repeats may overlap or lie within one
    document, but never cross document boundaries. The corpus is indexed in ``batches`` equal parts.
    ``crowd`` is the skew threshold: a seed with more distinct spans than this is compared across
    tasks. Neither setting affects the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed byte ``spans``, and the
    ``kept`` bytes, which may start or end inside a UTF-8 character. Null text is treated as empty,
    and long texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id
    (see ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output.
    """
    docs = limit_arrow_batch_size(deduplicate_by_id(docs.select("doc_id", "text")))
    repeated_ranges = _index_and_compare(docs, min_length, batches, crowd)
    ranges_by_doc = repeated_ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    return docs.join(ranges_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_ranges, _RESULT_SCHEMA
    )


def find_repeated_ranges(
    docs: DataFrame, matches: DataFrame, min_length: int = 200, crowd: int = 10_000
) -> DataFrame:
    """Return the byte ranges covered by repeated windows, given all index matches for ``docs``."""
    # An indexed span is reported again for each batch that matches it, so it only counts as a
    # duplicate if it occurs at more than one location.
    location = struct("doc_id", "start", "windows")
    distinct_spans = stored(
        matches.groupBy("seed", "digest")
        .agg(
            F.min(location).alias("place"),
            (F.min(location) != F.max(location)).alias("copied"),
        )
        .select("seed", "digest", "place.*", "copied")
    )
    duplicate_ranges = matches.join(
        distinct_spans.filter("copied"), ["seed", "digest"], "left_semi"
    ).select(
        "doc_id", "start", (col("start") + col("windows") + min_length - 1).alias("end")
    )

    shared_seeds = stored(
        distinct_spans.groupBy("seed")
        .agg(count("*").alias("kinds"))
        .filter("kinds > 1")
    )
    candidates = stored(
        _with_bytes(distinct_spans.join(shared_seeds, "seed"), docs, min_length)
    )
    num_groups = num_partitions_for(candidates.count() * min_length, _GROUP_BYTES)
    regular_ranges = (
        candidates.filter(col("kinds") <= crowd)
        .select(
            pmod("seed", lit(num_groups)).alias("group"), "doc_id", "start", "bytes"
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _compare_suffixes(group, min_length), _RANGES_SCHEMA
        )
    )
    skewed_ranges = _compare_across_tasks(
        candidates.filter(col("kinds") > crowd), min_length
    )
    return duplicate_ranges.unionByName(regular_ranges).unionByName(skewed_ranges)


@tidy
def _index_and_compare(
    docs: DataFrame, min_length: int, batches: int, crowd: int
) -> DataFrame:
    capacity = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    with closing(SuffixIndex(docs.sparkSession, capacity, min_length)) as index:
        matches = [index.add(docs.filter(batch_id == i)) for i in range(batches)]
    return find_repeated_ranges(
        docs, reduce(DataFrame.unionByName, matches), min_length, crowd
    )


def _with_bytes(spans: DataFrame, docs: DataFrame, min_length: int) -> DataFrame:
    """Add a ``bytes`` column with each span's content, reading each document's text only once."""
    fields = struct("seed", "kinds", "start", "windows")
    spans_by_doc = spans.groupBy("doc_id").agg(collect_list(fields).alias("stretches"))

    def add_bytes_field(span: Column) -> Column:
        length = span["windows"] + (min_length - 1)
        return span.withField("bytes", substring("data", span["start"] + 1, length))

    doc_bytes = docs.select("doc_id", col("text").cast("binary").alias("data"))
    joined = doc_bytes.join(spans_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.select("doc_id", inline(transform("stretches", add_bytes_field)))


def _compare_suffixes(spans: pa.Table, min_length: int) -> pa.Table:
    """Find repeated ranges by sorting the spans' suffixes by hash and comparing adjacent ones."""
    texts = Texts.of(spans["bytes"])
    positions = concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - min_length + 1)
    # Prefix doubling, using hashes instead of ranks.
    hashes = mix64(texts.octets() << np.uint64(8 * max(8 - min_length, 0)))
    prefix_length = 8
    while prefix_length < min_length:
        step = min(prefix_length, min_length - prefix_length)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        prefix_length = prefix_length + step
    positions = positions[np.argsort(hashes[positions])]
    hashes = hashes[positions]
    hash_matches = np.flatnonzero(hashes[1:] == hashes[:-1])

    num_windows = len(texts.data) - min_length + 1
    windows = np.ndarray(num_windows, f"S{min_length}", texts.data, strides=(1,))
    is_repeated = np.zeros(num_windows + 1, bool)
    for chunk in np.array_split(
        hash_matches, num_partitions_for(len(hash_matches) * min_length, _GROUP_BYTES)
    ):
        verified = chunk[windows[positions[chunk]] == windows[positions[chunk + 1]]]
        is_repeated[positions[verified]] = is_repeated[positions[verified + 1]] = True

    repeat_starts = np.flatnonzero(is_repeated)
    row_indices = np.searchsorted(texts.bounds, repeat_starts, "right") - 1
    row_indices, starts, ends = _merge_ranges(
        row_indices, repeat_starts, repeat_starts + min_length
    )
    shift = spans["start"].to_numpy()[row_indices] - texts.bounds[row_indices]
    doc_ids = spans["doc_id"].to_numpy()[row_indices]
    return pa.table({"doc_id": doc_ids, "start": starts + shift, "end": ends + shift})


def _compare_across_tasks(spans: DataFrame, min_length: int) -> DataFrame:
    """Find repeated windows by counting their digests, for seeds too skewed for a single task."""
    exploded = spans.withColumn("step", explode(sequence(lit(0), col("windows") - 1)))
    digest = unhex(md5(substring("bytes", col("step") + 1, min_length)))
    windows = exploded.select(
        "doc_id", expr("start + step AS start"), digest.alias("window")
    )
    repeated = stored(
        windows.groupBy("window").count().filter("count > 1").select("window")
    )
    return windows.join(repeated, "window", "left_semi").select(
        "doc_id", "start", (col("start") + min_length).alias("end")
    )


def _merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(row_indices), bool)
    is_first[1:] = (starts[1:] > max_ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    return row_indices[is_first], starts[is_first], max_ends[np.roll(is_first, -1)]


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, ranges = Texts.of(batch["text"]), batch["cuts"].flatten()
        row_indices = counts_to_segment_ids(
            batch["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            field.to_numpy() + texts.bounds[row_indices] for field in ranges.flatten()
        )
        order = np.argsort(starts)
        row_indices, starts, ends = _merge_ranges(
            row_indices[order], starts[order], ends[order]
        )

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), texts.bounds[-1:]]
        )
        kept_bytes = texts.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        sizes = np.diff(texts.bounds)
        num_removed = segment_sums(ends - starts, span_offsets)
        spans = pa.StructArray.from_arrays(
            [starts - texts.bounds[row_indices], ends - texts.bounds[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": num_removed,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pack(kept_bytes, counts_to_offsets(sizes - num_removed)),
            }
        )
