"""Word shingle sets for documents, ordered by each shingle's document frequency."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    pack_by_bucket,
    mix64,
    count_occurrences,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    unpack,
)
from lanewise.llm.frames import num_partitions_for, stored
from lanewise.llm.text import Texts, limit_arrow_batch_size, ngram_hashes, slices

BUCKET_SHINGLES = 1_000_000
# Maximum number of hot shingles to salt across all buckets instead of counting in a single one.
MAX_HOT_SHINGLES = 2**18

_BLOCK_BYTES = 4 * 2**20
_HOT_BLOCK_THRESHOLD = 4
_HOT_CORPUS_THRESHOLD = 1_000


class SharedShingles(NamedTuple):
    """Shingles that occur in multiple documents, bucketed by document.

    ``sizes`` has ``bucket``, ``doc_id`` and ``size``, the document's total shingle count.
    ``entries`` has ``bucket`` and the packed arrays ``doc_ids``, ``shingles`` and ``holders``
    (document frequencies).
    """

    sizes: DataFrame
    entries: DataFrame


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each text's distinct shingles.

    A text with at least one word but fewer than ``width`` is treated as a single shingle.
    """
    texts = texts.lowered()
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.ends)
    word_counts = words.counts
    hashes, _ = ngram_hashes(word_hashes, words.bounds, width)
    text_indices = counts_to_segment_ids(np.maximum(word_counts - width + 1, 0))
    is_distinct = ~pd.Index(
        hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA
    ).duplicated()

    short_indices = np.flatnonzero((word_counts > 0) & (word_counts < width))
    positions = concat_ranges(1, word_counts[short_indices]).view(np.uint64)
    terms = mix64(
        word_hashes[
            concat_ranges(words.bounds[short_indices], word_counts[short_indices])
        ]
        ^ mix64(positions)
    )
    short_hashes = segment_sums(
        terms, counts_to_offsets(word_counts[short_indices]), np.uint64
    )
    return np.concatenate([hashes[is_distinct], short_hashes]), np.concatenate(
        [text_indices[is_distinct], short_indices]
    )


def find_shared_shingles(docs: DataFrame, width: int) -> SharedShingles:
    """Compute each shingle's document frequency and keep those found in multiple documents.

    A first pass sizes the buckets and detects hot shingles, which repeat even within small blocks
    of documents. Hot shingles are salted by document to avoid bucket skew.
    """
    docs = limit_arrow_batch_size(docs)
    stats = stored(
        docs.mapInArrow(
            partial(_collect_shingle_stats, width),
            "doc_id long, home long, shingle long, n long",
        )
    )
    sizes = stats.where("doc_id IS NOT NULL")
    buckets = num_partitions_for(sizes.agg(F.sum("n")).first()[0], BUCKET_SHINGLES)
    shingle_counts = (
        stats.where("doc_id IS NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    hot_shingles = shingle_counts.where(col("n") >= _HOT_CORPUS_THRESHOLD).orderBy(
        desc("n"), "shingle"
    )
    hot_table = hot_shingles.limit(MAX_HOT_SHINGLES).toArrow()
    hot = docs.sparkSession.sparkContext.broadcast(
        pd.Series(
            hot_table["n"].to_numpy(), hot_table["shingle"].to_numpy().view(np.uint64)
        )
    )
    postings_schema = "bucket long, doc_ids binary, shingles binary"
    entries = (
        docs.mapInArrow(partial(_emit_postings, width, buckets, hot), postings_schema)
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _filter_shared_shingles(postings, buckets, hot),
            f"{postings_schema}, holders binary",
        )
    )
    bucketed_sizes = sizes.select(
        (col("home") % buckets).alias("bucket"), "doc_id", sizes.n.alias("size")
    )
    return SharedShingles(bucketed_sizes, stored(entries))


def _doc_bucket_hash(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids) >> np.uint64(1)


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's document ids, shingle hashes and the document index of each shingle."""
    for block in slices(batches, limit=_BLOCK_BYTES):
        shingles, doc_indices, row_offset = [], [], 0
        for chunk in slices([block]):
            hashes, row_indices = shingle_sets(Texts.of(chunk["text"]), width)
            shingles.append(hashes)
            doc_indices.append(row_indices + row_offset)
            row_offset += len(chunk)
        yield block["doc_id"].to_numpy(), np.concatenate(shingles), np.concatenate(
            doc_indices
        )


def _collect_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a size row per document and a count row per shingle that is frequent in its block."""
    column_names = ["doc_id", "home", "shingle", "n"]
    for doc_ids, shingles, doc_indices in _iter_shingle_blocks(batches, width):
        sizes = np.bincount(doc_indices, minlength=len(doc_ids))
        nulls = pa.nulls(len(doc_ids), pa.int64())
        yield pa.record_batch(
            [doc_ids, _doc_bucket_hash(doc_ids).view(np.int64), nulls, sizes],
            column_names,
        )
        values, counts = np.unique(shingles, return_counts=True)
        is_frequent = counts >= _HOT_BLOCK_THRESHOLD
        nulls = pa.nulls(is_frequent.sum(), pa.int64())
        yield pa.record_batch(
            [nulls, nulls, values[is_frequent].view(np.int64), counts[is_frequent]],
            column_names,
        )


def _emit_postings(
    width: int, buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, shingles, doc_indices in _iter_shingle_blocks(batches, width):
        is_hot = hot.value.index.get_indexer(shingles) >= 0
        salted_keys = np.where(is_hot, _doc_bucket_hash(doc_ids)[doc_indices], shingles)
        yield pack_by_bucket(
            salted_keys, buckets, doc_ids=doc_ids[doc_indices], shingles=shingles
        )


def _filter_shared_shingles(
    postings: pa.Table, buckets: int, hot: Broadcast
) -> pa.Table:
    """Compute a bucket's document frequencies and rebucket the shared shingles by document."""
    shingles, _ = unpack(postings["shingles"], np.uint64)
    doc_freqs = count_occurrences(shingles).astype(np.float32)
    hot_indices = hot.value.index.get_indexer(shingles)
    doc_freqs[hot_indices >= 0] = hot.value.to_numpy()[hot_indices[hot_indices >= 0]]
    is_shared = doc_freqs > 1
    doc_ids = unpack(postings["doc_ids"], np.int64)[0][is_shared]
    return pa.table(
        pack_by_bucket(
            _doc_bucket_hash(doc_ids),
            buckets,
            doc_ids=doc_ids,
            shingles=shingles[is_shared],
            holders=doc_freqs[is_shared],
        )
    )
