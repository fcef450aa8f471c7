"""Vectorized word splitting, line splitting and hashing directly on Arrow's UTF-8 buffers.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    chunk_slices,
    mix64,
    concat_ranges,
    unpack,
)

# Sized so that a slice of text and its derived arrays fit in a CPU core's cache.
SLICE_BYTES = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges; the spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of spans in each text."""
        return np.diff(self.bounds)


class Texts(NamedTuple):
    """A batch of texts in one byte buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column."""
        return cls(*unpack(column, np.uint8))

    def lowered(self) -> "Texts":
        """Return the texts with only the ASCII letters A to Z lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return self._replace(data=self.data + is_upper.view(np.uint8) * np.uint8(32))

    def spaces(self) -> np.ndarray:
        """Return a boolean mask of the whitespace bytes."""
        return (self.data == 32) | ((self.data - np.uint8(9)) < 5)

    def words(self) -> Spans:
        """Return the word spans of each text."""
        in_word = ~self.spaces()
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Spans:
        """Return the line spans of each text, split on line feeds and including empty lines."""
        newlines = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([newlines, self.bounds[1:]]))
        bounds = np.searchsorted(newlines, self.bounds) + np.arange(len(self.bounds))
        return Spans(starts, ends, bounds)

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each offset as a uint64, zero-padded after the last text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        chunks, lengths = self.octets(), ends - starts
        hash_sums = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        chunk_indices = concat_ranges(1, tail_counts)
        positions = np.repeat(starts[long_indices], tail_counts) + 8 * chunk_indices
        chunk_lengths = np.minimum(
            np.repeat(ends[long_indices], tail_counts) - positions, 8
        )
        tail_hashes = mix64(
            (chunks[positions] & _LOW_BYTE_MASKS[chunk_lengths])
            + chunk_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        hash_sums[long_indices] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(hash_sums + lengths.view(np.uint64))


def ngram_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of each ``width``-word n-gram within a single text."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))
    num_windows = max(len(word_hashes) - width + 1, 0)
    rolling_hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[offset : offset + num_windows]
    return mix64(rolling_hashes[starts]), starts


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 4 MB in the DataFrame's session, unless a limit is already set.

    Spark's default is 64 MB, and the executor and its Python worker each hold several copies.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, "4000k"))
    return df


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of ``limit`` bytes of text or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in chunk_slices(sizes, limit):
            yield batch[row_slice]


def map_texts(
    func: Callable[[Texts], pa.Array], column: str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of texts at a time."""

    def apply(values: pa.Array) -> pa.Array:
        chunks = slices([pa.record_batch({"text": values})])
        return pa.concat_arrays([func(Texts.of(chunk["text"])) for chunk in chunks])

    return arrow_udf(apply, result_type)(column)
