"""Test vectorised word splitting, line splitting and hashing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.arrays import pack_by_bucket, unpack
from lanewise.llm.text import Texts, slices
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("abAB\0é😀\xa0 \t\n\r\x0b", max_size=40), max_size=6
)


def slice_by_spans(texts, spans):
    parts = [
        bytes(texts.data[start:end]).decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [parts[first:last] for first, last in zip(spans.bounds, spans.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_line_spans_respect_text_boundaries(strings):
    texts = Texts.of(pa.array(["sliced away", *strings])[1:])
    assert slice_by_spans(texts, texts.words()) == [
        split_words(text) for text in strings
    ]
    assert slice_by_spans(texts, texts.lines()) == [
        (text or "").split("\n") for text in strings
    ]


def test_hashes_are_equal_exactly_when_bytes_are_equal():
    strings = [
        "a" * n + c + "a" * m
        for n in range(20)
        for m in (0, 9)
        for c in ("", "\0", "b")
    ]
    texts = Texts.of(pa.array(strings * 2))
    hashes = texts.hashes(texts.bounds[:-1], texts.bounds[1:]).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings * 2)))


def test_slices_preserve_all_rows_and_isolate_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "c", "longer than the limit", "d"]})
    assert [len(part) for part in slices([batch], limit=4)] == [3, 1, 1]


def test_bucketing_preserves_all_values():
    values = np.arange(1000, dtype=np.uint64)
    packed = pack_by_bucket(values, 300, values=values)
    unpacked, bounds = unpack(packed["values"], np.uint64)
    assert sorted(unpacked) == list(values)
    assert (
        unpacked % 300 == np.repeat(packed["bucket"].to_numpy(), np.diff(bounds))
    ).all()
