"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from contextlib import closing

import pytest

from lanewise.llm.suffix_dedup import remove_repeated_substrings
from lanewise.llm.suffix_index import SuffixIndex
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(texts, length):
    encoded_docs = [(text or "").encode() for text in texts]
    windows = [
        [doc[start : start + length] for start in range(len(doc) - length + 1)]
        for doc in encoded_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = {}
    for doc_id, doc in enumerate(encoded_docs):
        removal_mask = bytearray(len(doc))
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(doc, removal_mask) if not is_removed
        )
        expected[doc_id] = (len(doc), sum(removal_mask), spans, kept_bytes)
    return expected


def run_suffix_dedup(docs_df, **options):
    return {
        doc_id: (
            row.n_bytes,
            row.n_removed,
            [tuple(span) for span in row.spans],
            bytes(row.kept),
        )
        for doc_id, row in collect_by_id(
            remove_repeated_substrings(docs_df, **options)
        ).items()
    }


@pytest.mark.parametrize(
    "length, batches, crowd", [(200, 4, 10_000), (60, 3, 2), (7, 1, 10_000)]
)
def test_removed_bytes_match_brute_force(spark, length, batches, crowd):
    rng = random.Random(length)
    shared_passage = generate_text(rng, 70)
    repeated_passage = generate_text(rng, 50)
    boundary_text = "".join(rng.choices("abcdefgh\0", k=2 * length))
    texts = [
        None,
        "",
        "a" * length,
        "b" * (length + 1),
        "xy" * 400,
        f"{repeated_passage}|{repeated_passage}",
    ]
    texts += [
        f"{delimiter}{boundary_text[:length]}{delimiter}{boundary_text[length + 1 :]}{delimiter}"
        for delimiter in "12"
    ]
    for _ in range(30):
        base_text = generate_text(rng, rng.choice([20, 60, 300]))
        texts += [base_text, apply_random_edits(rng, base_text, rng.randint(0, 6))]
        texts.append(
            generate_text(rng, 30)
            + shared_passage[rng.randrange(200) :]
            + generate_text(rng, 30)
        )
    result = run_suffix_dedup(
        documents(spark, texts), min_length=length, batches=batches, crowd=crowd
    )
    assert result == brute_force_dedup(texts, length)


def test_index_merges_equal_size_levels_and_still_matches_old_batches(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 100) for _ in range(4)]
    docs_df = documents(spark, [*texts, texts[0]])
    level_sizes, matched_ids = [], []
    with closing(SuffixIndex(spark, capacity=10**7)) as index:
        for doc_id in range(5):
            matches_df = index.add(docs_df.filter(docs_df.doc_id == doc_id))
            matched_ids.append({row.doc_id for row in matches_df.collect()})
            level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert matched_ids == [set(), set(), set(), set(), {0, 4}]


def test_handles_edge_case_rows(spark):
    result = run_suffix_dedup(make_edge_case_documents(spark))
    assert sorted(result) == [1, 2, 3, 4, 5, 6, 7]
    assert result[1] == result[2] == (0, 0, [], b"")
    assert {doc_id for doc_id, row in result.items() if row[1]} == {5, 6}
    assert result[7][3] == b"the second text of this id"


def test_handles_empty_input(spark):
    assert run_suffix_dedup(documents(spark, [])) == {}
