"""Tests that packing preserves token IDs and produces full sequences and load-balanced steps."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.packing import plan_balanced_steps, pack_documents, plan_sequences
from lanewise.llm.text import Texts
from lanewise.llm.tokens import Encoder
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

FRAGMENTS = [
    *"AaIJs.,' \n\t1Σ😀\xa0\u0307\u030c\x1c",
    "'ll",
    "<|endoftext|>",
    "The",
    "İ",
]


def tokenizer_path(filename="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), max_words=500)
    assert encoder.by_word == by_word
    for _ in range(60):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(50)
        ]
        token_ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150) | st.sampled_from([4, 16, 40, 64])))
def test_each_token_is_packed_once_into_a_full_sequence(lengths):
    sequences = plan_sequences(lengths, [4, 16, 64])
    packed_positions = [
        (p.row, p.start + i) for seq in sequences for p in seq for i in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    length_counts = Counter(sum(piece.length for piece in seq) for seq in sequences)
    assert (
        set(length_counts) <= {1, 2, 4, 16, 64}
        and length_counts[1] <= 1
        and length_counts[2] <= 1
    )


def test_fills_long_sequence_from_shorter_tiers_without_splitting():
    sequences = plan_sequences([50, 10, 4, 9, 7, 3, 1], [4, 16, 64])
    assert [[piece.length for piece in seq] for seq in sequences] == [
        [50, 10, 4],
        [9, 7],
        [3, 1],
    ]


def test_steps_are_load_balanced_across_ranks():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 5000).astype(int) + 1
    busy_time = total_time = 0
    for step in plan_balanced_steps(
        plan_sequences(lengths.tolist(), [256, 1024, 4096]), 4096, 4
    ):
        cost_by_rank = Counter()
        for rank, sequence in step:
            cost_by_rank[rank] += sum(piece.length**2 for piece in sequence)
        assert len({sum(piece.length for piece in seq) for _, seq in step}) == 1
        busy_time = busy_time + cost_by_rank.total()
        total_time = total_time + 4 * max(cost_by_rank.values())
    assert busy_time / total_time > 0.98


def test_packed_sequences_round_trip_to_document_token_ids(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [
        None,
        "",
        *(generate_text(rng, rng.choice([3, 40, 300, 3000])) for _ in range(60)),
    ]
    sequences = pack_documents(
        documents(spark, texts), tokenizer_path(), end_id=2
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(token_ids) == row.tier == sum(piece.length for piece in row.pieces)
        for piece in row.pieces:
            chunks_by_doc[piece.doc_id].append(
                (piece.start, token_ids[piece.offset :][: piece.length])
            )
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [
            token for _, chunk in sorted(chunks_by_doc[doc_id]) for token in chunk
        ] == expected


def test_packs_all_edge_case_rows(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark), tokenizer_path(), end_id=2
    )
    first_pieces = packed_df.selectExpr("inline(pieces)").filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        [None, *range(1, 8), 5, 7]
    )
    assert {row.doc_id for row in first_pieces if row.doc_tokens == 1} == {1, 2, 3}


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), end_id=2).collect() == []
    )
