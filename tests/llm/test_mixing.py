"""Tests that source mixing meets its targets in whole blocks and respects the repetition cap."""

import random
from collections import Counter

import numpy as np
import pytest

from lanewise.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    materialize_mixture,
    permute_indices,
)
from lanewise.llm.queries import cycling_weight
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    make_edge_case_documents,
    split_words,
)

SETTINGS = {"block_words": 16, "shard_blocks": 50}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose words are ``<doc_id>:<position>``. Source 'a' is a hot key; 'c' is tiny."""
    rng = random.Random(4)
    sources = ["c", *rng.choices(["a", "b", "é", None], [6, 2, 1, 1], k=200)]
    texts = [
        " \n".join(f"{doc_id}:{pos}" for pos in range(rng.randint(1, 90)))
        for doc_id in range(201)
    ]
    rows = [
        (doc_id, text, "en", sources[doc_id], len(text))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cycling_weight, **SETTINGS)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([880, 110, 10], [1, 2, 3], 1, 3) == [640, 330, 30]
    assert compute_capped_targets([50, 50, 0], [1, 3, 2], 1, 3) == [25, 75, 0]
    assert compute_capped_targets([10, 10], [0, 1], 5, 3) == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_contains_each_index_once(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_sources_meet_targets_with_contiguous_slots_and_mixed_shards(mix):
    pieces_pdf = mix.pieces.join(mix.documents, "doc_id").fillna("none").toPandas()
    for _, source_pdf in pieces_pdf.groupby("source"):
        assert abs(source_pdf["length"].sum() - source_pdf["target"].iloc[0]) <= 0.5
    assert set(pieces_pdf[pieces_pdf["source"] == "c"]["epoch"]) == {0, 1, 2}
    slots = pieces_pdf.sort_values("offset").groupby(["shard", "slot"])
    assert (
        slots["length"].cumsum() - pieces_pdf["length"] - pieces_pdf["offset"] == 0
    ).all()
    assert (
        slots["source"].nunique().max() == 1
        and (slots["length"].sum() != 16).sum() <= 15
    )
    first_shard_pdf = pieces_pdf[pieces_pdf["shard"] == 0]
    assert (
        first_shard_pdf["slot"].nunique() == 50
        and first_shard_pdf["source"].nunique() >= 4
    )


def test_materialized_texts_contain_exactly_the_sampled_words(docs, mix):
    sampled_words = [
        (piece.epoch, f"{piece.doc_id}:{pos}")
        for piece in mix.pieces.collect()
        for pos in range(piece.start, piece.start + piece.length)
    ]
    assert len(set(sampled_words)) == len(sampled_words)
    texts = [row.text for row in materialize_mixture(docs, mix.pieces).collect()]
    assert Counter(split_words(" ".join(texts))) == Counter(
        word for _, word in sampled_words
    )


def test_slots_and_blocks_are_not_broadcast(mix, capsys):
    mix.pieces.select("*").explain()
    assert "SortMergeJoin [source_no" in capsys.readouterr().out


def test_result_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = mix_sources(docs.repartition(5), cycling_weight, **SETTINGS)
    assert sorted(repartitioned_mix.pieces.collect()) == sorted(mix.pieces.collect())


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    sizes_df, pieces_df = mix_sources(docs_df, cycling_weight)
    sizes = {doc_id: row["size"] for doc_id, row in collect_by_id(sizes_df).items()}
    assert sizes == {1: 0, 2: 0, 3: 0, 4: 60_000, 5: 80, 6: 80, 7: 6}
    mixed_df = materialize_mixture(docs_df, pieces_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {4: 1, 5: 3, 6: 3, 7: 3}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    sizes_df, pieces_df = mix_sources(documents(spark, texts), cycling_weight)
    assert [row.target for row in sizes_df.collect()] == [0] * len(
        texts
    ) and pieces_df.isEmpty()
