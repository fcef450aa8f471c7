"""Tests that the Jaccard join finds the same components as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lanewise.llm.components import connected_components
from lanewise.llm.jaccard_join import (
    choose_required_matches,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    }


def collect_components(docs_df, **kwargs):
    return {
        doc_id: tuple(row)
        for doc_id, row in collect_by_id(jaccard_components(docs_df, **kwargs)).items()
    }


@pytest.mark.parametrize(
    "width, percent, max_matches", [(5, 80, 6), (2, 55, 3), (1, 70, 1)]
)
def test_components_match_brute_force(spark, width, percent, max_matches):
    rng = random.Random(width)
    texts = [
        "One two",
        "one\tTWO",
        "two one",
        "É x",
        "é x",
        "go " * 9,
        "go " * 30,
        "go go",
    ]
    shared_prefix = generate_text(rng, 40)
    for _ in range(25):
        base_text = edited_text = generate_text(rng, rng.choice([6, 12, 40, 90, 200]))
        for _ in range(rng.randint(1, 8)):
            edited_text = apply_random_edits(rng, edited_text, 1)
            texts += [
                edited_text,
                apply_random_edits(rng, base_text, rng.randint(0, 4)),
            ]
        texts.append(f"{shared_prefix} {generate_text(rng, rng.randint(0, 12))}")
    rng.shuffle(texts)
    result = collect_components(
        documents(spark, texts), width=width, percent=percent, max_matches=max_matches
    )
    assert result == brute_force_components(texts, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(15)]
    texts = [" ".join(words[:14]), " ".join(words[:12]), " ".join(words[3:15])]
    assert collect_components(documents(spark, texts)) == {
        0: (0, 10, 0),
        1: (1, 8, 0),
        2: (2, 8, 2),
    }


def test_many_exact_and_near_duplicates_form_one_component(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    texts = [
        generate_text(rng, 150),
        *(apply_random_edits(rng, base_text, i % 2) for i in range(3000)),
    ]
    result = collect_components(documents(spark, texts))
    assert [row[2] for _, row in sorted(result.items())] == [0] + [1] * 3000


def test_prefix_extends_until_next_shingle_cost_exceeds_savings():
    low_freqs = [30] * 40
    skewed_freqs = [30] * 9 + [10**6] * 31
    doc_freqs = np.array(low_freqs + skewed_freqs, np.float32)
    offsets = np.array([0, 40, 80])
    assert choose_required_matches(
        doc_freqs, offsets, np.array([8, 8]), 4
    ).tolist() == [4, 2]


def test_connected_components_on_long_randomly_ordered_chain(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 51), (60, 60)], "a long, b long"
    )
    roots = dict(connected_components(edges_df).collect())
    assert roots == {**dict.fromkeys(range(1, 40), 0), 51: 50}


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [1, 2, 3, 4, 5, 7]


def test_handles_empty_input(spark):
    assert collect_components(documents(spark, [])) == {}
