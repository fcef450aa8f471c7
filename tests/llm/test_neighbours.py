"""Tests comparing learned-partition nearest neighbour search with brute-force search."""

from collections import defaultdict

import numpy as np

from lanewise.llm import neighbours
from lanewise.llm.neighbours import build_index, nearest_neighbours, recall_by_probes
from lanewise.llm.router import balanced_partition, build_knn_graph
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(num_vectors, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, 12))[rng.integers(25, size=num_vectors)]
    return (centres + 0.3 * rng.normal(size=centres.shape)).astype(np.float32)


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def collect_rankings(result_df):
    rankings = defaultdict(list)
    for row in sorted(result_df.collect()):
        rankings[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(rankings[row.query_id])
    return dict(rankings)


def brute_force_top_k(vectors, query_id, k):
    scores = np.cumsum(vectors.astype(float) * vectors[query_id].astype(float), axis=1)[
        :, -1
    ]
    return [
        (vec_id, scores[vec_id])
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def test_partitions_are_balanced_with_low_edge_cut():
    vectors = make_clustered_vectors(1200, 1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_knn_graph(vectors, 8)
    labels = balanced_partition(vectors, graph, 6, np.random.default_rng(1))
    assert 180 <= np.bincount(labels).min() and np.bincount(labels).max() <= 221
    assert (labels[graph] != labels[:, None]).mean() < 0.1


def test_probing_few_partitions_reaches_target_recall(spark):
    vectors = make_clustered_vectors(3000, 2)
    vectors_df = table(spark, vectors)
    index = build_index(vectors_df, parts=20, max_sample=1000)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    assert (
        index.sizes.sum() == 3000 and recall_by_probes(index, queries_df, 10)[5] > 0.9
    )
    rankings = collect_rankings(nearest_neighbours(index, queries_df, k=10))
    assert sorted(rankings) == list(range(0, 3000, 5)) and {
        len(ranking) for ranking in rankings.values()
    } == {10}
    hits = [
        len(set(ranking) & set(brute_force_top_k(vectors, query_id, 10)))
        for query_id, ranking in rankings.items()
    ]
    assert np.mean(hits) >= 9


def test_probing_all_partitions_is_exact_with_duplicate_vectors_and_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    vectors = make_clustered_vectors(450, 3)
    vectors[::3] = 2 * vectors[0]
    vectors_df = table(spark, vectors)
    rankings = collect_rankings(
        nearest_neighbours(
            build_index(vectors_df, 4), vectors_df.filter("vec_id < 90"), 5, probes=4
        )
    )
    assert rankings == {
        query_id: brute_force_top_k(vectors, query_id, 5) for query_id in range(90)
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors, 10), *valid_vector_rows], VECTOR_SCHEMA
        )
    )
    assert collect_rankings(
        nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == {
        1: [(2, 3.0), (3, 3.0)],
        2: [(1, 3.0), (3, -3.0)],
        3: [(1, 3.0), (2, -3.0)],
    }


def test_handles_empty_input(spark):
    vectors_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []
