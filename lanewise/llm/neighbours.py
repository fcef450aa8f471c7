"""Approximate maximum inner product search (MIPS) over learned partitions.

Each vector is assigned to the partition that the router (see ``router``) scores highest for it. A
query probes its top-scoring partitions, whose vectors are ranked by exact inner product. The number
of probes needed for a target recall is calibrated against an exhaustive search.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
)

from lanewise.llm.adam import Weights
from lanewise.llm.arrays import counts_to_offsets, find_runs, concat_ranges
from lanewise.llm.frames import (
    bounded_sample,
    deduplicate_by_id,
    num_partitions_for,
    stored,
)
from lanewise.llm.router import fit_router, score_partitions

# Approximate maximum number of queries, and of vectors, per tile, regardless of partition skew.
TILE_ROWS = 8192

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, part int"
_SAMPLES_PER_PARTITION = 16


class VectorIndex(NamedTuple):
    """The valid ``vectors`` with their ``part``, the ``router``, and the partition ``sizes``."""

    vectors: DataFrame
    router: Weights
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        """The length of the longest vector."""
        return len(self.router["hidden"]) - 1


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of the rows that are valid for search.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id (see ``deduplicate_by_id``).
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"{is_finite} AND exists(embedding, x -> x != 0)"
    return deduplicate_by_id(df.select("vec_id", "embedding"), "vec_id").filter(
        is_valid
    )


def build_index(
    df: DataFrame, parts: int | None = None, max_sample: int = 16_384, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors, fitting the router on at most ``max_sample`` of them.

    See ``filter_valid_vectors`` for what is valid. The number of partitions, ``parts``, defaults to
    a quarter of the square root of the vector count and is capped at one per 16 sampled vectors.
    Shorter vectors are zero-padded to the length of the longest.
    """
    vectors = filter_valid_vectors(df)
    n_vectors, dimensions = vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    sampled_embeddings = bounded_sample(vectors, "vec_id", max_sample).toArrow()[
        "embedding"
    ]
    sample = (
        _to_matrix(sampled_embeddings, dimensions) if n_vectors else np.ones((1, 1))
    )
    parts = max(
        min(parts or isqrt(n_vectors) // 4, len(sample) // _SAMPLES_PER_PARTITION), 1
    )
    router = fit_router(sample, parts, seed)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            score_partitions(router, _to_matrix(embeddings, dimensions)).argmax(1),
            pa.int32(),
        )

    assigned = stored(
        vectors.withColumn("part", arrow_udf(assign_partition, "int")("embedding"))
    )
    return VectorIndex(assigned, router, _partition_sizes(assigned, parts))


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, max_queries: int = 256
) -> np.ndarray:
    """Estimate recall at ``k`` for 1, 2, ... probes from a sample of the queries."""
    parts = len(index.sizes)
    sample = bounded_sample(filter_valid_vectors(queries), "vec_id", max_queries)
    routed = stored(_route_queries(index, sample, parts, k))
    ground_truth = _best(
        _search_partitions(index, routed.withColumn("floor", lit(-np.inf)), k), k
    )
    probe_ranks = ground_truth.join(routed, "query_id").selectExpr(
        "array_position(parts, part) - 1 AS part"
    )
    cum_hits = np.cumsum(_partition_sizes(probe_ranks, parts))
    return cum_hits / cum_hits[-1] if cum_hits[-1] else np.ones(parts)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    probes: int | None = None,
) -> DataFrame:
    """Find the ``k`` indexed vectors with the largest inner product for each valid query vector.

    Each query searches ``probes`` partitions, by default the fewest that reach ``recall``, and more
    if those contain too few vectors to return ``k``. The vector with the query's own id is excluded.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product summed in component order. Ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Other columns are ignored, and the result is empty if there
    are no queries or no vectors.
    """
    probes = (
        probes or int(np.searchsorted(recall_by_probes(index, queries, k), recall)) + 1
    )
    routed = stored(_route_queries(index, filter_valid_vectors(queries), probes, k))
    # Search the top partition first, then use its k-th score to prune results from the others.
    first_probe = routed.withColumns(
        {"parts": F.slice("parts", 1, 1), "floor": lit(-np.inf)}
    )
    first_results = stored(_best(_search_partitions(index, first_probe, k), k))
    thresholds = first_results.filter(col("rank") == k).select("query_id", "score")
    remaining_probes = routed.join(thresholds, "query_id", "left").withColumns(
        {
            "parts": F.slice("parts", 2, F.size("parts")),
            "floor": nvl("score", lit(-np.inf)),
        }
    )
    candidates = first_results.drop("rank").unionByName(
        _search_partitions(index, remaining_probes, k)
    )
    return _best(candidates, k).select("query_id", "rank", "vec_id", "score")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating rows to ``dimensions``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _partition_sizes(df: DataFrame, parts: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(parts)])


def _route_queries(
    index: VectorIndex, queries: DataFrame, probes: int, k: int
) -> DataFrame:
    """Return each ``query_id`` and ``embedding`` with the ``parts`` to probe, most probable first."""
    router = index.router
    sizes = index.sizes
    dimensions = index.dimensions

    def route(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -score_partitions(router, _to_matrix(embeddings, dimensions)), kind="stable"
        )
        n_preceding = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = (np.arange(len(sizes)) < probes) | (n_preceding <= k)
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_probed.sum(1)), order[is_probed].astype(np.int32)
        )

    parts = arrow_udf(route, "array<int>")("embedding").alias("parts")
    return queries.select(col("vec_id").alias("query_id"), "embedding", parts)


def _search_partitions(index: VectorIndex, routed: DataFrame, k: int) -> DataFrame:
    """Score queries against the vectors in their probed partitions.

    Within a partition, both sides are hashed into blocks and every pair of blocks forms one tile.
    """
    query_probes = routed.select(
        "query_id", "embedding", "floor", explode("parts").alias("part")
    )

    def count_blocks(sizes: np.ndarray) -> Column:
        counts_sql = ", ".join(
            str(num_partitions_for(size, TILE_ROWS)) for size in sizes
        )
        return expr(f"array({counts_sql})[part]")

    def group_by_tile(
        df: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(block_col, pmod(F.hash(key), block_counts[block_col]))
        replicated = bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), block_counts[other_block_col] - 1)),
        )
        return replicated.groupBy("part", *block_counts)

    block_counts = {
        "query_block": count_blocks(_partition_sizes(query_probes, len(index.sizes))),
        "vector_block": count_blocks(index.sizes),
    }
    dimensions = index.dimensions
    return (
        group_by_tile(query_probes, "query_id", "query_block", "vector_block")
        .cogroup(group_by_tile(index.vectors, "vec_id", "vector_block", "query_block"))
        .applyInArrow(
            lambda queries, indexed: _search_tile(queries, indexed, dimensions, k),
            _NEIGHBOURS_SCHEMA,
        )
    )


def _search_tile(
    queries: pa.Table, indexed: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` in a block of vectors, pruning scores below its ``floor``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(indexed):
        ids, vectors = indexed["vec_id"].to_numpy(), _to_matrix(
            indexed["embedding"], dimensions
        )
        # Keep the k + 1 smallest ids among identical vectors: ties go to the smaller id, and one of
        # them may be the query itself.
        group_ids = np.unique(
            vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, group_ids))
        eligible = order[concat_ranges(0, find_runs(group_ids[order])[1]) <= k]
        ids, vectors = ids[eligible], vectors[eligible]
        results += [
            _top_k(batch, ids, vectors, k)
            for batch in queries.to_batches(256)
            if len(batch)
        ]
    query_ids, vec_ids, scores = map(np.concatenate, zip(*results))
    part = np.repeat(indexed["part"][:1].to_numpy(), len(scores))
    return pa.table(
        [query_ids, vec_ids, scores, part], ["query_id", "vec_id", "score", "part"]
    )


def _top_k(
    queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], vectors.shape[1])
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, query_vectors @ vectors.T, -np.inf)
    kth = max(len(ids) - k, 0)
    thresholds = np.maximum(
        np.partition(approx_scores, kth)[:, kth], queries["floor"].to_numpy()
    )
    # Matrix multiplication does not round reproducibly, so every candidate above the threshold or
    # within tolerance of it is rescored with a fixed summation order.
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        not_self & (approx_scores >= (thresholds - tolerance)[:, None])
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(query_vectors.T, vectors.T):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_indices = order[concat_ranges(0, find_runs(rows[order])[1]) < k]
    return query_ids[rows[top_indices]], ids[columns[top_indices]], scores[top_indices]


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
