"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from lanewise.llm.arrays import coalesce_batches
from lanewise.llm.frames import stored

_BLOCK_EDGES = 1_000_000


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Roots are not returned as nodes. Neighbours are only ever aggregated to their minimum, so the
    adjacency list of a high-degree node is never collected.
    """
    directed = undirected_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = _contract_edges(directed)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(stored(_large_star(edges))))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each block of edges to one star per local component, saving many iterations."""
    # Sort so that a retried task produces the same blocks.
    sorted_edges = edges.distinct().sortWithinPartitions("root", "node")
    return stored(
        sorted_edges.mapInArrow(_local_star_edges, "node long, root long").distinct()
    )


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _BLOCK_EDGES):
        endpoints = np.concatenate([block["node"].to_numpy(), block["root"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) AS (id, up, down)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("up"), F.max("down").alias("down")
    )
    return degrees.filter("up + down > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize first: a join directly on an aggregate inherits its partitioning and cannot
    # split the skewed partition of a high-degree node.
    return stored(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
