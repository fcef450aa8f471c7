"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier
is then trained to predict which partitions contain a given vector's neighbours.
"""

import numpy as np

from lanewise.llm.adam import Weights, init_weights, minimize
from lanewise.llm.arrays import find_runs, concat_ranges

_GRAPH_DEGREE = 10
_HIDDEN_UNITS = 128


def fit_router(
    sample: np.ndarray, num_partitions: int, seed: int = 0, steps: int = 600
) -> Weights:
    """Partition the sample's k-NN graph and train the classifier on the partition labels."""
    rng = np.random.default_rng(seed)
    inputs = _prepare_inputs(sample)
    graph = build_knn_graph(sample, min(_GRAPH_DEGREE + 1, len(sample)))
    labels = balanced_partition(inputs, graph, num_partitions, rng)
    weights = {
        "hidden": init_weights(rng, inputs.shape[1], _HIDDEN_UNITS),
        "output": init_weights(rng, _HIDDEN_UNITS, num_partitions),
    }

    def compute_gradients() -> Weights:
        batch_idx = rng.integers(len(sample), size=256)
        hidden = np.maximum(inputs[batch_idx] @ weights["hidden"], 0)
        logits = hidden @ weights["output"]
        d_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits /= d_logits.sum(axis=1, keepdims=True)
        # Soft labels: the target is the fraction of the point's neighbours in each partition.
        target_idx = (np.arange(len(batch_idx))[:, None], labels[graph[batch_idx]])
        np.subtract.at(d_logits, target_idx, np.float32(1 / graph.shape[1]))
        d_hidden = (d_logits @ weights["output"].T) * (hidden > 0)
        return {"hidden": inputs[batch_idx].T @ d_hidden, "output": hidden.T @ d_logits}

    minimize(weights, compute_gradients, steps, rate=0.01)
    return weights


def score_partitions(router: Weights, vectors: np.ndarray) -> np.ndarray:
    """Return, per vector and partition, the logit that the partition contains a neighbour."""
    return np.maximum(_prepare_inputs(vectors) @ router["hidden"], 0) @ router["output"]


def build_knn_graph(sample: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's top ``degree`` neighbours by inner product, always including itself."""
    points = (sample / np.abs(sample).max()).astype(np.float32)
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), 256):
        similarities = points[start : start + 256] @ points.T
        np.fill_diagonal(similarities[:, start:], np.inf)
        graph[start : start + 256] = np.argpartition(similarities, -degree)[:, -degree:]
    return graph


def balanced_partition(
    points: np.ndarray,
    graph: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
    slack: float = 0.1,
) -> np.ndarray:
    """Return each node's partition, with sizes within ``slack`` of the mean (up to rounding).

    Recursive bisection of the graph-smoothed points produces equal-sized initial partitions. Label
    propagation then moves each node to the partition containing most of its neighbours, subject to
    the size limits.
    """
    labels = np.zeros(len(graph), np.int64)
    smoothed = sum(points[neighbours] for neighbours in graph.T)
    _bisect(smoothed, np.arange(len(graph)), range(num_partitions), labels)

    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.stack([nodes, graph.ravel()])[:, nodes != graph.ravel()]
    src, dst = np.concatenate([edges, edges[::-1]], axis=1)
    min_size = int((1 - slack) * len(graph) / num_partitions)
    max_size = int((1 + slack) * len(graph) / num_partitions) + 1
    for _ in range(20 if num_partitions > 1 else 0):
        pair_keys, edge_counts = np.unique(
            src * num_partitions + labels[dst], return_counts=True
        )
        node_ids, targets = np.divmod(pair_keys, num_partitions)
        internal_degree = np.bincount(
            node_ids, edge_counts * (targets == labels[node_ids]), len(graph)
        )
        gains = edge_counts - internal_degree[node_ids]
        # Only a random half of the nodes may move per iteration, or neighbours would oscillate.
        moves = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5)[node_ids])
        moves = moves[np.argsort(-gains[moves])]
        sizes = np.bincount(labels, minlength=num_partitions)
        moves = moves[_within_quota(node_ids[moves], np.ones(len(graph)))]
        moves = moves[_within_quota(targets[moves], max_size - sizes)]
        moves = moves[_within_quota(labels[node_ids[moves]], sizes - min_size)]
        labels[node_ids[moves]] = targets[moves]
    return labels


def _prepare_inputs(vectors: np.ndarray) -> np.ndarray:
    """Normalise each vector to unit RMS and append a constant bias feature."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(1e-300)
    scaled /= np.sqrt((scaled**2).mean(axis=1, keepdims=True)).clip(1e-300)
    return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)


def _bisect(
    points: np.ndarray, nodes: np.ndarray, partitions: range, labels: np.ndarray
) -> None:
    if len(partitions) == 1:
        labels[nodes] = partitions[0]
        return
    centred = points[nodes] - points[nodes].mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    sorted_nodes = nodes[np.argsort(centred @ principal_axis)]
    half = len(partitions) // 2
    split_idx = len(nodes) * half // len(partitions)
    _bisect(points, sorted_nodes[:split_idx], partitions[:half], labels)
    _bisect(points, sorted_nodes[split_idx:], partitions[half:], labels)


def _within_quota(keys: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first ``quotas[key]`` items for each key."""
    order = np.argsort(keys, kind="stable")
    mask = np.empty(len(keys), bool)
    mask[order] = concat_ranges(0, find_runs(keys[order])[1]) < quotas[keys[order]]
    return mask
