"""A bidirectional LSTM in numpy for binary sequence labeling.

A batch of sequences is concatenated into one matrix and delimited by ``offsets``, so no padding or
truncation is needed. Arrays with a leading axis of size two hold the forward and backward directions.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from lanewise.llm.adam import Weights, init_weights, minimize
from lanewise.llm.arrays import counts_to_offsets

_DIRECTIONS = np.arange(2)[:, None]


def init_lstm_weights(
    rng: np.random.Generator, n_features: int, width: int, hidden: int
) -> Weights:
    """Initialize a dense layer of ``width`` units and an LSTM of ``hidden`` units per direction.

    The output layer reads from both the dense layer and the LSTM.
    """
    bias = np.zeros((2, 1, 4 * hidden), np.float32)
    bias[..., hidden : 2 * hidden] = 1
    return {
        "dense": init_weights(rng, n_features, width),
        "input": init_weights(rng, 2, width, 4 * hidden),
        "recurrent": init_weights(rng, 2, hidden, 4 * hidden),
        "bias": bias,
        "context": init_weights(rng, 2, hidden, 1),
        "direct": init_weights(rng, width, 1),
    }


def predict_logits(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positive-class logit for each row of ``features``."""
    return _forward(weights, features, offsets, None)[0]


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    cache = []
    logits, dense, states = _forward(weights, features, offsets, cache)
    d_logits = ((_sigmoid(logits) - labels) / len(labels))[:, None]
    d_states = d_logits * weights["context"].transpose(0, 2, 1)
    d_gates = np.zeros((*states.shape[:2], weights["bias"].shape[2]), states.dtype)
    prev_states = np.zeros_like(states)
    d_hidden, d_cell = np.zeros((2, 2, len(offsets) - 1, states.shape[2]), states.dtype)
    for rows, prev_hidden, prev_cell, gates, candidate, cell_tanh in reversed(cache):
        n_active, (input_gate, forget_gate, output_gate) = rows.shape[1], _split_gates(
            gates
        )
        d_out = d_states[_DIRECTIONS, rows] + d_hidden[:, :n_active]
        d_cell_t = d_cell[:, :n_active] + d_out * output_gate * (1 - cell_tanh**2)
        d_activations = np.concatenate(
            [d_cell_t * candidate, d_cell_t * prev_cell, d_out * cell_tanh], axis=2
        )
        d_candidate = d_cell_t * input_gate * (1 - candidate**2)
        d_gates_t = np.concatenate(
            [d_activations * gates * (1 - gates), d_candidate], axis=2
        )
        d_gates[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = (
            d_gates_t,
            prev_hidden,
        )
        d_hidden[:, :n_active] = d_gates_t @ weights["recurrent"].transpose(0, 2, 1)
        d_cell[:, :n_active] = d_cell_t * forget_gate
    d_dense = (d_gates @ weights["input"].transpose(0, 2, 1)).sum(axis=0)
    d_dense += d_logits * weights["direct"].T
    return {
        "dense": features.T @ (d_dense * (dense > 0)),
        "input": dense.T @ d_gates,
        "recurrent": prev_states.transpose(0, 2, 1) @ d_gates,
        "bias": d_gates.sum(axis=1, keepdims=True),
        "context": states.transpose(0, 2, 1) @ d_logits,
        "direct": dense.T @ d_logits,
    }


def fit_lstm(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Train on (features, labels) pairs in mini-batches of 16 sequences."""
    weights = init_lstm_weights(rng, sequences[0][0].shape[1], width=32, hidden=16)

    def compute_batch_gradients() -> Weights:
        features, labels = zip(
            *(sequences[i] for i in rng.integers(len(sequences), size=16))
        )
        offsets = counts_to_offsets([len(seq_labels) for seq_labels in labels])
        return compute_gradients(
            weights, np.concatenate(features), offsets, np.concatenate(labels)
        )

    minimize(weights, compute_batch_gradients, steps, rate=0.02)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = gates.shape[2] // 3
    return gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]


def _timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices that each direction reads at each timestep, longest sequence first."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    lengths = endpoints[1] - endpoints[0] + 1
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :n_active] + [[step], [-step]]


def _forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, cache: list | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden_size = weights["recurrent"].shape[1]
    dense = np.maximum(features @ weights["dense"], 0)
    inputs = dense @ weights["input"] + weights["bias"]
    states = np.zeros((2, len(features), hidden_size), dense.dtype)
    hidden, cell = np.zeros((2, 2, len(offsets) - 1, hidden_size), dense.dtype)
    for rows in _timestep_indices(offsets):
        prev_state = hidden[:, : rows.shape[1]], cell[:, : rows.shape[1]]
        preact = inputs[_DIRECTIONS, rows] + prev_state[0] @ weights["recurrent"]
        gates = _sigmoid(preact[..., : 3 * hidden_size])
        candidate = np.tanh(preact[..., 3 * hidden_size :])
        input_gate, forget_gate, output_gate = _split_gates(gates)
        cell = forget_gate * prev_state[1] + input_gate * candidate
        cell_tanh = np.tanh(cell)
        states[_DIRECTIONS, rows] = hidden = output_gate * cell_tanh
        if cache is not None:
            cache.append((rows, *prev_state, gates, candidate, cell_tanh))
    logits = (states @ weights["context"]).sum(axis=0) + dense @ weights["direct"]
    return logits[:, 0], dense, states
