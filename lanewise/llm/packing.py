"""Hierarchical packing of documents into sequences of several lengths (Yao et al., 2025).

Each document is assigned to the shortest tier whose window fits it. Starting from the longest tier,
documents are bin-packed with best-fit decreasing, and the remaining space is filled with documents
from shorter tiers. Each tier's sequences are then grouped into training steps of similar attention
cost and distributed evenly across ranks.

Each task packs its own partition in pools of bounded size, so no shuffle is needed.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewise.llm.arrays import counts_to_offsets, coalesce_batches, pack, unpack
from lanewise.llm.text import Texts, limit_arrow_batch_size, slices
from lanewise.llm.tokens import Encoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id long, tier long, step long, rank long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_ENCODE_BYTES = 2 * 2**20


class Piece(NamedTuple):
    """A slice of ``length`` tokens, starting at ``start``, of the document at pool index ``row``."""

    length: int
    row: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = Piece(self.length - length, self.row, self.start + length)
        return Piece(length, self.row, self.start), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (256, 1024, 4096),
    ranks: int = 8,
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id`` to each, and pack the tokens.

    Returns one row per sequence: ``sequence_id``, ``tier`` (the sequence length), ``step``,
    ``rank``, ``ids`` (token ids as little-endian uint32) and ``pieces``. Each piece records that
    ``length`` tokens of document ``doc_id``, starting at ``start``, are placed at ``offset`` in the
    sequence; ``doc_tokens`` is the document's total token count. No sequence needs padding (see
    ``plan_sequences``). Within each pool, a tier's last step may be incomplete. Sequence and step
    ids are not consecutive and depend on the input's partitioning and order.

    Null text is treated as empty and produces only ``end_id``. Text longer than the largest tier is
    split. Every row is packed, including duplicates and rows with a null id; ties in length are
    broken by row order. Other columns are ignored, and empty input produces empty output.
    """
    if not tiers or min(*tiers, ranks) < 1:
        raise ValueError("tiers and ranks must be positive")
    tokenizer_state = {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_state)
    pack_fn = partial(
        _pack_partition, tokenizer, end_id, sorted(set(tiers)), ranks, pool_tokens
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return limit_arrow_batch_size(texts).mapInArrow(pack_fn, _SEQUENCES_SCHEMA)


def plan_sequences(lengths: Sequence[int], tiers: Sequence[int]) -> list[list[Piece]]:
    """Pack documents of the given lengths into full windows, with ascending sizes ``tiers``.

    A document that fits the largest tier is split only to fill a gap that nothing else fits.
    Leftover tokens that cannot fill the smallest tier go into windows of decreasing powers of two.
    """
    tail_sizes = [2**power for power in reversed(range((tiers[0] - 1).bit_length()))]
    sizes = [*reversed(tiers), *tail_sizes]
    previous_tier = dict(zip(tiers[1:], tiers))
    sequences, pending = [], [
        Piece(length, row, 0) for row, length in enumerate(lengths)
    ]
    for size in sizes:
        pending = sorted(
            part for piece in pending for part in _split_piece(piece, size)
        )
        tier_start = bisect_left(pending, (previous_tier.get(size, 0) + 1,))
        windows, pending = (
            _pack_best_fit(pending[tier_start:], size),
            pending[:tier_start],
        )
        while windows:
            window = windows.popleft()
            gap = _fill_gap(window, size - _window_length(window), pending)
            while gap and windows:
                pending = sorted(windows.pop())
                gap = _fill_gap(window, gap, pending)
            if gap:
                pending = window
            else:
                sequences.append(window)
    return sequences


def plan_balanced_steps(
    sequences: list[list[Piece]], max_tokens: int, ranks: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield single-tier steps of (rank, sequence) pairs, with at most ``max_tokens`` per rank.

    Attention does not cross piece boundaries, so a sequence's cost is the sum of its squared piece
    lengths. Each step takes sequences of similar cost and assigns them to ranks in snake order.
    """
    ordered = sorted(
        sequences, key=lambda seq: (_window_length(seq), sum(p.length**2 for p in seq))
    )
    rank_order = [*range(ranks), *reversed(range(ranks))]
    for size, group in groupby(reversed(ordered), _window_length):
        tier_sequences = list(group)
        per_step = ranks * (max_tokens // size)
        for start in range(0, len(tier_sequences), per_step):
            step = tier_sequences[start : start + per_step]
            yield [(rank_order[i % len(rank_order)], seq) for i, seq in enumerate(step)]


def _window_length(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _split_piece(piece: Piece, size: int) -> Iterator[Piece]:
    while piece.length > size:
        head, piece = piece.split(size)
        yield head
    yield piece


def _pack_best_fit(pieces: list[Piece], size: int) -> deque[list[Piece]]:
    """Pack sorted pieces with best-fit decreasing and return the windows, fullest first."""
    windows, gaps = [], []
    for piece in reversed(pieces):
        gap_idx = bisect_left(gaps, (piece.length,))
        if gap_idx == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_idx = gaps.pop(gap_idx)
        windows[window_idx].append(piece)
        insort(gaps, (gap - piece.length, window_idx))
    return deque(windows[window_idx] for _, window_idx in gaps)


def _fill_gap(window: list[Piece], gap: int, pending: list[Piece]) -> int:
    """Move the longest pending pieces that fit into the window and return the remaining gap."""
    while gap and pending:
        piece = pending.pop(max(bisect_left(pending, (gap + 1,)) - 1, 0))
        if piece.length > gap:
            piece, remainder = piece.split(gap)
            insort(pending, remainder)
        window.append(piece)
        gap -= piece.length
    return gap


def _tokenize_batches(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values across tasks, so the encoder's word cache is reused too.
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["definition"])
    for batch in slices(batches, limit=_ENCODE_BYTES):
        ids, bounds = state["encoder"].encode(Texts.of(batch["text"]))
        ids_with_eos = pack(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )
        # Copy the document ids, since a view would keep the batch's texts in memory.
        yield pa.record_batch(
            {"doc_id": pa.concat_arrays([batch["doc_id"]]), "ids": ids_with_eos}
        )


def _pack_partition(
    tokenizer: Broadcast,
    end_id: int,
    tiers: list[int],
    ranks: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    sequence_ids = count(base_id)
    step_ids = count(base_id)
    encoded = _tokenize_batches(tokenizer, end_id, batches)
    for pool in coalesce_batches(
        encoded, pool_tokens, lambda batch: batch["ids"].nbytes // 4
    ):
        ids, bounds = unpack(pool["ids"], "<u4")
        metadata, sequences = [], []
        plan = plan_sequences(np.diff(bounds).tolist(), tiers)
        for step, step_id in zip(plan_balanced_steps(plan, tiers[-1], ranks), step_ids):
            metadata += [
                (next(sequence_ids), _window_length(seq), step_id, rank)
                for rank, seq in step
            ]
            sequences += [seq for _, seq in step]
        columns = [
            *np.array(metadata).T.copy(),
            *_build_sequence_arrays(sequences, pool["doc_id"], ids, bounds),
        ]
        yield pa.record_batch(
            columns, ["sequence_id", "tier", "step", "rank", "ids", "pieces"]
        )


def _build_sequence_arrays(
    sequences: list[list[Piece]],
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    bounds: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Build the ``ids`` and ``pieces`` Arrow arrays, with one element per sequence."""
    lengths, rows, starts = np.array(
        [piece for seq in sequences for piece in seq]
    ).T.copy()
    seq_bounds = counts_to_offsets([len(seq) for seq in sequences])
    piece_bounds = counts_to_offsets(lengths)
    offsets = piece_bounds[:-1] - np.repeat(
        piece_bounds[seq_bounds[:-1]], np.diff(seq_bounds)
    )
    fields = [
        doc_ids.combine_chunks().take(rows),
        starts,
        lengths,
        np.diff(bounds)[rows],
        offsets,
    ]
    pieces = pa.ListArray.from_arrays(
        seq_bounds, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    )
    chunks = [
        ids[start : start + length]
        for start, length in zip(bounds[rows] + starts, lengths)
    ]
    return pack(np.concatenate(chunks), piece_bounds[seq_bounds]), pieces
