"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import groupby


def common_blocks(old: Sequence[int], new: Sequence[int]) -> list[range]:
    """Return the maximal index ranges in ``new`` that align with consecutive indices in ``old``."""
    runs = groupby(
        enumerate(align(old, new)), lambda x: (x[1][0] - x[0], x[1][1] - x[0])
    )
    index_runs = ([new_idx for _, (_, new_idx) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in index_runs]


def align(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (old, new) index pairs of matching items, increasing in both sequences."""
    pairs, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        i, old_end, j, new_end = gaps.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            pairs.append((old_end, new_end))
        old_unique, new_unique = _unique_positions(old, i, old_end), _unique_positions(
            new, j, new_end
        )
        anchors = _longest_increasing_subsequence(
            [
                (idx, new_unique[key])
                for key, idx in old_unique.items()
                if key in new_unique
            ]
        )
        if anchors:
            pairs += anchors
            for old_idx, new_idx in [*anchors, (old_end, new_end)]:
                if i < old_idx and j < new_idx:
                    gaps.append((i, old_idx, j, new_idx))
                i, j = old_idx + 1, new_idx + 1
    return sorted(pairs)


def _unique_positions(items: Sequence[int], start: int, end: int) -> dict[int, int]:
    counts = Counter(items[start:end])
    return {items[idx]: idx for idx in range(start, end) if counts[items[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
