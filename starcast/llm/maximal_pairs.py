"""Find periodic runs in a sequence using maximal pairs (Gusfield, 1997; Brodal et al., 1999).

Two equal substrings form a maximal pair if both their preceding and their following symbols differ.
If they are adjacent or overlap, together they form a run that cannot be extended, with their
distance as its period. Suffixes that share their first `depth` symbols form an LCP interval of the
suffix array, and these intervals nest as a tree (Abouelhoda et al., 2004). Pairs of suffixes from
different children are right-maximal. During a bottom-up traversal, each interval groups its
positions into one list per preceding symbol, so pairs from different lists are also left-maximal.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import GOLDEN_GAMMA, span_mask, mix64, runs

# Maximum block size of a position list. Blocking means an insertion shifts only one block.
BLOCK_POSITIONS = 1024

_BlockedList = list[list[int]]
_last = itemgetter(-1)


class _LcpInterval(NamedTuple):
    """A contiguous range of tree `leaves`, with their sorted positions grouped by left symbol."""

    leaves: range
    classes: dict[int, _BlockedList]


def find_periodic_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a `(start, length, period)` row for each run, sorted by start and period.

    A run repeats its smallest period at least twice and has at least `min_length` symbols.
    Symbols must be non-negative.
    """
    symbols = np.append(symbols.astype(np.int64), -1)
    positions, depths = _partial_suffix_array(
        symbols, least_depth=(min_length + 1) // 2
    )

    # A run is also a maximal pair at every multiple of its period that fits in it twice.
    min_periods: dict[tuple[int, int], int] = {}
    leaves = positions.tolist(), symbols[positions - 1].tolist(), depths.tolist()
    for start, distance, depth in _find_close_pairs(*leaves):
        if distance + depth >= min_length:
            span = start, distance + depth
            min_periods[span] = min(distance, min_periods.get(span, distance))

    rows = np.array(
        [(*span, period) for span, period in min_periods.items()], np.int64
    ).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _partial_suffix_array(
    symbols: np.ndarray, least_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP values, limited to candidates for pairs of `least_depth`.

    Each LCP value is the length of the longest common prefix of a suffix and the next one, or 0 if
    that is less than `least_depth`.
    """
    starts = _find_repeated_windows(symbols[:-1], least_depth)
    if not len(starts):
        return starts, starts

    # Longer matches consist of repeated windows, so the remaining symbols need not be sorted.
    is_needed = span_mask(starts, starts + least_depth + 1, len(symbols))
    is_needed[-1] = True
    compacted_starts = np.cumsum(is_needed)[starts] - 1
    ranks_by_level = _prefix_doubling_ranks(symbols[is_needed])
    order = np.argsort(ranks_by_level[-1][compacted_starts])
    positions = starts[order]
    depths = np.append(_compute_lcp(ranks_by_level, compacted_starts[order]), 0)
    depths[depths < least_depth] = 0

    group_starts, group_sizes = runs(np.cumsum(np.roll(depths, 1) == 0))
    left_symbols = symbols[positions - 1]
    is_left_diverse = np.minimum.reduceat(
        left_symbols, group_starts
    ) < np.maximum.reduceat(left_symbols, group_starts)
    is_candidate = is_left_diverse.repeat(group_sizes)
    return positions[is_candidate], depths[is_candidate]


def _find_repeated_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the starts of all repeated windows. Hash collisions may add a few false positives."""
    num_windows = max(len(symbols) - width + 1, 0)
    symbol_hashes = mix64(symbols.view(np.uint64))
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes + symbol_hashes[offset : offset + num_windows]
        ) * GOLDEN_GAMMA
    keys = np.sort(window_hashes >> 32 << 32 | np.arange(num_windows, dtype=np.uint64))
    _, group_sizes = runs(keys >> 32)
    return (keys[(group_sizes > 1).repeat(group_sizes)] & 2**32 - 1).view(np.int64)


def _prefix_doubling_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank the suffixes by their first 1, 2, 4, ... symbols until all ranks are distinct."""
    ranks_by_level, keys = [], symbols
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        step = 2 ** len(ranks_by_level)
        ranks_by_level.append(ranks.astype(np.int32))
        if len(unique_keys) == len(symbols):
            return ranks_by_level
        keys = ranks << 32
        keys[:-step] += ranks[step:]


def _compute_lcp(ranks_by_level: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(suffixes) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * 2**level
    return lcp


def _find_close_pairs(
    positions: list[int], left_symbols: list[int], depths: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, distance, depth)` for adjacent or overlapping maximal pairs.

    The output always includes each run's closest pair.
    """
    leaf_by_position = {position: leaf for leaf, position in enumerate(positions)}

    def find_candidates(
        position: int, left: int, interval: _LcpInterval, depth: int
    ) -> Iterator[int]:
        if len(interval.classes) > 2 * depth:
            # Scanning the positions within `depth` is cheaper than searching every list.
            for other in range(position - depth, position + depth + 1):
                if (
                    leaf := leaf_by_position.get(other, -1)
                ) in interval.leaves and left_symbols[leaf] != left:
                    yield other
            return
        for other_left, other_blocks in interval.classes.items():
            if other_left != left:
                # Nearest neighbors suffice: an occurrence in between would imply a smaller period.
                yield from _predecessor_and_successor(other_blocks, position)

    stack: list[tuple[int, _LcpInterval]] = []
    for leaf, next_depth in enumerate(depths):
        child = _LcpInterval(
            range(leaf, leaf + 1), {left_symbols[leaf]: [[positions[leaf]]]}
        )
        while stack and stack[-1][0] >= next_depth:
            depth, parent = stack.pop()
            smaller, larger = sorted(
                (child, parent), key=lambda interval: len(interval.leaves)
            )
            to_merge = [
                (left, pos)
                for left, blocks in smaller.classes.items()
                for pos in chain(*blocks)
            ]
            for left, position in to_merge:
                for other in find_candidates(position, left, larger, depth):
                    if abs(other - position) <= depth:
                        yield min(position, other), abs(other - position), depth
            for left, position in to_merge:
                _insert_position(larger.classes.setdefault(left, [[]]), position)
            child = _LcpInterval(range(parent.leaves.start, leaf + 1), larger.classes)
        if next_depth:
            stack.append((next_depth, child))


def _find_block(blocks: _BlockedList, position: int) -> int:
    return bisect_left(blocks, position, hi=len(blocks) - 1, key=_last)


def _predecessor_and_successor(blocks: _BlockedList, position: int) -> list[int]:
    """Return the nearest entries below and above `position`, which must not be in `blocks`."""
    block_index = _find_block(blocks, position)
    offset = bisect_left(blocks[block_index], position)
    if block_index and not offset:
        return [blocks[block_index - 1][-1], blocks[block_index][0]]
    return blocks[block_index][max(offset - 1, 0) : offset + 1]


def _insert_position(blocks: _BlockedList, position: int) -> None:
    block_index = _find_block(blocks, position)
    insort(block := blocks[block_index], position)
    if len(block) > BLOCK_POSITIONS:
        blocks[block_index : block_index + 1] = (
            block[: len(block) // 2],
            block[len(block) // 2 :],
        )
