"""Non-recursive suffix array construction (GSACA; Baier, 2016), vectorized over many short texts.

Phase one groups the suffixes by their longest Lyndon prefix. It starts with one group per first
byte and processes the groups in descending order. By the time a group is processed its prefix is
complete, and each member points to its previous smaller suffix, whose own prefix is extended by
it. Phase two processes the groups in ascending order and sorts each by the suffixes that follow its
prefix, which belong to lower groups and are therefore already ranked.

Each text has its own groups and all texts advance in lockstep, so a step takes only a few array
operations. The number of steps equals the largest number of groups in any one text.
"""

from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges, runs


class _GroupStep(NamedTuple):
    """The members of one group per text. Each suffix is the prefix `repeats` times, then `rest`."""

    members: np.ndarray
    first_slots: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text, concatenated in text order, as positions in `data`."""
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    offsets = lengths_to_offsets(lengths)
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    groups = _SuffixGroups(symbols + 257 * parent_indices(np.append(lengths + 1, 1)))

    ranks = _rank_within_groups(_build_lyndon_groups(groups, sentinels), len(symbols))
    is_byte = symbols > 0
    order = np.empty(len(symbols), np.int64)
    order[ranks[is_byte]] = np.arange(len(data))
    return order[is_byte]


class _SuffixGroups:
    """Suffix positions in ordered groups. A group is a range of slots, identified by its first slot.

    A group's member list is written once, on creation. Deletion is lazy: positions that move to
    another group stay in the list and are filtered out using `group_of`.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.group_of, self.ending_at = np.empty((2, size), np.int32)
        self._size, self._list_start, self._list_length = np.empty((3, size), np.int32)
        self._lists = np.empty(2 * size, np.int64)
        self._listed = 0

        sorted_symbols, positions = np.divmod(
            np.sort(symbols * size + np.arange(size)), size
        )
        self._make(positions, *runs(sorted_symbols))

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in these groups in ascending order, and the group of each."""
        lengths = self._list_length[groups]
        positions = self._lists[concat_ranges(self._list_start[groups], lengths)]
        group_ids = groups.repeat(lengths)
        is_member = self.group_of[positions] == group_ids
        return positions[is_member], group_ids[is_member]

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Move positions to new groups directly above their current one, by ascending `repeats`."""
        old_groups = self.group_of[positions].astype(np.int64)
        order = np.argsort(old_groups << 32 | repeats, kind="stable")
        positions = positions[order]
        old_groups = old_groups[order]
        repeats = repeats[order]

        run_starts, n_moved = runs(old_groups)
        source_groups = old_groups[run_starts]
        n_remaining = self._size[source_groups] - n_moved
        self._size[source_groups] = n_remaining
        self.ending_at[source_groups + np.maximum(n_remaining - 1, 0)] = source_groups

        run_starts, sizes = runs(old_groups, repeats)
        self._make(
            positions,
            concat_ranges(source_groups + n_remaining, n_moved)[run_starts],
            sizes,
        )

    def _make(
        self, positions: np.ndarray, groups: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.group_of[positions] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + lengths_to_offsets(sizes)[:-1]
        self._lists[self._listed :][: len(positions)] = positions
        self._listed += len(positions)


def _build_lyndon_groups(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_GroupStep]:
    """Phase one: group suffixes by Lyndon prefix and return the groups in descending order.

    Unprocessed positions are kept in a doubly linked list. A member's predecessor in the list is
    either another member, if the prefix repeats, or its previous smaller suffix.
    """
    prev_pos = np.arange(-1, sentinels[-1])
    next_pos = np.arange(1, sentinels[-1] + 2)
    top_slots = sentinels[1:] - 1
    sentinel_slots = sentinels[:-1]
    steps = []
    while (is_active := top_slots > sentinel_slots).any():
        top_slots = top_slots[is_active]
        sentinel_slots = sentinel_slots[is_active]
        top_groups = groups.ending_at[top_slots].astype(np.int64)
        members, first_slots = groups.members(top_groups)

        predecessors = prev_pos[members]
        bounds = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1], [True]])
        )
        repeats = bounds[1:] - bounds[:-1]
        prev_smaller = predecessors[bounds[:-1]]
        rest = next_pos[members[bounds[1:] - 1]]
        next_pos[prev_smaller], prev_pos[rest] = rest, prev_smaller
        groups.promote(prev_smaller, repeats)

        remaining_repeats = bounds[1:].repeat(repeats) - np.arange(len(members))
        steps.append(
            _GroupStep(members, first_slots, remaining_repeats, rest.repeat(repeats))
        )
        top_slots = top_groups - 1
    return steps


def _rank_within_groups(steps: list[_GroupStep], size: int) -> np.ndarray:
    """Phase two: return the rank of every suffix. Sentinels keep rank 0, below all others."""
    ranks = np.zeros(size, np.int64)
    for step in reversed(steps):
        group_starts, sizes = runs(step.first_slots)
        # A prefix's repeat count never exceeds its group's size, so the keys preserve group order.
        sort_keys = (step.first_slots + step.repeats) * size + ranks[step.rest]
        order = np.argsort(sort_keys, kind="stable")
        ranks[step.members[order]] = concat_ranges(
            step.first_slots[group_starts], sizes
        )
    return ranks
