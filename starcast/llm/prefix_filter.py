"""Similarity join of two lists of shingle bags within a task, using prefix filtering.

Shingles that occur in exactly the same bags, such as those around one value of a template field,
are merged into a single weighted *atom*. Each bag's atoms are sorted rarest first. For two similar
bags, the weight that can precede their second common atom is bounded (Wang et al., 2012), so
candidates are generated by joining on pairs of prefix atoms, and only those candidates are
verified. The filter has no false negatives.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_slices,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    sums,
)
from starcast.llm.bagminhash import overlaps

# With fewer bags on either side, a matrix product is cheaper than sorting the atoms.
MIN_FILTERED_BAGS = 32

# Number of atom lookups per verification batch.
LOOKUPS = 2**20

# The concatenated shingle hashes of all bags, and the size of each bag.
Side = tuple[np.ndarray, np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]


class _Atoms(NamedTuple):
    """Sparse bag-by-atom matrix of `weights`, indexed by sorted `cells` (`bag << 32 | atom`)."""

    cells: np.ndarray
    weights: np.ndarray
    per_bag: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bag_sizes: np.ndarray) -> Self:
        bag_ids = parent_indices(bag_sizes)
        _, shingle_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        bag_set_hashes = np.zeros(len(frequencies), np.uint64)
        np.add.at(
            bag_set_hashes,
            shingle_ids,
            mix64((bag_ids + 1).view(np.uint64) * GOLDEN_GAMMA),
        )
        order = np.lexsort((bag_set_hashes, frequencies))
        atom_ids = np.empty(len(frequencies), np.int64)
        atom_ids[order] = parent_indices(runs(bag_set_hashes[order])[1])
        cells, weights = np.unique(
            bag_ids << 32 | atom_ids[shingle_ids], return_counts=True
        )
        return cls(cells, weights, np.bincount(cells >> 32, minlength=len(bag_sizes)))


def close_pairs(
    left: Side,
    right: Side,
    wanted: np.ndarray,
    threshold: float,
    meets_threshold: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Pairs:
    """Return the row and column indices of the pairs in the `wanted` mask that meet the threshold.

    `meets_threshold` receives each pair's overlap and combined bag size. Falls back to a matrix
    product over all pairs if filtering would take more steps than there are pairs.
    """
    if min(wanted.shape) >= MIN_FILTERED_BAGS:
        hashes, bag_sizes = map(np.concatenate, zip(left, right))
        atoms = _Atoms.of(hashes, bag_sizes)
        num_left = len(wanted)
        if candidates := _find_prefix_candidates(
            atoms, bag_sizes, num_left, threshold, wanted.size
        ):
            a, b, max_overlap = candidates
            should_verify = wanted[a, b - num_left] & meets_threshold(
                max_overlap, bag_sizes[a] + bag_sizes[b]
            )
            a, b = np.divmod(np.unique((a << 32 | b)[should_verify]), 2**32)
            is_match = meets_threshold(
                _verify(atoms, a, b), bag_sizes[a] + bag_sizes[b]
            )
            return a[is_match], b[is_match] - num_left
    return np.nonzero(
        wanted & meets_threshold(overlaps(left, right), left[1][:, None] + right[1])
    )


def _find_prefix_candidates(
    atoms: _Atoms, bag_sizes: np.ndarray, num_left: int, threshold: float, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the left bag index, right bag index and overlap upper bound of each candidate pair.

    The first `num_left` bags form the left side. The bound assumes that the two bags share no rarer
    atom. Returns None if the number of join keys or candidates would exceed `limit`.
    """
    (bag_ids, atom_ids), weights = np.divmod(atoms.cells, 2**32), atoms.weights
    weight_offsets = lengths_to_offsets(weights)[:-1]
    weight_before = weight_offsets - lengths_to_offsets(bag_sizes)[bag_ids]
    skip_budget = (
        np.floor(bag_sizes * (1 - threshold) + 1e-6).astype(np.int64)[bag_ids]
        - weight_before
    )

    # An atom with enough weight to be the only common atom is paired with itself.
    prefix = np.flatnonzero(skip_budget >= 0)
    starts = (
        prefix + (bag_sizes[bag_ids] - weight_before - weights > skip_budget)[prefix]
    )
    stops = np.searchsorted(
        weight_offsets, (weight_offsets + weights + skip_budget)[prefix], "right"
    )
    counts = np.minimum(stops, np.cumsum(atoms.per_bag)[bag_ids[prefix]]) - starts
    if counts.sum() > limit:
        return None
    first = prefix.repeat(counts)
    second = concat_ranges(starts, counts)
    join_keys = atom_ids[first] << 32 | atom_ids[second]
    max_overlap = bag_sizes[bag_ids[first]] - np.maximum(
        weight_before[second] - weights[first], weight_before[first]
    )

    num_left_keys = np.searchsorted(bag_ids[first], num_left)
    right_order = num_left_keys + np.argsort(join_keys[num_left_keys:])
    low, high = (
        np.searchsorted(join_keys[right_order], join_keys[:num_left_keys], side)
        for side in ("left", "right")
    )
    if (high - low).sum() > limit:
        return None
    left_idx = parent_indices(high - low)
    right_idx = right_order[concat_ranges(low, high - low)]
    return (
        bag_ids[first[left_idx]],
        bag_ids[first[right_idx]],
        np.minimum(max_overlap[left_idx], max_overlap[right_idx]),
    )


def _verify(atoms: _Atoms, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the exact overlap of each pair of bags."""
    pair_overlaps = np.zeros(len(a), np.int64)
    starts = lengths_to_offsets(atoms.per_bag)
    lengths = atoms.per_bag[a]
    for chunk in chunk_slices(lengths, LOOKUPS):
        left_idx = concat_ranges(starts[a[chunk]], lengths[chunk])
        probe_keys = (
            b[chunk].repeat(lengths[chunk]) << 32 | atoms.cells[left_idx] % 2**32
        )
        is_shared = (
            atoms.cells.take(np.searchsorted(atoms.cells, probe_keys), mode="clip")
            == probe_keys
        )
        pair_overlaps[chunk] = sums(atoms.weights[left_idx] * is_shared, lengths[chunk])
    return pair_overlaps
