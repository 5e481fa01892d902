"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each element has one Poisson process per weight level, and an element of weight `w` contributes the
points of its lowest `w` levels. Each point is assigned to a random signature slot, and each slot
stores its earliest arrival time. The probability that two bags match in a slot is exactly their
weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights.

Rather than being simulated individually, levels are grouped into tiers (1, 2, 3-4, 5-8 and so on)
with one process per tier, whose points are assigned uniformly to its levels. A process stops once
it passes the maximum time in the signature, so most elements of a large bag need only one point.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from starcast.llm.words import split_words

STRIP = 2**11


class Bags(NamedTuple):
    """A batch of bags: their distinct `elements`, sorted within each bag, and total weights."""

    elements: np.ndarray
    weights: np.ndarray
    bag: np.ndarray
    totals: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Return one hash per unit of weight, so that set overlap equals multiset overlap."""
        occurrence_idx = concat_ranges(0, self.weights).view(np.uint64)
        return (
            self.elements.repeat(self.weights) + occurrence_idx * GOLDEN_GAMMA
        ).view(np.int64)


def build_shingle_bags(texts: pa.Array, size: int) -> Bags:
    """Hash each text's lowercased `size`-word shingles. A shorter text yields a single shingle."""
    words, lengths = split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(lengths, size)
    word_hashes = np.insert(
        hash_strings(words), np.cumsum(lengths).repeat(padded_lengths - lengths), 0
    )
    rolling_hashes = np.zeros(len(word_hashes) - size + 1, np.uint64)
    for offset in range(size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + word_hashes[offset:][: len(rolling_hashes)]
        )

    totals = np.where(lengths > 0, padded_lengths - size + 1, 0)
    shingles = mix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], totals)]
    )
    for text_shingles in np.split(shingles, np.cumsum(totals)):
        text_shingles.sort()
    bag_idx = parent_indices(totals)
    run_starts, weights = runs(shingles, bag_idx)
    return Bags(shingles[run_starts], weights, bag_idx[run_starts], totals)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one row of `num_slots` arrival times per bag. An empty bag's times are infinite."""
    tier_counts = np.frexp(bags.weights - 1)[1] + 1
    tier = concat_ranges(0, tier_counts)
    levels_below = (1 << tier) >> 1
    tier_size = np.maximum(levels_below, 1)
    residual_weight = bags.weights.repeat(tier_counts) - levels_below
    bag_idx = bags.bag.repeat(tier_counts)
    seed = mix64(bags.elements.repeat(tier_counts) + tier.view(np.uint64))
    time = np.zeros(len(tier))

    signatures = np.full((len(bags.totals), num_slots), np.inf)
    num_drawn = 0
    while len(time):
        # Active processes draw points in growing batches, on the same schedule for every bag.
        counters = np.arange(
            num_drawn, num_drawn := num_drawn + 1 + num_drawn // 2, dtype=np.uint64
        )
        random_bits = mix64(seed + counters[:, None] * GOLDEN_GAMMA)
        arrival_times = (
            time
            + np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0)
            / tier_size
        )
        time = arrival_times[-1].copy()

        partial_tiers = np.flatnonzero(residual_weight < tier_size)
        level = (
            mix64(random_bits[:, partial_tiers]).view(np.int64)
            & tier_size[partial_tiers] - 1
        )
        arrival_times[:, partial_tiers] += np.where(
            level < residual_weight[partial_tiers], 0, np.inf
        )
        slot = (random_bits & 2**24 - 1).view(np.int64) * num_slots >> 24
        np.minimum.at(
            signatures.ravel(),
            (bag_idx * num_slots + slot).ravel(),
            arrival_times.ravel(),
        )

        active = np.flatnonzero(time < signatures.max(axis=1)[bag_idx])
        seed, time, tier_size, residual_weight, bag_idx = (
            x[active] for x in (seed, time, tier_size, residual_weight, bag_idx)
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per band. Bags share a key when all slots in that band match."""
    banded_hashes = mix64(signatures.view(np.uint64)).reshape(
        len(signatures), num_bands, -1
    )
    return (banded_hashes.sum(axis=2) + np.arange(num_bands, dtype=np.uint64)).view(
        np.int64
    )


def overlaps(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Compute the exact intersection size of every bag on one side with every bag on the other.

    Each side is a tuple of its bags' `occurrences` and totals. The hashes common to both sides form
    the columns of two binary indicator matrices, which are multiplied `STRIP` columns at a time.
    """
    shared_hashes = np.intersect1d(*[hashes for hashes, _ in sides])
    sparse_matrices = []
    for hashes, totals in sides:
        shared_idx = np.flatnonzero(np.isin(hashes, shared_hashes))
        shared_idx = shared_idx[np.argsort(hashes[shared_idx])]
        sparse_matrices.append(
            (
                len(totals),
                parent_indices(totals)[shared_idx],
                np.searchsorted(shared_hashes, hashes[shared_idx]),
            )
        )

    def build_dense_block(
        start: int, num_bags: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        block_slice = slice(*np.searchsorted(columns, [start, start + STRIP]))
        matrix = np.zeros(
            (num_bags, min(STRIP, len(shared_hashes) - start)), np.float32
        )
        matrix[rows[block_slice], columns[block_slice] - start] = 1
        return matrix

    overlap_counts = np.zeros([len(totals) for _, totals in sides])
    for start in range(0, len(shared_hashes), STRIP):
        overlap_counts += (
            build_dense_block(start, *sparse_matrices[0])
            @ build_dense_block(start, *sparse_matrices[1]).T
        )
    return overlap_counts
