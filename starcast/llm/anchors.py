"""Segment texts by winnowing, so identical byte windows share a key (Schleimer et al., 2003).

A window's anchor (its minimizer) is the `ANCHOR_BYTES`-byte substring with the lowest hash, the
leftmost on a tie, so it depends only on the window's content. Consecutive windows with the same
anchor form a segment, which is keyed by the anchor's hash.
"""

from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    runs,
)

ANCHOR_BYTES = 32

# Windows are processed in blocks small enough to fit in the CPU cache.
BLOCK_SIZE = 2**14


class Segments(NamedTuple):
    """Parallel arrays with each segment's text index, first window's offset in the concatenated
    texts, window count, anchor offset within the first window, and key."""

    text: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def build_segments(data: np.ndarray, lengths: np.ndarray, window_size: int) -> Segments:
    """Build segments that cover every window of every text exactly once."""
    words = sliding_uint64(data)
    num_windows = max(len(data) - window_size + 1, 0)
    blocks = [
        _find_anchor_changes(
            words, block_start, min(BLOCK_SIZE, num_windows - block_start), window_size
        )
        for block_start in range(0, num_windows, BLOCK_SIZE)
    ]
    starts, anchors = np.concatenate([np.empty((2, 0), np.int64), *blocks], axis=1)
    run_starts, _ = runs(anchors)
    starts, anchors = starts[run_starts], anchors[run_starts]

    # Keep only the windows that lie entirely within the text containing their anchor.
    offsets = lengths_to_offsets(lengths)
    text_idx = np.searchsorted(offsets, anchors, "right") - 1
    stops = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_idx + 1] - window_size + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    text_idx, starts, stops, anchors = (
        arr[starts < stops] for arr in (text_idx, starts, stops, anchors)
    )

    keys = np.zeros(len(anchors), np.uint64)
    for byte_offset in range(0, ANCHOR_BYTES, 8):
        keys = mix64(keys + words[anchors + byte_offset])
    return Segments(
        text_idx, starts, stops - starts, anchors - starts, keys.view(np.int64)
    )


def _find_anchor_changes(
    words: np.ndarray, start: int, num_windows: int, window_size: int
) -> np.ndarray:
    """Return the window offset and anchor offset of each anchor change in a block of windows."""
    num_candidates = window_size - ANCHOR_BYTES + 1
    hashes = words[start : start + num_windows + window_size - 8] * GOLDEN_GAMMA
    for shift, multiplier in zip((8, 16), MIX_MULTIPLIERS):
        hashes = (
            hashes[:-shift] + (hashes[shift:] ^ hashes[shift:] >> 29)
        ) * multiplier

    # Pack the position into the low bits, so the minimum also gives the argmin (leftmost on ties).
    position_mask = np.uint64(2 ** (BLOCK_SIZE + window_size).bit_length() - 1)
    min_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    changes, _ = runs(min_hashes)
    return start + np.stack(
        [changes, (min_hashes[changes] & position_mask).view(np.int64)]
    )
