"""NumPy and Arrow helpers for code that runs on executors.

Variable-length sequences, such as the words of a batch of texts, are stored as ragged arrays: one
flat array of concatenated values and one array of sequence lengths.
"""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=-1
    )
    totals = np.zeros((*values.shape[:-1], len(lengths)), non_empty_sums.dtype)
    totals[..., non_empty] = non_empty_sums
    return totals


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any span. Spans may overlap."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def limit_batch_bytes(
    batches: Batches, column: str, max_bytes: int, per_row: int = 16
) -> Batches:
    """Split batches to fit `max_bytes` of `column`, counting `per_row` overhead bytes per row."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[column]).to_numpy() + per_row, max_bytes
        ):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the lengths of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of numeric lists. Null lists count as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def prefix_sort_keys(strings: pa.Array) -> np.ndarray:
    """Return integer sort keys that order strings by their first eight bytes."""
    data, lengths = flatten_bytes(strings)
    prefixes = sliding_uint64(data)[lengths_to_offsets(lengths)[:-1]]
    return (prefixes & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]).byteswap()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash over all bytes of each string."""
    data, lengths = flatten_bytes(strings)
    block_counts = (lengths + 7) // 8
    byte_offsets = 8 * concat_ranges(0, block_counts)
    values = sliding_uint64(data)[
        np.repeat(lengths_to_offsets(lengths)[:-1], block_counts) + byte_offsets
    ]
    values &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, block_counts) - byte_offsets, 8)
    ]
    block_hashes = mix64(values + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
    return mix64(sums(block_hashes, block_counts) + lengths.view(np.uint64))
