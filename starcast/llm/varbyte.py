"""Stream VByte (Lemire et al., 2018): variable-length integer coding with separate control bytes.

Each 32-bit value is stored as one to four little-endian data bytes. A control byte describes four
values, using two bits each (byte length minus one), least significant bits first. Every sequence
starts on a new control byte so that it can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import lengths_to_offsets, concat_ranges, sums

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables indexed by control byte: the byte widths of its four values, a mask of which of
# their 16 bytes are stored, and the total number of stored bytes.
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _WIDTHS.sum(axis=1)


class EncodedStreams(NamedTuple):
    """The control and data byte streams, with the byte length of each sequence in both."""

    control: np.ndarray
    control_lengths: np.ndarray
    data: np.ndarray
    data_lengths: np.ndarray


def encode(values: np.ndarray, lengths: np.ndarray) -> EncodedStreams:
    """Encode sequences of unsigned integers, zero-padding each to a multiple of four values."""
    control_lengths = (lengths + 3) // 4
    padded = np.zeros(4 * control_lengths.sum(), "<u4")
    padded[_non_padding_mask(lengths)] = values
    width_codes = sum((padded >= 2**bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(width_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = padded.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    return EncodedStreams(
        control, control_lengths, data, sums(_DATA_BYTES[control], control_lengths)
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode sequences of the given lengths into one flat array."""
    byte_positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data) or len(control) != ((lengths + 3) // 4).sum():
        raise ValueError(
            "The control bytes do not match the data bytes or the lengths."
        )
    padded = np.zeros(16 * len(control), np.uint8)
    padded[byte_positions] = data
    return padded.view("<u4")[_non_padding_mask(lengths)]


def _non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask over the padded sequences that is True for values and False for padding."""
    pad_lengths = -lengths % 4
    offsets = lengths_to_offsets(lengths + pad_lengths)
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(offsets[1:] - pad_lengths, pad_lengths)] = False
    return mask
