"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths stored in a separate stream.

A value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for each of four values, the
first in its lowest two bits. See Lemire, Kurz and Rupp, "Stream VByte" (Information Processing Letters, 2018).
"""

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import lengths_to_offsets, pack_arrays, unpack_arrays

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables indexed by control byte: which of the 16 bytes of its four values are stored, and how many.
_STORED_BYTE_MASKS = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _SHIFTS) & 3)[:, :, None]
).reshape(256, 16)
_STORED_BYTE_COUNTS = _STORED_BYTE_MASKS.sum(axis=1)


def encode(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode each concatenated sequence as control bytes and data bytes, zero-padded to a multiple of four values."""
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(np.cumsum(lengths), -lengths % 4), 0
    )
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = padded.view(np.uint8).take(_stored_byte_indices(control))
    offsets = lengths_to_offsets((lengths + 3) // 4)
    return pack_arrays(control, offsets), pack_arrays(
        data, lengths_to_offsets(_STORED_BYTE_COUNTS.take(control))[offsets]
    )


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode all sequences into one concatenated array."""
    control_bytes = unpack_arrays(control, np.uint8)
    decoded_bytes = np.zeros(16 * len(control_bytes), np.uint8)
    decoded_bytes[_stored_byte_indices(control_bytes)] = unpack_arrays(data, np.uint8)
    padding_offsets = np.repeat(np.cumsum(lengths), -lengths % 4)
    return np.delete(
        decoded_bytes.view("<u4"), padding_offsets + np.arange(len(padding_offsets))
    )


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
