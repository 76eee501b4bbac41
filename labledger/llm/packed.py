"""Compact binary encodings for lists of unsigned integers.

Per-row shuffle overhead far exceeds the few bytes of a hash or a count, so lists are packed into
a single binary value. Both encodings remain decodable after values are concatenated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from labledger.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

KEY_BITS = 48

_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])


def pack_keys(hashes: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack the low ``KEY_BITS`` of each hash into one value, or one per range in ``offsets``."""
    keys = np.empty(len(hashes), _KEY_DTYPE)
    keys["low"], keys["high"] = hashes, hashes >> 32
    offsets = np.array([0, len(keys)]) if offsets is None else offsets
    return to_binary_array(keys.view(np.uint8), offsets * _KEY_DTYPE.itemsize)


def unpack_keys(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    keys = flatten_bytes(values)[0].view(_KEY_DTYPE)
    return keys["high"].astype(np.uint64) << 32 | keys["low"]


def encode_varints(numbers: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode mostly small integers as varints: seven data bits and a continuation bit per byte."""
    widths = np.ones(len(numbers), np.int8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = numbers
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary_array(data, byte_offsets[[0, -1] if offsets is None else offsets])


def decode_varints(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = flatten_bytes(values)[0]
    positions = np.flatnonzero(data < 128)
    numbers = data[positions].astype(np.int64)
    pending_idx = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        positions = positions[has_more] - 1
        pending_idx = pending_idx[has_more]
        numbers[pending_idx] = numbers[pending_idx] << 7 | data[positions] & 127
    return numbers
