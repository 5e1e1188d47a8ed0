"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in separate control bytes.

Each integer is stored as its one to four significant bytes in little-endian order. A control byte packs
``length - 1`` for four integers into two bits each, least significant bits first. Because lengths and data are
separate, one table lookup per control byte locates all data bytes without looping over the integers
(Lemire, Kurz and Rupp, 2018).
"""

from __future__ import annotations

import numpy as np

_CONTROL_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables indexed by control byte: the lengths of its four integers, and which of their 16 bytes are stored.
_BYTE_LENGTHS = (np.arange(256)[:, None] >> _CONTROL_SHIFTS & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    extra_bytes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    return control, groups.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the control and data bytes."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return unpacked.view("<u4")[:count]
