"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths in a separate control stream.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each integer is stored as its one to
four low bytes in the data stream, and one control byte holds the lengths of four integers, two bits
each, starting from the lowest bits. The next integer can be located without inspecting any data byte.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of the bytes stored, out of the 16 bytes of its four integers.
_BYTE_MASK_TABLE = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None]) & 3
).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control and data bytes. The last group of four is zero-padded."""
    groups = np.zeros((count_control_bytes(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = length_codes @ (np.uint8(1) << _SHIFTS)
    return (
        control.tobytes(),
        groups.view(np.uint8).ravel().compress(_get_byte_mask(control)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    byte_positions = np.flatnonzero(_get_byte_mask(np.frombuffer(control, np.uint8)))
    if len(control) != count_control_bytes(count) or len(byte_positions) != len(data):
        raise ValueError("the control bytes do not describe the data")
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[byte_positions] = np.frombuffer(data, np.uint8)
    return values[:count]


def _get_byte_mask(control: np.ndarray) -> np.ndarray:
    return _BYTE_MASK_TABLE.take(control, axis=0).ravel()
