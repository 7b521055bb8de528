"""Hilbert curve indexing (J. Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, using `bits` bits per coordinate.

    Consecutive indices map to adjacent cells, so an index range covers a compact region.
    """
    axes = np.array(cells.T, dtype=np.int64, order="C")
    if len(axes) * bits > KEY_BITS:
        raise ValueError(
            f"{len(axes)} coordinates of {bits} bits do not fit into one key"
        )
    # From the highest bit down, rotate and reflect the lower bits into their sub-cube's frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level) & 1
    # The interleaved bits are the Gray code of the index; decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
