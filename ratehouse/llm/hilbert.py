"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with coordinates in ``range(2 ** bits)``.

    Cells with consecutive indices share a face. The coordinates may use at most 63 bits in total.
    """
    axes = np.array(cells.T, np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a Hilbert key holds at most 63 bits")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
