"""Places of grid cells along a Hilbert curve, for many cells at once."""

from __future__ import annotations

import numpy as np


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` along the curve through a grid of 2 ** ``bits`` cells a side.

    Cells next to each other on the curve are neighbours in the grid.  The
    number of columns times ``bits`` may be 63 at most.  Works from the
    coarsest halving of the grid to the finest: each halving mirrors the finer
    digits of one axis or swaps them between two, which keeps the curve whole
    (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    places = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | ((axis ^ turned) >> level) & 1
    return places
