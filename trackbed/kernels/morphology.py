"""Morphological openings of one block of a height grid."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def erode(heights: np.ndarray, radius: int) -> np.ndarray:
    """Apply a square minimum filter with the given ``radius`` in cells. NaN cells are ignored and remain NaN."""
    eroded = heights
    for _ in range(2):
        padded = np.pad(eroded, ((radius, radius), (0, 0)), constant_values=np.nan)
        eroded = np.fmin.reduce(
            [padded[shift : shift + len(eroded)] for shift in range(2 * radius + 1)]
        ).T
    return np.where(np.isnan(heights), np.nan, eroded)


def make_block_opener(radii: Sequence[int]) -> Callable[[pa.Table], pa.Table]:
    """Return a function that applies successive openings to a block and stores each result in ``levels``.

    Halo cells contribute their heights but are excluded from the output.
    """

    def apply_openings(cells: pa.Table) -> pa.Table:
        grid_index = tuple(
            index - index.min()
            for index in (cells[name].to_numpy() for name in ("cx", "cy"))
        )
        heights = np.full([index.max() + 1 for index in grid_index], np.nan)
        levels = []
        heights[grid_index] = cells["z"].to_numpy()
        for radius in radii:
            heights = -erode(-erode(heights, radius), radius)
            levels.append(heights[grid_index])
        offsets = len(radii) * np.arange(len(cells) + 1, dtype=np.int32)
        opened = cells.append_column(
            "levels", pa.ListArray.from_arrays(offsets, np.stack(levels, 1).ravel())
        )
        return opened.filter(cells["is_own"]).select(
            ["sheet_id", "cx", "cy", "size", "levels"]
        )

    return apply_openings
