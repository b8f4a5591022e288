"""Interpolation of missing cells in one block of an elevation grid."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import cut_tiles

# Per quadrant: (column step, minimum column offset, row step, minimum row offset).
_QUADRANTS = ((1, 1, 1, 0), (-1, 0, 1, 1), (-1, 1, -1, 0), (1, 0, -1, 1))


def make_block_filler(
    radius: int, tile_size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that builds a block's filled tiles from the measured cells in the block and its halo."""

    def fill_block(blocks: pa.Table, cells: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        rows = cells["grid_row"].to_numpy() - block["first_row"]
        cols = cells["grid_col"].to_numpy() - block["first_col"]
        pad_top = -rows.min(initial=0)
        pad_left = -cols.min(initial=0)
        shape = (
            pad_top + rows.max(initial=block["n_rows"] - 1) + 1,
            pad_left + cols.max(initial=block["n_cols"] - 1) + 1,
        )
        grid = np.full(shape, np.nan)
        grid[rows + pad_top, cols + pad_left] = cells["z"].to_numpy()

        window = slice(pad_top, pad_top + block["n_rows"]), slice(
            pad_left, pad_left + block["n_cols"]
        )
        elevations = fill_holes(grid, window, radius)
        is_filled = np.isnan(grid[window]) & ~np.isnan(elevations)
        tiles = cut_tiles(
            elevations,
            tile_size,
            block["first_row"],
            block["first_col"],
            filled=is_filled,
        )
        return pa.table(
            {"sheet_id": pa.repeat(block["sheet_id"], len(tiles["width"])), **tiles}
        )

    return fill_block


def fill_holes(
    grid: np.ndarray, window: tuple[slice, slice], radius: int
) -> np.ndarray:
    """Return a ``window`` of ``grid`` with NaNs filled by inverse distance weighting of the nearest value per quadrant."""
    elevations = grid[window].copy()
    is_missing = np.isnan(elevations)
    is_measured = ~np.isnan(grid)
    if not is_missing.any() or not is_measured.any():
        return elevations
    weighted_sum, total_weight = np.zeros((2, is_missing.sum()))
    for col_step, min_col_offset, row_step, min_row_offset in _QUADRANTS:
        row_nearest = _nearest_in_rows(is_measured, col_step, min_col_offset, radius)[
            :, window[1]
        ]
        nearest = _nearest_over_rows(
            row_nearest[::row_step], min_row_offset, radius, grid.size
        )[::row_step]
        squared_dist, source_idx = np.divmod(nearest[window[0]][is_missing], grid.size)
        in_range = squared_dist <= radius**2
        weight = 1 / np.sqrt(squared_dist[in_range])
        weighted_sum[in_range] += weight * grid.flat[source_idx[in_range]]
        total_weight[in_range] += weight
    elevations[is_missing] = np.divide(
        weighted_sum,
        total_weight,
        out=np.full_like(total_weight, np.nan),
        where=total_weight > 0,
    )
    return elevations


def _nearest_in_rows(
    is_measured: np.ndarray, direction: int, min_offset: int, radius: int
) -> np.ndarray:
    """Find each cell's nearest measured cell in one row direction, encoded as ``squared distance * n_cells + flat index``.

    The smallest encoded value is the nearest cell, with ties broken by lowest row and then column.
    """
    height, width = is_measured.shape
    columns = np.arange(width)
    source_cols = np.full((height, width + 1), width + radius)
    source_cols[:, :width] = np.where(
        is_measured[:, ::direction], columns, width + radius
    )
    next_source_cols = np.minimum.accumulate(source_cols[:, ::-1], axis=1)[:, ::-1]
    dist = np.minimum(
        next_source_cols[:, min_offset : min_offset + width] - columns, radius + 1
    )[:, ::direction]
    source_idx = (
        np.arange(is_measured.size).reshape(is_measured.shape) + direction * dist
    )
    return dist * dist * is_measured.size + np.where(dist <= radius, source_idx, 0)


def _nearest_over_rows(
    row_nearest: np.ndarray, min_offset: int, radius: int, n_cells: int
) -> np.ndarray:
    """Find each cell's nearest ``row_nearest`` candidate among the rows ``min_offset`` to ``radius`` below it."""
    sentinel = (radius + 1) ** 2 * n_cells
    nearest = np.full(row_nearest.shape, sentinel)
    # The minimum over all remaining rows, ignoring vertical distance, gives a lower bound for early exit.
    lower_bound = np.minimum.accumulate(row_nearest[::-1])[::-1]
    for offset in range(min_offset, min(radius + 1, len(row_nearest))):
        current_best = nearest[: len(row_nearest) - offset]
        penalty = offset * offset * n_cells
        if offset % 8 == 7 and (lower_bound[offset:] + penalty >= current_best).all():
            break
        np.minimum(current_best, row_nearest[offset:] + penalty, out=current_best)
    return nearest
