"""Triangle mesh rasterisation: elevations sampled at grid cell centres and packed into blocks of consecutive cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import assign_group_ids, to_list_array, rebatch_by_group

# A point within this distance of a triangle is treated as lying on it.
MESH_TOLERANCE_M = 1e-6
BLOCK_CELLS = 256

SAMPLES_SCHEMA = "sheet_id string, block bigint, places array<int>, dists array<double>, heights array<double>"
CELLS_SCHEMA = "sheet_id string, grid_row int, grid_col int, z double"

_SEARCH_RADIUS_M = 2 * MESH_TOLERANCE_M
_EDGES = ((0, 1), (1, 2), (2, 0))
_BATCH_SIZE = 32_768


def sample_triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``SAMPLES_SCHEMA`` batches for triangles ``ax, ay, az, bx, ..., cz`` joined with their sheet's grid."""
    for batch in batches:
        xs, ys, zs = (
            np.stack([batch[corner + axis].to_numpy() for corner in "abc"])
            for axis in "xyz"
        )
        x0, y0, cell_size, width, height = (
            batch[name].to_numpy() for name in ("x0", "y0", "cell", "width", "height")
        )
        group_ids = assign_group_ids(batch, ["sheet_id"])
        for span_triangles, rows in _iter_cells_in_ranges(
            y0 - ys.max(0) - _SEARCH_RADIUS_M,
            y0 - ys.min(0) + _SEARCH_RADIUS_M,
            cell_size,
            height,
        ):
            y = y0[span_triangles] - (rows + 0.5) * cell_size[span_triangles]
            west, east = (
                end - x0[span_triangles]
                for end in _row_spans(
                    xs.take(span_triangles, 1), ys.take(span_triangles, 1), y
                )
            )
            for span_idx, cols in _iter_cells_in_ranges(
                west, east, cell_size[span_triangles], width[span_triangles]
            ):
                tri_idx = span_triangles[span_idx]
                x = x0[tri_idx] + (cols + 0.5) * cell_size[tri_idx]
                with np.errstate(divide="ignore", invalid="ignore"):
                    dist, z = _sample_triangles(
                        xs.take(tri_idx, 1),
                        ys.take(tri_idx, 1),
                        zs.take(tri_idx, 1),
                        x,
                        y[span_idx],
                    )
                block_ids, cell_offsets = np.divmod(
                    rows[span_idx] * width[tri_idx] + cols, BLOCK_CELLS
                )
                order = np.lexsort([block_ids, group_ids[tri_idx]])
                order = order[dist[order] <= MESH_TOLERANCE_M]
                tri_idx = tri_idx[order]
                block_ids = block_ids[order]
                starts = np.flatnonzero(
                    np.diff(block_ids, prepend=-1)
                    | np.diff(group_ids[tri_idx], prepend=-1)
                )
                lengths = np.diff(starts, append=len(order))
                samples = {
                    "places": cell_offsets.astype(np.int32),
                    "dists": dist,
                    "heights": z,
                }
                packed = {
                    name: to_list_array(pa.array(values[order]), lengths)
                    for name, values in samples.items()
                }
                yield pa.record_batch(
                    {
                        "sheet_id": batch["sheet_id"].take(tri_idx[starts]),
                        "block": block_ids[starts],
                        **packed,
                    }
                )


def unpack_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode blocks into ``CELLS_SCHEMA`` rows using each cell's nearest sample, breaking ties by lowest elevation.

    A block's rows must be contiguous: any number of ``SAMPLES_SCHEMA`` rows, plus one with its ``size`` and grid ``width``.
    """
    for batch, group_ids in rebatch_by_group(
        batches, ["sheet_id", "block"], 4 * _BATCH_SIZE // BLOCK_CELLS
    ):
        blocks = batch.filter(batch["size"].is_valid())
        block_ids, size, width = (
            blocks[name].to_numpy() for name in ("block", "size", "width")
        )
        starts = np.cumsum(size) - size
        block_idx = np.repeat(np.arange(len(size)), size)
        cell_offsets, dists, elevations = (
            batch[name].flatten().to_numpy() for name in ("places", "dists", "heights")
        )
        cell_idx = (
            np.repeat(
                starts[group_ids],
                batch["places"].value_lengths().fill_null(0).to_numpy(),
            )
            + cell_offsets
        )
        min_dists, z = np.full((2, len(block_idx)), np.inf)
        np.minimum.at(min_dists, cell_idx, dists)
        np.minimum.at(
            z, cell_idx, np.where(dists == min_dists[cell_idx], elevations, np.inf)
        )
        cells = np.divmod(
            np.arange(len(block_idx)) + (block_ids * BLOCK_CELLS - starts)[block_idx],
            width[block_idx],
        )
        columns = (
            blocks["sheet_id"].take(block_idx),
            *np.array(cells, np.int32),
            pa.array(z, mask=np.isinf(min_dists)),
        )
        yield pa.record_batch(list(columns), ["sheet_id", "grid_row", "grid_col", "z"])


def _iter_cells_in_ranges(
    low: np.ndarray, high: np.ndarray, cell_size: np.ndarray, extent: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (range index, row or column index) for cell centres in each range of distances from the grid edge."""
    first = np.maximum(np.ceil(low / cell_size - 0.5), 0).astype(np.int64)
    last = np.minimum(np.floor(high / cell_size - 0.5), extent - 1).astype(np.int64)
    counts = np.maximum(last - first + 1, 0)
    ends, total = np.cumsum(counts), counts.sum()
    for start in range(0, total, _BATCH_SIZE):
        stop = min(start + _BATCH_SIZE, total)
        range_idx = np.repeat(
            np.arange(len(ends)), np.diff(ends.clip(start, stop), prepend=start)
        )
        yield range_idx, (last + 1 - ends)[range_idx] + np.arange(start, stop)


def _row_spans(
    xs: np.ndarray, ys: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the x range over which each triangle is within the search radius of the scanline at ``y``."""
    west, east = xs.max(0), xs.min(0)
    for p, q in _EDGES:
        intersects = (np.minimum(ys[p], ys[q]) - _SEARCH_RADIUS_M <= y) & (
            y <= np.maximum(ys[p], ys[q]) + _SEARCH_RADIUS_M
        )
        dy = ys[q] - ys[p]
        for default_fraction, y_offset in enumerate(
            (y - _SEARCH_RADIUS_M - ys[p], y + _SEARCH_RADIUS_M - ys[p])
        ):
            fraction = np.divide(
                y_offset, dy, out=np.full_like(y, default_fraction), where=dy != 0
            )
            x = np.where(
                intersects, xs[p] + (xs[q] - xs[p]) * fraction.clip(0, 1), np.nan
            )
            west, east = np.fmin(west, x), np.fmax(east, x)
    return west - _SEARCH_RADIUS_M, east + _SEARCH_RADIUS_M


def _sample_triangles(
    xs: np.ndarray, ys: np.ndarray, zs: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distance from (x, y) to each triangle and the interpolated elevation at its nearest point."""
    rel_x, rel_y = xs - x, ys - y
    ab, bc, ca = weights = np.array(
        [rel_x[p] * rel_y[q] - rel_y[p] * rel_x[q] for p, q in _EDGES]
    )
    dist = np.zeros_like(x)
    z = zs[0] + (ca * (zs[1] - zs[0]) + ab * (zs[2] - zs[0])) / (ab + bc + ca)

    outside_idx = np.flatnonzero((weights.min(0) < 0) | (weights.max(0) <= 0))
    rel_x, rel_y = rel_x[:, outside_idx], rel_y[:, outside_idx]
    dx, dy, dz = (
        np.roll(axis[:, outside_idx], -1, 0) - axis[:, outside_idx]
        for axis in (xs, ys, zs)
    )
    fractions = (-(rel_x * dx + rel_y * dy) / (dx * dx + dy * dy)).clip(0, 1)
    edge_dists = np.hypot(rel_x + fractions * dx, rel_y + fractions * dy)
    edge_zs = zs[:, outside_idx] + fractions * dz
    dist[outside_idx] = np.fmin.reduce(edge_dists)
    z[outside_idx] = np.where(edge_dists == dist[outside_idx], edge_zs, np.inf).min(0)
    return dist, z
