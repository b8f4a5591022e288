"""Contour tracing with marching squares over one terrain block.

Nodes are indexed (i, j) from the origin, and an edge is indexed by the sum of its two nodes' indices. Segments are
oriented with higher ground on the left, so each one starts where the previous one exits its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import to_list_array
from trackbed.kernels.graphs import rank_links

FRAGMENTS_SCHEMA = """
    level bigint, start_i bigint, start_j bigint, end_i bigint, end_j bigint, side_i bigint, side_j bigint,
    side_at bigint, n_segments bigint, length_m double, is_whole boolean, xs array<double>, ys array<double>"""

# A range of contour levels is split into smaller batches if it has more square crossings than this.
CROSSED_SQUARES = 1 << 18

# Corner offsets of a square, anticlockwise. Edge k runs from corner k to the next corner.
_CORNERS = np.array([[0, 0], [1, 0], [1, 1], [0, 1]])
_SIDES = _CORNERS + np.roll(_CORNERS, -1, 0)


def node_heights(
    batches: Iterator[pa.RecordBatch], x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Sample each grid node's elevation from the covering tile with the lowest ``rid``, or NaN if it has no value."""
    elevations = np.full((len(x), len(y)), np.nan)
    min_rids = np.full((len(x), len(y)), np.iinfo(np.int64).max)
    for batch in batches:
        tile_metadata = zip(
            *(
                batch[name].to_pylist()
                for name in ("rid", "x0", "y0", "cell", "width", "height")
            )
        )
        for (rid, x0, y0, cell_size, width, height), tile_elevations in zip(
            tile_metadata, batch["elevations"]
        ):
            x_slice = slice(
                np.searchsorted(x, x0),
                np.searchsorted(x, x0 + width * cell_size, "right"),
            )
            y_slice = slice(
                np.searchsorted(y, y0 - height * cell_size),
                np.searchsorted(y, y0, "right"),
            )
            padded = np.full((height + 1, width + 1), np.nan)
            padded[:-1, :-1] = tile_elevations.values.to_numpy(
                zero_copy_only=False
            ).reshape(height, width)
            columns = np.minimum(
                ((x[x_slice] - x0) / cell_size).astype(np.int64), width
            )
            rows = np.minimum(((y0 - y[y_slice]) / cell_size).astype(np.int64), height)
            np.copyto(
                elevations[x_slice, y_slice],
                padded[rows, columns[:, None]],
                where=rid <= min_rids[x_slice, y_slice],
            )
            np.minimum(min_rids[x_slice, y_slice], rid, out=min_rids[x_slice, y_slice])
    return elevations


def make_block_tracer(side: int, spacing: float, interval: float) -> Callable:
    """Return a function that traces contour fragments (segment chains) from the tiles of a block ``side`` squares wide."""

    def trace_block(
        block_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        origin = side * np.array([index.as_py() for index in block_key])
        elevations = node_heights(
            batches,
            *(spacing * (first_node + np.arange(side + 1)) for first_node in origin),
        )
        corner_elevations = np.stack(
            [elevations[i : i + side, j : j + side] for i, j in _CORNERS], -1
        )
        squares = np.argwhere(~np.isnan(corner_elevations).any(-1))
        # The highest contour level at or below each corner's elevation.
        corner_levels = (corner_elevations[tuple(squares.T)] // interval).astype(
            np.int64
        )
        pending_ranges = (
            [(corner_levels.min() + 1, corner_levels.max())] if len(squares) else []
        )
        while pending_ranges:
            min_level, max_level = pending_ranges.pop()
            first_levels = np.maximum(corner_levels.min(1) + 1, min_level)
            counts = np.maximum(
                np.minimum(corner_levels.max(1), max_level) - first_levels + 1, 0
            )
            if counts.sum() > CROSSED_SQUARES and min_level < max_level:
                pending_ranges += [
                    (min_level, (min_level + max_level) // 2),
                    ((min_level + max_level) // 2 + 1, max_level),
                ]
            elif counts.any():
                square_idx = np.repeat(np.arange(len(counts)), counts)
                levels = (
                    np.arange(len(square_idx))
                    + (first_levels - np.cumsum(counts) + counts)[square_idx]
                )
                crossing_idx, start_edges, end_edges = _segments(
                    corner_levels[square_idx] >= levels[:, None]
                )
                start_edges, end_edges = (
                    2 * squares[square_idx[crossing_idx]] + _SIDES[k]
                    for k in (start_edges, end_edges)
                )
                yield _fragments(
                    levels[crossing_idx],
                    start_edges,
                    end_edges,
                    elevations,
                    origin,
                    spacing,
                    interval,
                )

    return trace_block


def _segments(is_high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one segment per run of high corners: square index, start edge (after the run) and end edge (before it)."""
    square_idx, start_edges = np.nonzero(is_high & ~np.roll(is_high, -1, 1))
    end_edges = start_edges - 1
    for _ in range(2):
        end_edges -= is_high[square_idx, end_edges]
    return square_idx, start_edges, end_edges % 4


def _fragments(
    levels: np.ndarray,
    start_edges: np.ndarray,
    end_edges: np.ndarray,
    elevations: np.ndarray,
    origin: np.ndarray,
    spacing: float,
    interval: float,
) -> pa.RecordBatch:
    stride = 2 * len(elevations)
    start_keys, end_keys = (
        ((levels - levels.min()) * stride + edges[:, 0]) * stride + edges[:, 1]
        for edges in (start_edges, end_edges)
    )
    order = np.argsort(start_keys)
    successors = order[
        np.minimum(np.searchsorted(start_keys, end_keys, sorter=order), len(order) - 1)
    ]
    heads, offsets = rank_links(
        np.where(start_keys[successors] == end_keys, successors, -1),
        np.ones_like(levels),
    )
    order = np.lexsort([offsets, heads])
    first_idx = np.flatnonzero(offsets[order] == 0)
    stop_idx = np.append(first_idx[1:], len(order))

    # A fragment's vertices are the start points of its segments plus the end point of the last segment.
    edges = np.insert(start_edges[order], stop_idx, end_edges[order[stop_idx - 1]], 0)
    vertex_counts = stop_idx - first_idx + 1
    fragment_levels = levels[order[first_idx]]
    first_idx = np.cumsum(vertex_counts) - vertex_counts
    last_idx = first_idx + vertex_counts - 1
    from_nodes = edges // 2
    to_nodes = (edges + 1) // 2
    from_z = elevations[tuple(from_nodes.T)]
    to_z = elevations[tuple(to_nodes.T)]
    fraction = (interval * np.repeat(fragment_levels, vertex_counts) - from_z) / (
        to_z - from_z
    )
    local_coords = from_nodes + fraction[:, None] * (to_nodes - from_nodes)
    segment_lengths = np.append(np.hypot(*np.diff(local_coords, axis=0).T), 0)
    segment_lengths[last_idx] = 0
    sort_keys = (edges[:, 0] * stride + edges[:, 1]) * len(edges) + np.arange(
        len(edges)
    )
    min_edge_idx = np.minimum.reduceat(sort_keys, first_idx) % len(edges)
    global_edges, (xs, ys) = edges + 2 * origin, (spacing * (origin + local_coords)).T
    on_boundary = (edges % (stride - 2) == 0).any(1)
    idx_by_prefix = {"start": first_idx, "end": last_idx, "side": min_edge_idx}
    return pa.record_batch(
        {
            "level": fragment_levels,
            **{
                f"{prefix}_{axis}": global_edges[idx, n]
                for prefix, idx in idx_by_prefix.items()
                for n, axis in enumerate("ij")
            },
            "side_at": min_edge_idx - first_idx,
            "n_segments": vertex_counts - 1,
            "length_m": spacing * np.add.reduceat(segment_lengths, first_idx),
            "is_whole": ~(on_boundary[first_idx] | on_boundary[last_idx]),
            "xs": to_list_array(pa.array(xs), vertex_counts),
            "ys": to_list_array(pa.array(ys), vertex_counts),
        }
    )
