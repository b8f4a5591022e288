"""Douglas-Peucker (1973) simplification of a batch of lines, vectorized over all spans at each recursion depth."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import to_list_array


def make_simplifier(
    tolerance: float, tie_tolerance: float
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Return a function that maps the x and y lists of non-empty lines to the indices of their retained vertices."""

    def simplify_lines(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
        sizes = xs.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        start, end = offsets, offsets + sizes - 1
        keep_mask = np.zeros(len(points), bool)
        keep_mask[start] = keep_mask[end] = True
        while (has_interior := end - start > 1).any():
            start = start[has_interior]
            end = end[has_interior]
            farthest, distances = _find_farthest_vertices(
                points, start, end, tie_tolerance
            )
            split = distances > tolerance
            keep_mask[farthest[split]] = True
            start = np.append(start[split], farthest[split])
            end = np.append(farthest[split], end[split])
        indices = (np.arange(len(points)) - np.repeat(offsets, sizes)).astype(np.int32)
        return to_list_array(
            pa.array(indices[keep_mask]),
            np.add.reduceat(keep_mask.astype(np.int64), offsets),
        )

    return simplify_lines


def _find_farthest_vertices(
    points: np.ndarray, start: np.ndarray, end: np.ndarray, tie_tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior vertex farthest from each span's chord.

    Ties resolve to the first vertex within ``tie_tolerance`` of the maximum distance.
    """
    sizes = end - start - 1
    offsets = np.cumsum(sizes) - sizes
    interior = np.arange(sizes.sum()) + np.repeat(start + 1 - offsets, sizes)
    chord = np.repeat(points[end] - points[start], sizes)
    delta = points[interior] - np.repeat(points[start], sizes)
    fraction = np.divide(
        delta, chord, out=np.zeros_like(delta), where=chord != 0
    ).real.clip(0, 1)
    distances = np.abs(delta - fraction * chord)
    tied = np.flatnonzero(
        distances
        >= np.repeat(np.maximum.reduceat(distances, offsets), sizes) - tie_tolerance
    )
    selected = tied[np.searchsorted(tied, offsets)]
    return interior[selected], distances[selected]
