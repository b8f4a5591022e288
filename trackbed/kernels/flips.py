"""Vectorized Delaunay triangulation of many groups of sites, using rounds of edge flips (Lawson, 1977).

A mesh is an array of counterclockwise vertex triples. Half-edge ``3 * t + k`` starts at vertex k of triangle t.
Predicates use floating point where rounding can't affect the sign, and fall back to exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from trackbed.kernels.exact import to_integer_coordinates

# Scattered sites need a few dozen in-circle tests each. Long collinear runs may need O(n) tests per site.
_TESTS_PER_SITE = 400
# Conservative bounds on the relative error of either determinant and on the absolute error from underflow.
_ROUNDING, _UNDERFLOW = 1e-14, 1e-250


def triangulate_by_flipping(
    x: np.ndarray, y: np.ndarray, groups: np.ndarray
) -> np.ndarray | None:
    """Triangulate distinct sites sorted by group, x and y. Return None if the in-circle test budget is exceeded.

    When four sites are cocircular, the one with the highest index is treated as outside the circle.
    """
    mesh = _initial_triangulation(x, y, groups)
    # Hull edges have twin -1, so a trailing sentinel entry absorbs writes to their twins.
    start = mesh.reshape(-1)
    twin = np.append(find_twin_edges(mesh), -1)
    edge_ids = np.arange(mesh.size)
    next_edge, prev_edge = (
        np.roll(edge_ids.reshape(-1, 3), shift, 1).ravel() for shift in (-1, 1)
    )
    remap = np.append(edge_ids, -1)
    scratch = np.empty_like(edge_ids)
    rng = np.random.default_rng(0)
    edges = np.flatnonzero(twin[:-1] > edge_ids)
    remaining_tests = _TESTS_PER_SITE * len(x)
    while len(edges):
        if (remaining_tests := remaining_tests - len(edges)) < 0:
            return None
        twin_edges = twin[edges]
        a = start[edges]
        b = start[twin_edges]
        c = start[prev_edge[edges]]
        d = start[prev_edge[twin_edges]]
        signs = _determinant_signs(_in_circle, x, y, d, a, b, c)
        edges = edges[
            (signs > 0) | (signs == 0) & (np.maximum(a, b) > np.maximum(c, d))
        ]

        # Use random priorities to limit each triangle to one flip per round.
        left = edges // 3
        right = twin[edges] // 3
        priorities = rng.permutation(len(edges))
        scratch[left] = scratch[right] = 0
        np.maximum.at(scratch, left, priorities)
        np.maximum.at(scratch, right, priorities)
        is_selected = (scratch[left] == priorities) & (scratch[right] == priorities)
        flipped = edges[is_selected]
        half_edges = np.concatenate([flipped, twin[flipped]])
        opposite = np.concatenate([twin[flipped], flipped])
        diagonal = prev_edge[opposite]
        remap[diagonal] = half_edges
        outer = remap[twin[diagonal]]
        deferred = remap[edges[~is_selected]]
        remap[diagonal] = diagonal
        start[half_edges], twin[half_edges], twin[outer], twin[diagonal] = (
            start[diagonal],
            outer,
            half_edges,
            prev_edge[half_edges],
        )

        edges = np.concatenate([half_edges, next_edge[half_edges], deferred])
        edges = _distinct(np.minimum(edges, twin[edges]), scratch)
    return start.reshape(-1, 3)


def find_twin_edges(mesh: np.ndarray) -> np.ndarray:
    """Return the opposite half-edge of each half-edge, or -1 for hull edges."""
    start = mesh.ravel()
    end = np.roll(mesh, -1, 1).ravel()
    keys = np.minimum(start, end) << 32 | np.maximum(start, end)
    order = np.argsort(keys)
    paired = np.flatnonzero(np.diff(keys[order]) == 0)
    twin = np.full(mesh.size, -1)
    twin[order[paired]], twin[order[paired + 1]] = order[paired + 1], order[paired]
    return twin


def _initial_triangulation(
    x: np.ndarray, y: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Link each group's sites into a monotone chain, then triangulate both sides out to the convex hull."""
    site_ids = np.arange(len(x))
    same_group = groups[1:] == groups[:-1]
    priorities = np.random.default_rng(0).permutation(len(x)) + 1
    scratch = np.empty_like(site_ids)
    ear_priorities = np.zeros_like(site_ids)
    triangles = [np.empty((0, 3), np.int64)]
    for direction in (1, -1):
        chain = np.where(np.append(False, same_group), site_ids - 1, -1), np.where(
            np.append(same_group, False), site_ids + 1, -1
        )
        (prev_site, next_site), sites = chain[::direction], site_ids
        while len(sites := sites[(prev_site[sites] >= 0) & (next_site[sites] >= 0)]):
            ears = sites[
                _determinant_signs(
                    _turn, x, y, prev_site[sites], sites, next_site[sites]
                )
                > 0
            ]
            ear_priorities[ears] = priorities[ears]
            is_selected = priorities[ears] > np.maximum(
                ear_priorities[prev_site[ears]], ear_priorities[next_site[ears]]
            )
            ear_priorities[ears] = 0
            clipped = ears[is_selected]
            a, c = prev_site[clipped], next_site[clipped]
            triangles.append(np.stack([a, clipped, c], 1))
            next_site[a], prev_site[c] = c, a
            sites = _distinct(np.concatenate([a, c, ears[~is_selected]]), scratch)
    return np.concatenate(triangles)


def _distinct(indices: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Drop negative indices and deduplicate the rest without sorting."""
    indices = indices[indices >= 0]
    scratch[indices] = positions = np.arange(len(indices))
    return indices[scratch[indices] == positions]


def _determinant_signs(
    determinant: Callable,
    x: np.ndarray,
    y: np.ndarray,
    origin: np.ndarray,
    *others: np.ndarray,
) -> np.ndarray:
    """Return the exact signs of a determinant of site coordinates relative to ``origin``."""
    origin_x, origin_y = x[origin], y[origin]
    with np.errstate(all="ignore"):
        value, magnitude = determinant(
            [x[idx] - origin_x for idx in others], [y[idx] - origin_y for idx in others]
        )
        signs = np.sign(value)
        uncertain = np.flatnonzero(
            ~(np.abs(value) > _ROUNDING * magnitude + _UNDERFLOW)
        )
    if len(uncertain):
        sites = np.concatenate([idx[uncertain] for idx in (origin, *others)])
        int_coords = to_integer_coordinates(x[sites].tolist(), y[sites].tolist())
        xs, ys = np.array(int_coords, object).reshape(2, -1, len(uncertain))
        signs[uncertain] = np.sign(determinant(xs[1:] - xs[0], ys[1:] - ys[0])[0])
    return signs


def _turn(xs: list[np.ndarray], ys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the orientation determinant and the magnitude of its terms.

    The determinant is positive if the second point lies left of the ray from the origin through the first.
    """
    left, right = xs[0] * ys[1], ys[0] * xs[1]
    return left - right, np.abs(left) + np.abs(right)


def _in_circle(
    xs: list[np.ndarray], ys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-circle determinant and a bound on the magnitude of its terms.

    The determinant is positive if the origin lies inside the circumcircle of three counterclockwise points.
    """
    (ax, bx, cx), (ay, by, cy) = xs, ys
    a = ax * ax + ay * ay
    b = bx * bx + by * by
    c = cx * cx + cy * cy
    return (
        a * (bx * cy - by * cx) + b * (cx * ay - cy * ax) + c * (ax * by - ay * bx),
        a * b + (a + b) * c,
    )
