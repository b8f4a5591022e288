"""Delaunay triangulation of small sheets, or of one partition of a large sheet where outside sites can't affect it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import to_list_array, rebatch_by_group
from trackbed.kernels.exact import to_integer_coordinates
from trackbed.kernels.flips import triangulate_by_flipping, find_twin_edges

_SITE_TYPE = "struct<x: double, y: double, z: double>"
_CORNER_FIELDS = f"a {_SITE_TYPE}, b {_SITE_TYPE}, c {_SITE_TYPE}"
TRIANGLES_SCHEMA = "sheet_id string, " + ", ".join(
    f"{corner}{axis} double" for corner in "abc" for axis in "xyz"
)
# Each row holds either ``finished`` triangles, or a pending ``site`` and the opposite endpoints of its ``seams``.
PARTS_SCHEMA = f"sheet_id string, part bigint, depth int, finished array<struct<{_CORNER_FIELDS}>>, site {_SITE_TYPE}, seams array<{_SITE_TYPE}>"

# Small sheets are triangulated together, in batches sized to fit in the CPU cache.
_LOT_POINTS = 16_384
_TRIANGLES_PER_ROW = 256

# Sentinel third vertex of the ghost triangles outside the convex hull.
_GHOST_VERTEX = -1


def triangulate(xs: list[int], ys: list[int]) -> dict[tuple[int, int], int]:
    """Triangulate sites sorted by (x, y), mapping each directed edge to the apex of the triangle on its left.

    Uses Bowyer-Watson (1981) incremental insertion with exact arithmetic. The last of four cocircular sites is
    treated as outside the circumcircle, which breaks ties consistently for every subset of the sites.
    """

    def orient2d(a: int, b: int, c: int) -> int:
        return (xs[b] - xs[a]) * (ys[c] - ys[a]) - (ys[b] - ys[a]) * (xs[c] - xs[a])

    def in_circumcircle(a: int, b: int, c: int, site: int) -> bool:
        if _GHOST_VERTEX in (a, b, c):
            a, b = (
                (a, b)
                if c == _GHOST_VERTEX
                else (b, c) if a == _GHOST_VERTEX else (c, a)
            )
            return (orient2d(a, b, site) or (a < site) == (site < b)) > 0
        x, y = xs[site], ys[site]
        ax = xs[a] - x
        ay = ys[a] - y
        bx = xs[b] - x
        by = ys[b] - y
        cx = xs[c] - x
        cy = ys[c] - y
        partial_det = (ax * ax + ay * ay) * (bx * cy - by * cx) + (
            bx * bx + by * by
        ) * (cx * ay - cy * ax)
        if det := partial_det + (cx * cx + cy * cy) * (ax * by - ay * bx):
            return det > 0
        last = max(a, b, c)
        return (
            site < last
            and orient2d(*(site if vertex == last else vertex for vertex in (a, b, c)))
            > 0
        )

    a, b = 0, len(xs) - 1
    if (c := next((site for site in range(b) if orient2d(a, b, site)), None)) is None:
        return {}
    a, b = (a, b) if orient2d(a, b, c) > 0 else (b, a)
    apex = {}
    for p, q, r in (
        (a, b, c),
        (b, a, _GHOST_VERTEX),
        (c, b, _GHOST_VERTEX),
        (a, c, _GHOST_VERTEX),
    ):
        apex[p, q], apex[q, r], apex[r, p] = r, p, q

    for site in _insertion_order(ys, {a, b, c}):
        # Point location: walk towards the site until a triangle contains it or the walk crosses a hull edge.
        a, b = (a, b) if orient2d(a, b, site) >= 0 else (b, a)
        while (c := apex[a, b]) != _GHOST_VERTEX:
            if orient2d(b, c, site) < 0:
                a = c
            elif orient2d(c, a, site) < 0:
                b = c
            else:
                break
        del apex[a, b], apex[b, c], apex[c, a]
        pending_edges = [(b, a), (c, b), (a, c)]
        cavity_boundary = []
        while pending_edges:
            p, q = edge = pending_edges.pop()
            if in_circumcircle(p, q, r := apex[edge], site):
                del apex[edge], apex[q, r], apex[r, p]
                pending_edges += (p, r), (r, q)
            else:
                cavity_boundary.append(edge)
        for p, q in cavity_boundary:
            apex[q, p], apex[p, site], apex[site, q] = site, q, p
            if p != _GHOST_VERTEX != q:
                a, b = q, p
    return {
        edge: vertex
        for edge, vertex in apex.items()
        if vertex != _GHOST_VERTEX and _GHOST_VERTEX not in edge
    }


def _insertion_order(ys: list[int], inserted: set[int]) -> list[int]:
    """Order sites in increasingly dense random rounds of serpentine strips (BRIO) to keep walks and cavities small."""
    x_ranks = np.arange(len(ys))
    y_ranks = np.argsort(sorted(range(len(ys)), key=ys.__getitem__))
    rounds = np.random.default_rng(0).geometric(3 / 4, len(ys))
    strips = x_ranks // np.sqrt(len(ys) * 4.0**rounds)
    order = np.lexsort([np.where(strips % 2, -y_ranks, y_ranks), strips, -rounds])
    return [site for site in order.tolist() if site not in inserted]


def triangulate_groups(points: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Triangulate distinct sites sorted by (group, x, y), listing each triangle anticlockwise from its lowest index.

    Edge flipping is much faster except on a few inputs where it is quadratic. The insertion fallback gives the same mesh.
    """
    x, y = points[:, :2].T.copy()
    if (mesh := triangulate_by_flipping(x, y, group_ids)) is None:
        triangles = []
        for start, end in pairwise(
            np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1)).tolist()
        ):
            apex = triangulate(
                *to_integer_coordinates(x[start:end].tolist(), y[start:end].tolist())
            )
            triangles += (
                (start + a, start + b, start + c)
                for (a, b), c in apex.items()
                if a < b and a < c
            )
        mesh = np.array(triangles, np.int64).reshape(-1, 3)
    mesh = np.take_along_axis(
        mesh, np.array([[0, 1, 2], [1, 2, 0], [2, 0, 1]]).take(mesh.argmin(1), 0), 1
    )
    return mesh.take(np.argsort(mesh[:, 0]), 0)


def mesh_sheets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triangulate whole sheets into ``TRIANGLES_SCHEMA`` rows. Points ``sheet_id, seq, x, y, z`` must be contiguous by sheet."""
    for batch, group_ids in rebatch_by_group(batches, ["sheet_id"], _LOT_POINTS):
        x, y, z, seq = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("x", "y", "z", "seq")
        )
        order = np.lexsort([seq, y, x, group_ids])
        is_last = np.any(
            [key[order[1:]] != key[order[:-1]] for key in (group_ids, x, y)], 0
        )
        sites = order[np.append(is_last, True)]
        mesh = triangulate_groups(np.stack([x[sites], y[sites]], 1), group_ids[sites])
        a, b, c = sites[mesh.T]
        corners, axes = {"a": a, "b": b, "c": c}, {"x": x, "y": y, "z": z}
        columns = {
            corner + axis: values[idx]
            for corner, idx in corners.items()
            for axis, values in axes.items()
        }
        yield pa.record_batch({"sheet_id": batch["sheet_id"].take(a), **columns})


def mesh_part(sites: pa.Table) -> pa.Table:
    """Triangulate a partition's pending sites and return the newly finished triangles and the sites still pending.

    A seam is an edge with finished triangles on its left only. It belongs to the whole sheet's triangulation, so it
    reappears here and bounds the previously finished region. A new triangle is finished if its circumcircle lies inside
    the partition's bounding box, which contains no other partition's sites, or if the partition is the whole sheet.
    """
    points = np.stack([field.to_numpy() for field in sites["site"].flatten()], 1)
    order = np.lexsort([points[:, 1], points[:, 0]])
    points = points[order]
    seams = sites["seams"].take(order).combine_chunks()
    mesh = triangulate_groups(points, np.zeros(len(points), np.int64))
    edge_starts = mesh.ravel()
    edge_ends = np.roll(mesh, -1, 1).ravel()
    twin_edges = find_twin_edges(mesh)
    seam_end_x, seam_end_y, _ = (
        field.to_numpy() for field in seams.flatten().flatten()
    )
    seam_ends = np.searchsorted(
        points[:, 0] + 1j * points[:, 1], seam_end_x + 1j * seam_end_y
    )
    seam_starts = seams.value_parent_indices().to_numpy()
    is_finished = _enclosed_by_seams(
        twin_edges,
        np.isin(
            edge_starts * len(points) + edge_ends, seam_starts * len(points) + seam_ends
        ),
    )
    if not sites["depth"][0].as_py():
        return _build_part_rows(
            sites,
            points,
            mesh[~is_finished],
            np.empty(0, np.int64),
            np.empty((0, 2), np.int64),
        )

    is_newly_finished = ~is_finished & _circumcircles_inside_box(
        points[mesh, :2], points[:, :2].min(0), points[:, :2].max(0)
    )
    is_finished |= is_newly_finished
    is_seam = np.repeat(is_finished, 3) & (
        (twin_edges < 0) | ~is_finished[twin_edges // 3]
    )
    seam_edges = np.unique(
        np.stack([edge_starts[is_seam], edge_ends[is_seam]], 1), axis=0
    )
    hull = edge_starts[twin_edges < 0] if len(mesh) else np.arange(len(points))
    return _build_part_rows(
        sites,
        points,
        mesh[is_newly_finished],
        np.union1d(mesh[~is_finished], hull),
        seam_edges,
    )


def _enclosed_by_seams(twin_edges: np.ndarray, is_seam: np.ndarray) -> np.ndarray:
    """Flood-fill from the left of each seam without crossing a seam, and return a mask of the triangles reached."""
    neighbours = np.where(is_seam, -1, twin_edges // 3).reshape(-1, 3)
    is_inside = np.zeros(len(neighbours), bool)
    frontier = np.flatnonzero(is_seam) // 3
    while len(frontier):
        is_inside[frontier] = True
        frontier = np.unique(neighbours[frontier])
        frontier = frontier[(frontier >= 0) & ~is_inside[frontier]]
    return is_inside


def _circumcircles_inside_box(
    vertices: np.ndarray, bbox_min: np.ndarray, bbox_max: np.ndarray
) -> np.ndarray:
    """Conservatively test whether each circumcircle lies inside a bounding box. Ill-conditioned slivers return False."""
    a, b, c = (vertices[:, i, 0] + 1j * vertices[:, i, 1] for i in range(3))
    b, c = b - a, c - a
    cross = (b.conj() * c).imag
    is_well_conditioned = cross > 1e-6 * np.abs(b * c)
    centre = (
        1j
        * (np.abs(c) ** 2 * b - np.abs(b) ** 2 * c)
        / (2 * np.where(is_well_conditioned, cross, 1))
    )
    padded_radius = np.abs(centre)[:, None] * (1 + 1e-6) + 1e-6
    centre = vertices[:, 0] + np.stack([centre.real, centre.imag], 1)
    return is_well_conditioned & (
        (bbox_min < centre - padded_radius) & (centre + padded_radius < bbox_max)
    ).all(1)


def _build_part_rows(
    sites: pa.Table,
    points: np.ndarray,
    triangles: np.ndarray,
    pending_idx: np.ndarray,
    seam_edges: np.ndarray,
) -> pa.Table:
    lengths = np.diff(
        np.arange(0, len(triangles), _TRIANGLES_PER_ROW), append=len(triangles)
    )
    finished = pa.table(
        {"finished": to_list_array(_triangles_at(points, triangles), lengths)}
    )
    seams = to_list_array(
        _sites_at(points, seam_edges[:, 1]),
        np.bincount(seam_edges[:, 0], minlength=len(points))[pending_idx],
    )
    pending = pa.table({"site": _sites_at(points, pending_idx), "seams": seams})
    rows = pa.concat_tables([finished, pending], promote_options="default")
    for name in ("depth", "part", "sheet_id"):
        rows = rows.add_column(0, name, pa.repeat(sites[name][0], len(rows)))
    return rows


def _sites_at(points: np.ndarray, indices: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [axis[indices] for axis in points.T], ["x", "y", "z"]
    )


def _triangles_at(points: np.ndarray, mesh: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_sites_at(points, indices) for indices in mesh.T], ["a", "b", "c"]
    )
