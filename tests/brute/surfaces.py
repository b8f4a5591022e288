"""Brute-force reference implementations for grade sections, ground classification, contours and triangulation."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby, pairwise, product
from math import ceil, dist, floor

import numpy as np

from tests.brute.base import Base, components, group_by
from tests.brute.terrain import Tiles, footprint


def optimal_segmentation(x, z):
    """Return the ``(start, end)`` indices of the minimum-cost piecewise linear fit, evaluating every section."""
    x, z = np.array(x), np.array(z)
    costs, best_ends = {len(x) - 1: 0}, {}
    for i in reversed(range(len(x) - 1)):
        totals = {
            j: np.square(
                z[i:j] - z[i] - (z[j] - z[i]) * (x[i:j] - x[i]) / (x[j] - x[i])
            ).sum()
            + 1
            + costs[j]
            for j in range(i + 1, len(x))
        }
        costs[i] = min(totals.values())
        best_ends[i] = min(j for j, total in totals.items() if total <= costs[i] + 1e-9)
    breakpoints = [0]
    while breakpoints[-1] in best_ends:
        breakpoints.append(best_ends[breakpoints[-1]])
    return list(pairwise(breakpoints))


def gift_wrap_delaunay(sites):
    """Return Delaunay triangles by maximising the angle opposite each edge. Sites must be in general position."""
    coords = np.array([complex(x, y) for x, y, _ in sites])
    if len(coords) < 3:
        return []
    nearest = int(np.abs(coords[1:] - coords[0]).argmin()) + 1
    pending = [(0, nearest), (nearest, 0)]
    visited = set()
    triangles = []
    while pending:
        a, b = edge = pending.pop()
        rotations = (coords[a] - coords).conj() * (coords[b] - coords)
        if edge not in visited and (rotations.imag > 0).any():
            c = int(np.where(rotations.imag > 0, np.angle(rotations), -1).argmax())
            triangles.append((sites[a], sites[b], sites[c]))
            visited.update((edge, (b, c), (c, a)))
            pending += (c, b), (a, c)
    return triangles


class Surfaces(Base):
    def route_grade_sections(self):
        rows, lines = [], self.lines()
        for route, profile in group_by(
            self.route_lines_dmr(), lambda row: row[0]
        ).items():
            chainage = [
                0,
                *accumulate(dist(a[:2], b[:2]) for a, b in pairwise(lines[route])),
            ]
            for _, run in groupby(profile, lambda row: row[2] - row[1]):
                deduplicated = (
                    next(group)
                    for _, group in groupby(run, lambda row: chainage[row[2]])
                )
                idx, x, z = zip(
                    *((row[2], chainage[row[2]], row[5]) for row in deduplicated)
                )
                for i, j in optimal_segmentation(x, z):
                    rise = 0 if abs(z[j] - z[i]) < 1e-6 else z[j] - z[i]
                    rows.append(
                        (
                            route,
                            idx[i],
                            idx[j],
                            x[i],
                            x[j],
                            z[i],
                            z[j],
                            1000 * rise / (x[j] - x[i]),
                        )
                    )
        return rows

    def lidar_ground_classes(self):
        rows = []
        noise = {row[:2] for row in self.lidar_outliers() if row[2] < row[3]}
        for sheet, cloud in self.sheets().items():
            rows += [(sheet, seq, "no_height", None) for seq, *_, z in cloud if not z]
            binned = ((seq, (floor(x / 5), floor(y / 5)), z) for seq, x, y, z in cloud)
            valid = [
                (seq, cell, z)
                for seq, cell, z in binned
                if z and (sheet, seq) not in noise
            ]
            surface = {
                cell: min(z for *_, z in group)
                for cell, group in group_by(valid, lambda point: point[1]).items()
            }
            objects = set()
            for radius in (1, 2, 4):
                window = list(product(range(-radius, radius + 1), repeat=2))
                for agg in (min, max):
                    surface = {
                        (x, y): agg(
                            surface.get((x + dx, y + dy), z) for dx, dy in window
                        )
                        for (x, y), z in surface.items()
                    }
                objects |= {seq for seq, cell, z in valid if z - surface[cell] > radius}
            rows += [
                (sheet, seq, "object" if seq in objects else "ground", surface[cell])
                for seq, cell, _ in valid
            ]
        return rows + [(*point, "low_noise", None) for point in noise]

    @cache
    def contour_segments(self):
        """Return contour segments grouped by level, each as a pair of ``(edge, position)`` endpoints."""
        tiles = Tiles(self.table("dmr_tiles"))
        nodes = set()
        segments = defaultdict(list)
        for west, south, east, north in map(footprint, tiles.tiles):
            columns, rows = (
                range(ceil(low / 5), floor(high / 5) + 1)
                for low, high in ((west, east), (south, north))
            )
            nodes.update(product(columns, rows))
        heights = {(i, j): tiles.samples(5 * i, 5 * j)[0][1] for i, j in nodes}

        def interpolate_crossing(level, *endpoints):
            a, b = sorted(endpoints)
            fraction = (level - heights[a]) / (heights[b] - heights[a])
            return (a[0] + b[0], a[1] + b[1]), tuple(
                5 * (p + fraction * (q - p)) for p, q in zip(a, b)
            )

        for i, j in nodes:
            corners = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1)]
            if None in (values := list(map(heights.get, corners))):
                continue
            for level in range(
                2 * floor(min(values) / 2) + 2, floor(max(values)) + 1, 2
            ):
                high = {corner for corner in corners if heights[corner] >= level}
                edges = [
                    edge
                    for edge in pairwise([*corners, corners[0]])
                    if len(high & set(edge)) == 1
                ]
                for pair in (
                    [edges]
                    if len(edges) == 2
                    else ([edge for edge in edges if node in edge] for node in high)
                ):
                    segments[level].append(
                        [interpolate_crossing(level, *edge) for edge in pair]
                    )
        return segments

    def terrain_contours(self):
        rows = []
        for level, segments in self.contour_segments().items():
            contours = components(
                {end for segment in segments for end in segment}, segments
            )
            for contour in group_by(
                segments, lambda segment: id(contours[segment[0]])
            ).values():
                degree = Counter(end for segment in contour for end in segment)
                xs, ys = zip(*(position for _, position in degree))
                length = sum(dist(a[1], b[1]) for a, b in contour)
                closed = 1 not in degree.values()
                rows.append(
                    (
                        level,
                        *min(degree)[0],
                        len(contour),
                        length,
                        closed,
                        min(xs),
                        min(ys),
                        max(xs),
                        max(ys),
                    )
                )
        return rows

    def terrain_triangulation(self):
        rows = []
        grids = {row[0]: row[3:7] for row in self.lidar_rasterize()}
        for sheet, cloud in self.sheets().items():
            x0, y0, width, height = grids[sheet]
            sites, interpolated = {(x, y): (x, y, z) for _, x, y, z in cloud if z}, {}
            for corners in gift_wrap_delaunay(list(sites.values())):
                xs, ys, zs = zip(*corners)
                cols = range(floor((min(xs) - x0) / 5), floor((max(xs) - x0) / 5) + 1)
                for row, col in product(
                    range(floor((y0 - max(ys)) / 5), floor((y0 - min(ys)) / 5) + 1),
                    cols,
                ):
                    a, b, c = (
                        complex(x - (x0 + 5 * col + 2.5), y - (y0 - 5 * row - 2.5))
                        for x, y, _ in corners
                    )
                    edges = (b, c), (c, a), (a, b)
                    weights = [(p.conjugate() * q).imag for p, q in edges]
                    if all(
                        weight >= -1e-6 * abs(p - q)
                        for weight, (p, q) in zip(weights, edges)
                    ):
                        interpolated[row, col] = np.dot(weights, zs) / sum(weights)
            rows += [
                (sheet, *cell, interpolated.get(cell))
                for cell in product(range(height), range(width))
            ]
        return rows
