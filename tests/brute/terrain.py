"""Brute-force reference implementations for raster tiles, LiDAR point clouds and route elevation profiles."""

from collections import defaultdict
from functools import cache
from itertools import groupby, pairwise, product
from math import dist, floor, sqrt
from statistics import linear_regression, median

import numpy as np

from tests.brute import geometry as g
from tests.brute.base import Base, group_by, mean


class Tiles:
    def __init__(self, tiles):
        self.tiles = sorted(tiles, key=lambda tile: tile["rid"])
        self.boxes = np.array([footprint(tile) for tile in self.tiles]).reshape(-1, 4).T

    def meeting(self, west, south, east, north):
        boxes = self.boxes
        intersects = (
            (boxes[0] <= east)
            & (west <= boxes[2])
            & (boxes[1] <= north)
            & (south <= boxes[3])
        )
        return [self.tiles[i] for i in np.flatnonzero(intersects)]

    def samples(self, x, y):
        """Return ``(rid, height)`` for each tile covering the point, or ``[(None, None)]`` if there is none."""
        return [
            (tile["rid"], height_at(tile, x, y)) for tile in self.meeting(x, y, x, y)
        ] or [(None, None)]


def footprint(tile):
    return (
        tile["x0"],
        tile["y0"] - tile["height"] * tile["cell"],
        tile["x0"] + tile["width"] * tile["cell"],
        tile["y0"],
    )


def height_at(tile, x, y):
    col = floor((x - tile["x0"]) / tile["cell"])
    row = floor((tile["y0"] - y) / tile["cell"])
    in_bounds = 0 <= col < tile["width"] and 0 <= row < tile["height"]
    return tile["elevations"][row * tile["width"] + col] if in_bounds else None


def cell_centres(tile):
    cells = product(range(tile["height"]), range(tile["width"]))
    for (row, col), z in zip(cells, tile["elevations"]):
        if z is not None:
            yield tile["x0"] + (col + 0.5) * tile["cell"], tile["y0"] - (
                row + 0.5
            ) * tile["cell"], z


def cut_into_tiles(rasters, size, rid_offset=0):
    """Split ``{sheet: (x0, y0, cell, heights)}`` rasters into tiles with sequential ids."""
    tiles = []
    for sheet in sorted(rasters, key=str.encode):
        x0, y0, cell, heights = rasters[sheet]
        for row, col in product(
            range(0, heights.shape[0], size), range(0, heights.shape[1], size)
        ):
            window = heights[row : row + size, col : col + size]
            keys = {
                "rid": rid_offset + len(tiles) + 1,
                "sheet_id": sheet,
                "tile_row": row // size,
                "tile_col": col // size,
            }
            extent = {
                "x0": x0 + col * cell,
                "y0": y0 - row * cell,
                "width": window.shape[1],
                "height": window.shape[0],
            }
            values = [None if np.isnan(z) else float(z) for z in window.flat]
            tiles.append({**keys, **extent, "cell": cell, "elevations": values})
    return tiles


def describe(tile):
    valid = [z for z in tile["elevations"] if z is not None]
    summary = (
        len(valid),
        min(valid, default=None),
        max(valid, default=None),
        mean(valid),
        tile["elevations"][0],
    )
    return *list(tile.values())[:8], *summary


def fill_nodata(grid, max_distance=100):
    filled, (rows, cols) = grid.copy(), np.nonzero(~np.isnan(grid))
    for row, col in np.argwhere(np.isnan(grid)):
        dr, dc = rows - row, cols - col
        dist_sq = dr * dr + dc * dc
        sources = []
        for quadrant in (
            (dc > 0) & (dr >= 0),
            (dc <= 0) & (dr > 0),
            (dc < 0) & (dr <= 0),
            (dc >= 0) & (dr < 0),
        ):
            if len(
                candidates := np.flatnonzero(quadrant & (dist_sq <= max_distance**2))
            ):
                sources.append(candidates[np.argmin(dist_sq[candidates])])
        if sources:
            filled[row, col] = np.average(
                grid[rows[sources], cols[sources]],
                weights=1 / np.sqrt(dist_sq[sources]),
            )
    return filled


def repair_height(z, terrain):
    replaced = z < 50 or (terrain is not None and abs(z - terrain) > 100)
    return replaced, terrain if replaced else z


def build_smoothed_profile(key, samples, preceding):
    """Build profile rows from ``(source_idx, x, y, height)`` samples using a trailing moving average of height."""
    means = (
        mean(row[3] for row in samples[max(0, i - preceding) : i + 1])
        for i in range(len(samples))
    )
    smoothed = [(*sample[:3], z) for sample, z in zip(samples, means) if z is not None]
    return [(key, idx, *row) for idx, row in enumerate(smoothed)]


class Terrain(Base):
    @cache
    def fine(self, even=False):
        tiles = Tiles(self.table("dmr_tiles"))
        project = g.to_krovak if even else lambda x, y: (x, y)
        lines = self.even() if even else self.lines()
        return {
            key: [(*p, *tiles.samples(*project(*p[:2]))[0]) for p in line]
            for key, line in lines.items()
        }

    @cache
    def coarse(self, even=False):
        tiles = Tiles(self.table("dtm_tiles"))
        lines = self.even() if even else self.degrees()
        return {
            key: [tiles.samples(*g.to_laea(*p[:2])) for p in line]
            for key, line in lines.items()
        }

    def vertex_terrain_samples(self):
        return [
            (key, idx, *row[3:])
            for key, line in self.fine().items()
            for idx, row in enumerate(line)
        ]

    def vertex_height_repair(self):
        return [
            (key, idx, sample_idx, rid, z, terrain, *repair_height(z, terrain))
            for key, line in self.lines().items()
            for idx, (_, _, z) in enumerate(line)
            for sample_idx, (rid, terrain) in enumerate(self.coarse()[key][idx])
        ]

    def route_lines_dmr(self, even=False):
        rows = []
        for key, line in self.fine(even).items():
            rows += build_smoothed_profile(
                key,
                [
                    (i, x, y, z)
                    for i, (x, y, _, rid, z) in enumerate(line)
                    if rid is not None
                ],
                30,
            )
        return rows

    def even_route_lines_dmr(self):
        return self.route_lines_dmr(even=True)

    def route_lines_dtm(self, even=False):
        rows = []
        for key, line in (self.even() if even else self.lines()).items():
            dtm = self.coarse(even)[key]
            samples = [
                (i, x, y, repair_height(z, terrain)[1])
                for i, (x, y, z) in enumerate(line)
                for _, terrain in dtm[i]
            ]
            rows += build_smoothed_profile(key, samples, 10)
        return rows

    def even_route_lines_dtm(self):
        return self.route_lines_dtm(even=True)

    def route_profiles_refresh(self):
        stored = self.table("dmr_tiles")
        new_tiles = cut_into_tiles(
            self.filled(), 32, max((tile["rid"] for tile in stored), default=0)
        )
        updated = self.having(dmr_tiles=stored + new_tiles)
        refreshed = {
            key for key, line in updated.fine().items() if line != self.fine()[key]
        }
        return [(*row, row[0] in refreshed) for row in updated.route_lines_dmr()]

    def route_gradients(self):
        rows = []
        for key, line in group_by(self.route_lines_dmr(), lambda row: row[0]).items():
            pairs = [
                (a, b)
                for a, b in pairwise(line)
                if b[2] - a[2] == 1 and a[3:5] != b[3:5]
            ]
            runs = [dist(a[3:5], b[3:5]) for a, b in pairs]
            rises = [b[5] - a[5] if abs(b[5] - a[5]) >= 1e-6 else 0 for a, b in pairs]
            heights = [row[5] for row in line]
            ascent_descent = sum(rise for rise in rises if rise > 0), sum(
                -rise for rise in rises if rise < 0
            )
            max_gradient = max(
                (1000 * abs(rise) / run for rise, run in zip(rises, runs)), default=None
            )
            rows.append(
                (
                    key,
                    min(heights),
                    max(heights),
                    len(runs),
                    sum(runs),
                    *ascent_descent,
                    max_gradient,
                )
            )
        return rows

    def stretches(self, classify):
        for key, line in self.fine().items():
            for label, group in groupby(
                range(len(line)), lambda idx: classify(*line[idx][2:])
            ):
                span = list(group)
                if label:
                    yield (key, span[0], span[-1], label), line[span[0] : span[-1] + 1]

    def route_earthworks(self):
        def classify(z, _, terrain):
            is_earthwork = (
                terrain is not None and z >= 50 and 3 < abs(z - terrain) <= 100
            )
            return is_earthwork and ("above" if z > terrain else "below")

        return [
            (*fields, sum(g.steps(run)), max(abs(p[2] - p[4]) for p in run))
            for fields, run in self.stretches(classify)
        ]

    def route_terrain_gaps(self):
        gaps = self.stretches(
            lambda _, rid, terrain: terrain is None
            and ("no_tile" if rid is None else "nodata")
        )
        return [
            (
                *fields,
                *(agg(p[axis] for p in run) for agg in (min, max) for axis in (0, 1)),
            )
            for fields, run in gaps
        ]

    def heights(self):
        return [
            (
                key,
                idx,
                {
                    "survey": z if z >= 50 else None,
                    "dmr": dmr_z,
                    "dtm": self.coarse()[key][idx][0][1],
                },
            )
            for key, line in self.fine().items()
            for idx, (_, _, z, _, dmr_z) in enumerate(line)
        ]

    def route_height_sources(self):
        diffs_by_pair = defaultdict(dict)
        for key, idx, z in self.heights():
            for a, b in (("survey", "dmr"), ("survey", "dtm"), ("dmr", "dtm")):
                if None not in (z[a], z[b]):
                    diffs_by_pair[key, f"{a}_{b}"][idx] = abs(z[a] - z[b])
        return [
            (
                *pair,
                len(diffs),
                mean(diffs.values()),
                sqrt(mean(d * d for d in diffs.values())),
                max(diffs.values()),
                max(diffs, key=diffs.get),
            )
            for pair, diffs in diffs_by_pair.items()
        ]

    def dtm_calibration_model(self):
        training_pairs = [
            (z["dtm"], z["dmr"])
            for _, _, z in self.heights()
            if None not in (z["dtm"], z["dmr"])
        ]
        fit = (
            linear_regression(*zip(*training_pairs))
            if len({pair[0] for pair in training_pairs}) > 1
            else None
        )

        def select_height(z):
            if z["dmr"] is not None:
                return "dmr", z["dmr"]
            return (
                ("model", fit.intercept + fit.slope * z["dtm"])
                if fit and z["dtm"] is not None
                else ("none", None)
            )

        return [(key, idx, *select_height(z)) for key, idx, z in self.heights()]

    def raster_profile(self):
        rows = []
        for name in ("dmr_tiles", "dtm_tiles"):
            if tiles := Tiles(self.table(name)).tiles:
                west, south, east, north = zip(*map(footprint, tiles))
                cells = [z for tile in tiles for z in tile["elevations"]]
                sizes = {(tile["width"], tile["height"]) for tile in tiles}
                same_scale = len({tile["cell"] for tile in tiles}) == 1
                shifts = [
                    (tile[axis] - tiles[0][axis]) / tile["cell"]
                    for tile in tiles
                    for axis in ("x0", "y0")
                ]
                counts = (
                    len(tiles),
                    len({tile["sheet_id"] for tile in tiles}),
                    len(cells),
                    cells.count(None),
                )
                flags = (
                    same_scale,
                    len(sizes) == 1,
                    same_scale and all(abs(s - round(s)) <= 1e-6 for s in shifts),
                )
                rows.append(
                    (
                        name,
                        *counts,
                        min(west),
                        min(south),
                        max(east),
                        max(north),
                        *map(max, zip(*sizes)),
                        *flags,
                    )
                )
        return rows

    def terrain_overview(self):
        tiles = Tiles(self.table("dmr_tiles"))
        cells = defaultdict(list)
        for tile in tiles.tiles:
            overlaps = [
                footprint(other)
                for other in tiles.meeting(*footprint(tile))
                if other["rid"] < tile["rid"]
            ]
            for x, y, z in cell_centres(tile):
                if not any(
                    west <= x <= east and south <= y <= north
                    for west, south, east, north in overlaps
                ):
                    cells[floor(x / 30), floor(y / 30)].append(z)
        return [
            (*cell, len(zs), min(zs), mean(zs), max(zs)) for cell, zs in cells.items()
        ]

    def terrain_seams(self):
        tiles, rows = Tiles(self.table("dmr_tiles")), []
        for a in tiles.tiles:
            for b in (
                tile for tile in tiles.meeting(*footprint(a)) if tile["rid"] > a["rid"]
            ):
                diffs = [
                    abs(z - other_z)
                    for x, y, z in cell_centres(a)
                    if (other_z := height_at(b, x, y)) is not None
                ]
                if diffs:
                    rows.append(
                        (a["rid"], b["rid"], len(diffs), mean(diffs), max(diffs))
                    )
        return rows

    @cache
    def sheets(self):
        """Return the deduplicated, sorted ``(seq, x, y, z)`` points for each sheet."""
        sheets = group_by(self.table("lidar_points"), lambda point: point["sheet_id"])
        return {
            sheet: sorted({tuple(point.values())[1:] for point in rows})
            for sheet, rows in sheets.items()
        }

    @cache
    def lidar_rasterize(self):
        rows = []
        for sheet, cloud in self.sheets().items():
            x0, y0 = (
                min(point[1] for point in cloud) - 2.5,
                max(point[2] for point in cloud) + 2.5,
            )
            cells = {
                (floor((y0 - y) / 5), floor((x - x0) / 5)): z or None
                for _, x, y, z in cloud
            }
            height, width = (max(axis) + 1 for axis in zip(*cells))
            rows += [
                (sheet, *cell, x0, y0, width, height, z) for cell, z in cells.items()
            ]
        return rows

    @cache
    def grids(self):
        grids = {}
        for sheet, row, col, x0, y0, width, height, z in self.lidar_rasterize():
            if sheet not in grids:
                grids[sheet] = x0, y0, 5.0, np.full((height, width), np.nan)
            grids[sheet][3][row, col] = z
        return grids

    @cache
    def filled(self):
        return {
            sheet: (*grid[:3], fill_nodata(grid[3]))
            for sheet, grid in self.grids().items()
        }

    def raster_fill_nodata(self):
        return [
            (
                (sheet, *idx, None, False)
                if np.isnan(z)
                else (sheet, *idx, z, bool(np.isnan(self.grids()[sheet][3][idx])))
            )
            for sheet, grid in self.filled().items()
            for idx, z in np.ndenumerate(grid[3])
        ]

    def terrain_build(self):
        return list(map(describe, cut_into_tiles(self.filled(), 32)))

    def stream_terrain_tiles(self):
        return [row[1:] for row in self.terrain_build()]

    def terrain_change(self):
        tiles, rows = Tiles(self.table("dmr_tiles")), []
        for sheet, cells in group_by(
            self.lidar_rasterize(), lambda row: row[0]
        ).items():
            pairs = [
                (z, tiles.samples(x0 + 5 * col + 2.5, y0 - 5 * row - 2.5)[0][1])
                for _, row, col, x0, y0, _, _, z in cells
                if z is not None
            ]
            changes = [z - stored for z, stored in pairs if stored is not None]
            gains = [d for d in changes if d > 1]
            losses = [-d for d in changes if d < -1]
            rows.append(
                (
                    sheet,
                    len(pairs),
                    len(changes),
                    len(gains),
                    len(losses),
                    25 * sum(gains),
                    25 * sum(losses),
                )
            )
        return rows

    def lidar_sheet_stats(self):
        rows = []
        raw_points = group_by(
            self.table("lidar_points"), lambda point: point["sheet_id"]
        )
        for sheet, cloud in self.sheets().items():
            _, xs, ys, zs = zip(*cloud)
            heights = [z for z in zs if z] or [None]
            area = (max(xs) - min(xs)) * (max(ys) - min(ys))
            extent = min(xs), max(xs), min(ys), max(ys), min(heights), max(heights)
            density = len(cloud) / area if area else None
            rows.append(
                (
                    sheet,
                    len(raw_points[sheet]),
                    len(cloud),
                    zs.count(0),
                    *extent,
                    mean(heights),
                    density,
                )
            )
        return rows

    def lidar_outliers(self):
        rows = []
        for sheet, cloud in self.sheets().items():
            for block in group_by(
                (p for p in cloud if p[3]),
                lambda p: (floor(p[1] / 25), floor(p[2] / 25)),
            ).values():
                median_z = median(point[3] for point in block)
                rows += [
                    (sheet, seq, z, median_z)
                    for seq, _, _, z in block
                    if len(block) >= 5 and abs(z - median_z) > 10
                ]
        return rows

    def lidar_track_heights(self):
        _, xs, ys, zs = (
            np.array([p for cloud in self.sheets().values() for p in cloud if p[3]])
            .reshape(-1, 4)
            .T
        )
        return [
            (
                key,
                idx,
                len(nearby_heights),
                nearby_heights.min(),
                median(nearby_heights),
            )
            for key, line in self.lines().items()
            for idx, (x, y, _) in enumerate(line)
            if len(nearby_heights := zs[(xs - x) ** 2 + (ys - y) ** 2 <= 25])
        ]
