"""Brute-force reference implementations for route geometry and route-to-way map matching."""

from bisect import bisect_left
from cmath import phase
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import accumulate, combinations, groupby, pairwise
from math import degrees, dist
from statistics import median

import numpy as np

from tests.brute import geometry as g
from tests.brute.base import Base, components, group_by, points


def remove_speed_spikes(matches):
    """Return one ``(way, speed)`` per point, replacing single-point speed spikes with the previous match."""
    result = list(matches)
    for i in range(1, len(matches) - 1):
        if matches[i - 1][1] == matches[i + 1][1] != matches[i][1]:
            result[i] = matches[i - 1]
    return result


def speed_runs(matches):
    """Return the speed and ``(idx, way)`` pairs of each constant-speed run after spike removal."""
    runs = groupby(enumerate(remove_speed_spikes(matches)), lambda item: item[1][1])
    return [(speed, [(idx, way) for idx, (way, _) in run]) for speed, run in runs]


class Routes(Base):
    @cache
    def degrees(self):
        return {
            key: [(*g.to_wgs84(x, y), z) for x, y, z in line]
            for key, line in self.lines().items()
        }

    @cache
    def even(self):
        result = {}
        for key, line in self.degrees().items():
            length = g.ellipsoid_length(line)
            chainage = [0, *accumulate(g.steps(line))]
            result[key] = []
            for k in range(1, int(length // 10) + 1 if length >= 20 else 0):
                target = min(10 * k / length, 1) * chainage[-1]
                i = bisect_left(chainage, target)
                fraction = (target - chainage[i - 1]) / (chainage[i] - chainage[i - 1])
                result[key].append(
                    tuple(a + fraction * (b - a) for a, b in zip(line[i - 1], line[i]))
                )
        return result

    def ways(self):
        return {way["id"]: way for way in self.table("osm_ways")}

    @cache
    def nearest(self, even=False):
        ways = self.ways()
        track = g.Segments(
            {
                key: points(way["geom"])
                for key, way in ways.items()
                if way["maxspeed"] is not None
            }
        )
        lines = self.even() if even else self.degrees()
        return {
            key: [track.nearest(*p[:2]) for p in line]
            for key, line in lines.items()
            if line and len(track.keys)
        }

    @cache
    def matches(self, even=False):
        ways = self.ways()
        return {
            key: [(way, ways[way]["maxspeed"]) for way, *_ in snaps]
            for key, snaps in self.nearest(even).items()
        }

    def vertices_to_wgs84(self):
        return [
            (key, idx, *point)
            for key, line in self.degrees().items()
            for idx, point in enumerate(line)
        ]

    def vertices_to_laea(self):
        projected = (
            (key, idx, g.to_laea(lon, lat), z)
            for key, idx, lon, lat, z in self.vertices_to_wgs84()
        )
        return [(key, idx, x, y, z, y, x) for key, idx, (x, y), z in projected]

    def way_vertices_to_krovak(self):
        return [
            (key, i, *g.to_krovak(*p))
            for key, way in self.ways().items()
            for i, p in enumerate(points(way["geom"]))
        ]

    def route_lengths(self):
        lines = self.lines().items()
        return [
            (
                key,
                len(line),
                g.ellipsoid_length(self.degrees()[key]),
                sum(g.steps(line)),
            )
            for key, line in lines
        ]

    def even_route_lines(self):
        return [
            (key, idx, *point)
            for key, line in self.even().items()
            for idx, point in enumerate(line)
        ]

    def route_simplify(self):
        rows = []
        for key, line in self.lines().items():
            spans = [(0, len(line) - 1)] if line else []
            retained_indices = {end for span in spans for end in span}
            while spans:
                first, last = spans.pop()
                chord = g.Segments({0: [line[first], line[last]]})
                offsets = {
                    i: chord.snap(*line[i][:2])[1][0] for i in range(first + 1, last)
                }
                max_offset = max(offsets.values(), default=0)
                split_idx = next(
                    (i for i, offset in offsets.items() if offset >= max_offset - 1e-7),
                    None,
                )
                if split_idx and offsets[split_idx] > 2:
                    retained_indices.add(split_idx)
                    spans += [(first, split_idx), (split_idx, last)]
            rows += [(key, idx, *line[idx]) for idx in retained_indices]
        return rows

    def route_curves(self):
        """Detect curves, computing curvature as the change in heading over a 100 m window."""
        rows = []
        for key, line in self.lines().items():
            steps = [
                complex(*b[:2]) - complex(*a[:2])
                for a, b in pairwise(line)
                if a[:2] != b[:2]
            ]
            knots, headings = [0], [0]
            for chainage, (prev_step, step) in zip(
                accumulate(map(abs, steps)), pairwise(steps)
            ):
                knots += [
                    chainage - min(abs(prev_step) / 2, 100),
                    chainage + min(abs(step) / 2, 100),
                ]
                headings += [headings[-1], headings[-1] + phase(step / prev_step)]
            samples = np.arange(0, knots[-1] + 60, 10)
            curvatures = (
                np.interp(samples + 50, knots, headings)
                - np.interp(samples - 50, knots, headings)
            ) / 100
            for sign, group in groupby(
                zip(samples, curvatures), lambda sample: np.sign(int(sample[1] * 2000))
            ):
                starts, magnitudes = np.abs(list(group)).T
                if sign and (deflection := degrees(10 * magnitudes.sum())) >= 2:
                    direction = "left" if sign > 0 else "right"
                    rows.append(
                        (
                            key,
                            starts[0],
                            direction,
                            10 * len(magnitudes),
                            deflection,
                            1 / max(magnitudes),
                        )
                    )
        return rows

    def way_loose_ends(self):
        lines = {
            key: [complex(*p) for p, _ in groupby(points(way["geom"]))]
            for key, way in self.ways().items()
        }
        point_refs = group_by(
            ((point, key) for key, line in lines.items() for point in line),
            lambda ref: ref[0],
        )
        way_components = components(
            lines,
            ((refs[0][1], key) for refs in point_refs.values() for _, key in refs),
        )
        way_ids, a, b = map(
            np.array,
            zip(
                *(
                    (key, *ends)
                    for key, line in lines.items()
                    for ends in pairwise(line)
                )
            ),
        )
        rows = []
        for key, line in lines.items():
            for endpoint, neighbour, *_ in (line, line[::-1]) if len(line) > 1 else ():
                local = (endpoint - a) / (b - a)
                gaps = abs(
                    endpoint
                    - np.where(
                        local.real <= 0,
                        a,
                        np.where(local.real >= 1, b, a + local.real * (b - a)),
                    )
                )
                is_parallel = (
                    abs(np.sin(np.angle((endpoint - neighbour) / (b - a)))) < 0.05
                ) & (abs(local.imag * (b - a)) > 1e-5)
                nearby_segments = group_by(
                    np.flatnonzero((gaps <= 5e-5) & (way_ids != key)), way_ids.item
                )
                candidates = [
                    (other in way_components[key], gaps[indices].min(), other)
                    for other, indices in nearby_segments.items()
                    if not min(zip(gaps[indices], is_parallel[indices]))[1]
                    and neighbour not in (*a[indices], *b[indices])
                ]
                if candidates and len(point_refs[endpoint]) == 1:
                    is_connected, gap, other = min(candidates)
                    rows.append(
                        (
                            key,
                            endpoint.real,
                            endpoint.imag,
                            other,
                            gap,
                            not is_connected,
                        )
                    )
        return rows

    def route_shared_track(self):
        segments = {
            key: {
                frozenset((p[:2], q[:2])) for p, q in pairwise(line) if p[:2] != q[:2]
            }
            for key, line in self.lines().items()
        }
        pairs = (
            (a, b, segments[a] & segments[b])
            for a, b in combinations(sorted(segments), 2)
        )
        return [
            (a, b, len(shared), sum(dist(*ends) for ends in shared))
            for a, b, shared in pairs
            if shared
        ]

    def vertex_nearest_way(self):
        return [
            (key, idx, *self.matches()[key][idx], lon, lat)
            for key, snaps in self.nearest(False).items()
            for idx, (_, lon, lat, _) in enumerate(snaps)
        ]

    def route_line_ways(self, even=False):
        return [
            (key, way_matches[0][0], way_matches[-1][0], way, speed)
            for key, matches in self.matches(even).items()
            for speed, run in speed_runs(matches)
            for way, way_matches in group_by(run, lambda item: item[1]).items()
        ]

    def even_route_line_ways(self):
        return self.route_line_ways(even=True)

    def route_tags(self):
        ways, rows = self.ways(), []
        for key, runs in group_by(self.route_line_ways(), lambda row: row[0]).items():
            for value, count in Counter(
                ways[run[3]]["electrified"] for run in runs
            ).items():
                percentage = (Decimal(100 * count) / len(runs)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                rows.append(
                    (
                        key,
                        "electrified",
                        "no" if value is None else value,
                        value is None,
                        float(percentage),
                    )
                )
        return rows

    def route_speed_sections(self):
        rows, lines = [], self.lines()
        for key, matches in self.matches().items():
            chainage = [0.0, *accumulate(g.steps(lines[key]))]
            for section_idx, (speed, run) in enumerate(speed_runs(matches)):
                first = run[0][0]
                last = run[-1][0]
                n_ways = len({way for _, way in run})
                rows.append(
                    (
                        key,
                        section_idx,
                        speed,
                        first,
                        last,
                        n_ways,
                        chainage[first],
                        chainage[: last + 2][-1],
                    )
                )
        return rows

    def route_tag_length_shares(self):
        rows, lines, ways = [], self.lines(), self.ways()
        for key, matches in self.matches().items():
            lengths, steps = Counter(), g.steps(lines[key])
            for step, (way, _) in zip(steps, remove_speed_spikes(matches)):
                for tag in (
                    "electrified",
                    "voltage",
                    "gauge",
                    "maxspeed",
                    "tracks",
                    "usage",
                ):
                    lengths[
                        tag,
                        "unknown" if ways[way][tag] is None else str(ways[way][tag]),
                    ] += step
            rows += [
                (key, *tag, metres, 100 * metres / sum(steps))
                for tag, metres in lengths.items()
                if metres
            ]
        return rows

    def route_match_quality(self):
        rows = []
        for key, matches in self.matches().items():
            dists = [snap[3] for snap in self.nearest(False)[key]]
            spikes = sum(
                old != new for old, new in zip(matches, remove_speed_spikes(matches))
            )
            rows.append(
                (
                    key,
                    len(dists),
                    len(set(matches)),
                    sum(d > 0.001 for d in dists),
                    spikes,
                    median(dists),
                    max(dists),
                )
            )
        return rows

    def network_inventory(self):
        rows = []
        for depth in range(4):
            levels = ("usage", "electrified", "voltage")[:depth]
            for values, ways in group_by(
                self.table("osm_ways"), lambda way: tuple(map(way.get, levels))
            ).items():
                km = [g.ellipsoid_length(points(way["geom"])) / 1000 for way in ways]
                no_maxspeed_km = sum(
                    length for length, way in zip(km, ways) if way["maxspeed"] is None
                )
                rows.append(
                    (
                        depth,
                        *values,
                        *[None] * (3 - depth),
                        len(ways),
                        sum(km),
                        no_maxspeed_km,
                    )
                )
        return rows or [(0, None, None, None, 0, 0, 0)]

    def rail_network_components(self):
        point_refs = [
            (point, key)
            for key, way in self.ways().items()
            for point in points(way["geom"])
        ]
        edges = (
            (a[1], b[1])
            for group in group_by(point_refs, lambda ref: ref[0]).values()
            for a, b in pairwise(group)
        )
        return [
            (key, min(group), len(group))
            for key, group in components(self.ways(), edges).items()
        ]

    def route_catalogue_summary(self):
        lengths = {row[0]: row[2] for row in self.route_lengths()}
        names = {
            station["id"]: station["name"] for station in self.table("all_stations")
        }
        results = self.station_relation(), self.route_line_ways(), self.route_tags()
        stations, runs, tags = (
            group_by(result, lambda row: row[0]) for result in results
        )
        rows = []
        for route in self.table("osm_data_index"):
            key = route["relcislo"]
            stops = [
                names[row[1]]
                for row in sorted(stations[key], key=lambda row: (row[2], row[1]))
            ] or [None]
            limits = [run[4] for run in runs[key]] or [None]
            electrified_pct = (
                sum(tag[4] for tag in tags[key] if tag[2] != "no")
                if tags[key]
                else None
            )
            stop_summary = len(stations[key]), stops[0], stops[-1]
            rows.append(
                (
                    *route.values(),
                    lengths.get(key),
                    *stop_summary,
                    min(limits),
                    max(limits),
                    electrified_pct,
                )
            )
        return rows

    def route_profile_export(self):
        heights = {(row[0], row[2]): row[5] for row in self.even_route_lines_dmr()}
        names = {
            station["id"]: station["name"] for station in self.table("all_stations")
        }
        stops = {
            (row[0], row[2]): row[1]
            for row in sorted(self.even_station_relation(), reverse=True)
        }
        limits = {
            key: remove_speed_spikes(matches)
            for key, matches in self.matches(True).items()
        }
        rows, ways = [], self.ways()
        for key, idx, lon, lat, _ in self.even_route_lines():
            way, speed = limits[key][idx] if limits else (None, None)
            stop = stops.get((key, idx))
            electrified = ways.get(way, {}).get("electrified")
            rows.append(
                (
                    key,
                    idx,
                    lon,
                    lat,
                    heights.get((key, idx)),
                    way,
                    speed,
                    electrified,
                    stop,
                    names.get(stop),
                )
            )
        return rows
