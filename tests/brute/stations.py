"""Brute-force reference implementations for station-to-route matching and station deduplication."""

from collections import Counter
from functools import cache
from itertools import combinations, pairwise
from math import dist, inf

from tests.brute import geometry as g
from tests.brute.base import Base, components, group_by
from tests.brute.routes import remove_speed_spikes


def same_name(a, b):
    return a["name"] is not None and a["name"] == b["name"]


def near(a, b):
    return (
        bool(a["geom"] and b["geom"])
        and dist(a["geom"].values(), b["geom"].values()) <= 0.001
    )


def deduplicate_stations(stations):
    return [
        a
        for a in stations
        if not any(
            b["id"] < a["id"] and (same_name(a, b) or near(a, b)) for b in stations
        )
    ]


class Stations(Base):
    def positions(self):
        return {
            row["id"]: tuple(row["geom"].values())
            for row in self.table("all_stations")
            if row["geom"]
        }

    @cache
    def vertex_station_pairs(self):
        positions = self.positions().items()
        return [
            (key, idx, station, distance)
            for key, idx, lon, lat, _ in self.vertices_to_wgs84()
            for station, position in positions
            if (distance := dist((lon, lat), position)) <= 0.001
        ]

    def station_relation(self):
        rows = []
        for (key, station), pairs in group_by(
            self.vertex_station_pairs(), lambda row: (row[0], row[2])
        ).items():
            _, idx = min((row[3], row[1]) for row in pairs)
            rows.append((key, station, idx, *self.degrees()[key][idx][:2]))
        return rows

    def even_station_relation(self):
        rows, positions = [], self.positions()
        for key, station, *_ in self.station_relation():
            if line := self.even()[key]:
                distances = [dist(point[:2], positions[station]) for point in line]
                min_distance = min(distances)
                idx = next(
                    i
                    for i, distance in enumerate(distances)
                    if distance <= min_distance + 1e-12
                )
                rows.append((key, station, idx, *line[idx][:2]))
        return rows

    def station_nearest_route(self):
        track = g.Segments(self.degrees())
        counts = Counter(row[1] for row in self.station_relation())
        snaps = {
            key: track.nearest(*position)
            for key, position in self.positions().items()
            if len(track.keys)
        }
        return [
            (key, *snap[:3], counts[key], bool(snap[3] <= 0.001 and not counts[key]))
            for key, snap in snaps.items()
        ]

    def station_duplicates(self):
        stations, rows = self.table("all_stations"), []
        for a in stations:
            candidates = [b for b in stations if b["id"] < a["id"]]
            match_ids = [
                min((b["id"] for b in candidates if rule(a, b)), default=None)
                for rule in (same_name, near)
            ]
            if match_ids != [None, None]:
                rows.append((a["id"], a["name"], *match_ids))
        return rows

    def station_clusters(self):
        stations = self.table("all_stations")
        pairs = (
            (a["id"], b["id"])
            for a, b in combinations(stations, 2)
            if same_name(a, b) or near(a, b)
        )
        return [
            (key, min(group), len(group))
            for key, group in components([a["id"] for a in stations], pairs).items()
        ]

    def route_station_legs(self):
        rows, lines = [], self.lines()
        for key, stops in group_by(self.station_relation(), lambda row: row[0]).items():
            steps = g.steps(lines[key])
            limits = [
                speed
                for _, speed in remove_speed_spikes(
                    self.matches().get(key, [(None, 0)] * len(steps))
                )
            ]
            for leg_idx, ((start, a), (end, b)) in enumerate(
                pairwise(sorted((row[2], row[1]) for row in stops))
            ):
                leg = range(start, end)
                seconds = (
                    sum(3.6 * steps[i] / limits[i] for i in leg)
                    if all(limits[i] > 0 for i in leg)
                    else None
                )
                rows.append((key, leg_idx, a, b, sum(steps[start:end]), seconds))
        return rows

    def station_travel_times(self):
        route_counts = Counter(row[1] for row in self.station_relation())
        legs = [
            (row[2], row[3], row[5])
            for row in self.route_station_legs()
            if row[5] is not None
        ]
        groups = components(route_counts, (leg[:2] for leg in legs))
        hubs = {
            key: min(group, key=lambda station: (-route_counts[station], station))
            for key, group in groups.items()
        }
        times = {key: 0 if hub == key else inf for key, hub in hubs.items()}
        prev_times = None
        while times != prev_times:
            prev_times = dict(times)
            for a, b, seconds in legs:
                times[a], times[b] = min(times[a], times[b] + seconds), min(
                    times[b], times[a] + seconds
                )
        return [(key, hubs[key], seconds) for key, seconds in times.items()]
