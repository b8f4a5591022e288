"""Reference implementations of OpenStreetMap response parsing and imports."""

import json
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise

import numpy as np

from tests.brute.base import Base, components, group_by, points
from tests.brute.geometry import Segments
from tests.brute.stations import deduplicate_stations

TEXTS = ("electrified", "gauge", "usage")
INTEGERS = ("voltage", "maxspeed", "tracks")
WAY_COLUMNS = ("id", "electrified", "voltage", "gauge", "maxspeed", "tracks", "usage")
ELEMENT_DEFAULTS = {
    "type": None,
    "id": None,
    "lon": None,
    "lat": None,
    "tags": {},
    "geometry": [],
    "members": [],
}


def entries(response):
    try:
        elements = json.loads(response["body"])["elements"]
    except (TypeError, ValueError, KeyError):
        return None
    return (
        elements
        if response["http_status"] == 200 and isinstance(elements, list)
        else None
    )


def element_coordinates(element):
    return [(point["lon"], point["lat"]) for point in element.get("geometry", [])]


def member_lines(relation):
    members = enumerate(relation["members"])
    return {
        idx: element_coordinates(member)
        for idx, member in members
        if member.get("type") == "way" and len(element_coordinates(member)) > 1
    }


def parse_integer(text):
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]{1,9}", text.strip(" "))
        else None
    )


def parse_route_number(ref):
    """Parse a ``ref`` tag and return ``(route_number, is_valid)``."""
    if ref in (None, "-"):
        return None, True
    if " " in ref:
        if not re.fullmatch("[0-9]+", ref.replace(" ", "")):
            return None, False
        ref = str(int(ref.replace(" ", "")))
    return ref, len(ref) <= 6


def is_rail(element):
    return element["type"] == "way" and element["tags"].get("railway") == "rail"


def is_stop(element):
    return element["type"] == "node" and element["tags"].get("railway") in (
        "station",
        "halt",
        "stop",
    )


def is_route(element):
    return element["type"] == "relation" and element["request"] == "route"


def orientation(a, b, c):
    return np.sign((b - a).real * (c - a).imag - (b - a).imag * (c - a).real)


def on_segment(a, b, c):
    in_bounds = [
        (np.minimum(f(a), f(b)) <= f(c)) & (f(c) <= np.maximum(f(a), f(b)))
        for f in (np.real, np.imag)
    ]
    return (orientation(a, b, c) == 0) & in_bounds[0] & in_bounds[1]


def contains_point(border, point):
    a, b = border.a, border.b
    spans_y = (a.imag > point.imag) != (b.imag > point.imag)
    crossing_x = (
        a[spans_y].real
        + (point.imag - a[spans_y].imag) * (b - a)[spans_y].real / (b - a)[spans_y].imag
    )
    return (crossing_x > point.real).sum() % 2 == 1 or on_segment(a, b, point).any()


def intersects_border(border, p, q):
    a, b = border.a, border.b
    return (
        (orientation(a, b, p) * orientation(a, b, q) < 0)
        & (orientation(p, q, a) * orientation(p, q, b) < 0)
        | on_segment(p, q, a)
    ).any()


def way_summary(way):
    return *map(way.get, WAY_COLUMNS), len(way["geom"] or [])


def station_summary(station):
    return (
        station["id"],
        station["name"],
        *(station["geom"] or {"x": None, "y": None}).values(),
    )


def monday(row):
    return row["fetched_at"].date() - timedelta(row["fetched_at"].weekday())


class Osm(Base):
    @cache
    def elements(self):
        responses = sorted(
            self.table("osm_responses"),
            key=lambda row: (row["fetched_at"], row["response_id"]),
        )
        return [
            {**ELEMENT_DEFAULTS, **element, **row, "pos": pos}
            for row in responses
            for pos, element in enumerate(entries(row) or [])
        ]

    @cache
    def at_home(self):
        border = Segments(
            {
                ring["ring_id"]: points(ring["geom"])
                for ring in self.table("border_rings")
            }
        )
        in_country = []
        for element in self.elements():
            coords = {
                "way": element_coordinates(element),
                "node": [(element["lon"], element["lat"])],
            }.get(element["type"], [])
            coords = [
                np.complex128(complex(*point)) for point in coords if None not in point
            ]
            if any(contains_point(border, point) for point in coords) or any(
                intersects_border(border, *segment) for segment in pairwise(coords)
            ):
                in_country.append(element)
        return in_country

    def osm_elements_read(self):
        return [
            (
                *map(element.get, ("response_id", "pos", "type", "id", "lon", "lat")),
                *map(element["tags"].get, ("railway", "name")),
                *(len(element[field]) for field in ("tags", "geometry", "members")),
            )
            for element in self.elements()
        ]

    def osm_elements_in_country(self):
        return [
            tuple(map(element.get, ("response_id", "pos", "type", "id")))
            for element in self.at_home()
        ]

    def osm_element_validation(self):
        rows = []
        for element in self.elements():
            tags, violations = element["tags"], {}
            if is_rail(element):
                violations["geometry", "too_short"] = len(element["geometry"]) < 2
                violations |= {
                    (tag, "too_long"): len(tags.get(tag, "")) > 20 for tag in TEXTS
                }
                violations |= {
                    (tag, "not_integer"): tag in tags
                    and parse_integer(tags[tag]) is None
                    for tag in INTEGERS
                }
            elif is_stop(element) or is_route(element):
                violations["name", "missing"] = "name" not in tags
                violations["name", "too_long"] = len(tags.get("name", "")) > (
                    254 if is_stop(element) else 200
                )
                violations["position", "missing"] = is_stop(element) and None in (
                    element["lon"],
                    element["lat"],
                )
                violations["ref", "bad_ref"] = (
                    is_route(element) and not parse_route_number(tags.get("ref"))[1]
                )
            violations["id", "missing"] = bool(violations) and element["id"] is None
            record_key, element_key = (element["response_id"], element["pos"]), (
                element["type"],
                element["id"],
            )
            rows += [
                (*record_key, *rule, *element_key)
                for rule, is_violated in violations.items()
                if is_violated
            ]
        return rows

    def relations(self):
        routes = (
            element
            for element in self.elements()
            if is_route(element) and element["id"] is not None
        )
        return {
            route_id: group[0]
            for route_id, group in group_by(
                routes, lambda element: element["id"]
            ).items()
        }

    def listed(self):
        parents = (
            element for element in self.elements() if element["request"] == "catalogue"
        )
        return [
            member["ref"]
            for parent in parents
            for member in parent["members"]
            if "ref" in member
        ]

    def added_routes(self):
        new_ids = set(self.listed()) - {
            route["relcislo"] for route in self.table("osm_data_index")
        }
        for route_id, relation in self.relations().items():
            tags = relation["tags"]
            route_number, is_valid = parse_route_number(tags.get("ref"))
            if (
                route_id in new_ids
                and tags.get("abandoned") != "yes"
                and is_valid
                and "name" in tags
                and len(tags["name"]) <= 200
            ):
                yield route_id, route_number, tags["name"]

    def osm_routes_import(self):
        existing_routes = [
            (*route.values(), False) for route in self.table("osm_data_index")
        ]
        return existing_routes + [(*route, True) for route in self.added_routes()]

    def osm_rails_import(self):
        relations = self.relations()
        lines = (
            (route_id, idx, line)
            for route_id, *_ in self.added_routes()
            for idx, line in member_lines(relations[route_id]).items()
        )
        return [
            (gid, route_id, idx, len(line), *line[0], *line[-1])
            for gid, (route_id, idx, line) in enumerate(lines, 1)
        ]

    def osm_route_continuity(self):
        rows = []
        for route_id, relation in self.relations().items():
            edges = [(line[0], line[-1]) for line in member_lines(relation).values()]
            degrees = Counter(node for edge in edges for node in edge)
            num_dangles = sum(n == 1 for n in degrees.values())
            num_junctions = sum(n > 2 for n in degrees.values())
            num_components = len(
                {min(component) for component in components(degrees, edges).values()}
            )
            topologies = {
                "empty": not edges,
                "branch": num_junctions,
                "gap": num_components > 1,
                "ring": not num_dangles,
                "line": True,
            }
            rows.append(
                (
                    route_id,
                    len(edges),
                    num_dangles,
                    num_junctions,
                    num_components,
                    next(filter(topologies.get, topologies)),
                )
            )
        return rows

    def fetched_ways(self):
        """Map each way id to its valid fetched versions, in load order."""
        ways = [
            {
                "id": element["id"],
                **{tag: element["tags"].get(tag) for tag in TEXTS},
                **{tag: parse_integer(element["tags"].get(tag)) for tag in INTEGERS},
                "geom": [{"x": x, "y": y} for x, y in element_coordinates(element)],
                "response_id": element["response_id"],
            }
            for element in self.at_home()
            if is_rail(element)
            and element["id"] is not None
            and len(element["geometry"]) > 1
        ]
        return group_by(
            (way for way in ways if all(len(way[tag] or "") <= 20 for tag in TEXTS)),
            lambda way: way["id"],
        )

    def added_ways(self):
        existing_ways = self.ways()
        return [
            versions[0]
            for way_id, versions in self.fetched_ways().items()
            if way_id not in existing_ways
        ]

    def osm_ways_import(self):
        ways = [(way, False) for way in self.table("osm_ways")] + [
            (way, True) for way in self.added_ways()
        ]
        return [
            (*way_summary(way), *(points(way["geom"]) or [(None, None)])[0], is_new)
            for way, is_new in ways
        ]

    def stream_ways_import(self):
        return [(*way_summary(way), way["response_id"]) for way in self.added_ways()]

    def upserted_ways(self):
        return list(
            (
                self.ways()
                | {
                    way_id: versions[-1]
                    for way_id, versions in self.fetched_ways().items()
                }
            ).values()
        )

    def osm_ways_upsert(self):
        existing_ways = self.ways()

        def get_upsert_action(way):
            if way["id"] not in existing_ways:
                return "inserted"
            return (
                "kept"
                if all(
                    way[column] == value
                    for column, value in existing_ways[way["id"]].items()
                )
                else "updated"
            )

        return [
            (*way_summary(way), get_upsert_action(way)) for way in self.upserted_ways()
        ]

    def route_tags_after_way_upsert(self):
        snapshots = self, self.having(osm_ways=self.upserted_ways())
        old, new = (
            {(row[0], row[2], row[3]): row[4] for row in snapshot.route_tags()}
            for snapshot in snapshots
        )
        return [
            (*key, old.get(key), new.get(key))
            for key in old | new
            if old.get(key) != new.get(key)
        ]

    def merged_stations(self, existing_stations, week=None):
        stations = {station["id"]: station for station in existing_stations}
        for element in self.at_home():
            name = element["tags"].get("name")
            is_valid = (
                is_stop(element)
                and element["id"] is not None
                and name is not None
                and len(name) <= 254
            )
            if is_valid and week in (None, monday(element)):
                geom = {"x": element["lon"], "y": element["lat"]}
                stations.setdefault(
                    element["id"],
                    {"id": element["id"], "name": name, "geom": geom, "week": week},
                )
        return deduplicate_stations(list(stations.values()))

    def osm_stations_import(self):
        return [
            (*station_summary(row), "week" in row)
            for row in self.merged_stations(self.table("all_stations"))
        ]

    def osm_stations_weekly_imports(self):
        stations = self.table("all_stations")
        for week in sorted(set(map(monday, self.table("osm_responses")))):
            stations = self.merged_stations(stations, week)
        return [
            (*station_summary(station), station.get("week")) for station in stations
        ]

    def stream_station_relation(self):
        stations = self.merged_stations(self.table("all_stations"))
        names_by_id = {station["id"]: station["name"] for station in stations}
        return [
            (*row[:3], names_by_id[row[1]])
            for row in self.having(all_stations=stations).station_relation()
        ]

    def osm_import_all(self):
        results = {
            "osm_data_index": self.osm_routes_import(),
            "osm_rails": self.osm_rails_import(),
            "osm_ways": self.osm_ways_import(),
            "all_stations": self.osm_stations_import(),
        }
        rows = []
        for name, result in results.items():
            before = (
                set()
                if name == "osm_rails"
                else {next(iter(row.values())) for row in self.table(name)}
            )
            after = {row[0] for row in result}
            rows.append(
                (
                    name,
                    len(before),
                    len(after - before),
                    len(before - after),
                    len(after),
                )
            )
        return rows

    def stream_import_progress(self):
        rows = []
        for key, group in group_by(
            self.table("osm_responses"),
            lambda r: (r["fetched_at"].date(), r["request"]),
        ).items():
            bodies = [
                entries(response)
                for response in group
                if response["http_status"] == 200
            ]
            rows.append(
                (
                    *key,
                    len(group),
                    len(group) - len(bodies),
                    bodies.count(None),
                    sum(len(b or []) for b in bodies),
                )
            )
        return rows

    def duplicate_keys(self):
        records = [
            (e["type"], e["id"], e["fetched_at"])
            for e in self.elements()
            if e["type"] in ("node", "way", "relation")
        ]
        records += [
            ("delivery", row["relcislo"], row["sent_at"]) for row in self.deliveries()
        ]
        groups = group_by(
            (record for record in records if record[1] is not None),
            lambda record: record[:2],
        )
        return [
            (*key, len(group), min(group)[2], max(group)[2])
            for key, group in groups.items()
            if len(group) > 1
        ]

    def orphan_routes(self):
        known_ids = {
            None,
            *(route["relcislo"] for route in self.table("osm_data_index")),
        }
        fetched_routes = self.relations()
        references = [("delivery", row["relcislo"]) for row in self.deliveries()] + [
            ("catalogue", route_id) for route_id in self.listed()
        ]
        return [
            (source, route_id, n, route_id in fetched_routes)
            for (source, route_id), n in Counter(references).items()
            if route_id not in known_ids
        ]
