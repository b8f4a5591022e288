"""A small railway dataset covering the edge cases that the input schemas allow.

All test data is synthetic, including names, URLs, and deliberately malformed response bodies and files.
"""

from datetime import UTC, datetime, timedelta
from math import cos, inf, nan, sin
from random import Random
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import formats
from tests.brute.geometry import to_laea, to_wgs84
from tests.formats import response_body, osm_element, osm_member
from trackbed.schemas import TABLES

X0, Y0 = -743_000.0, -1_043_000.0
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)


def write_tables(output_dir, tables):
    """Write each table, given as a list of tuples, to Parquet in the layout that the queries expect."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name].ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def point_at(east, north, z=300.0):
    return X0 + east, Y0 + north, z


def lon_lat_at(east, north):
    return to_wgs84(X0 + east, Y0 + north)


def with_measures(line):
    return [(*point, float(index)) for index, point in enumerate(line)]


class EdgeCaseRailway:
    """Generate rows for all input tables, based on a trunk line and its branch."""

    def __init__(self, seed=7):
        self.random = Random(seed)
        self.trunk = self.wander(0, 0, 0.4, 150)
        self.branch = self.wander(
            self.trunk[60][0] - X0, self.trunk[60][1] - Y0, 1.9, 50
        )

    def tables(self):
        return {
            "osm_data_index": [
                (key, None if key % 4 == 0 else f"0{key}", f"Route {key % 5}")
                for key in range(-1, 30)
            ],
            "processed_routes_line": self.lines(),
            "osm_ways": self.ways(),
            "all_stations": self.stations(),
            "dmr_tiles": self.fine_tiles(),
            "dtm_tiles": self.coarse_tiles(),
            "border_rings": self.rings(),
            "route_deliveries": self.deliveries(),
            "lidar_points": self.laser_points(),
            "osm_responses": self.responses(),
            "sheet_feeds": self.feeds(),
            "source_files": [
                (path, MONDAY, content) for path, content in self.files().items()
            ],
            "route_responses": self.further_responses(),
            "track_surveys": self.further_surveys(),
        }

    def wander(self, east, north, heading, num_vertices):
        """Generate a random-walk line with some duplicate vertices and outlier elevations."""
        line = []
        for index in range(num_vertices):
            z = self.random.choices(
                [300 + 6 * sin(index / 7), 0.0, 49.0, 50.0, 900.0], [30, 1, 1, 1, 1]
            )[0]
            line.append(point_at(round(east, 2), round(north, 2), round(z, 2)))
            heading += self.random.gauss(0, 0.08)
            step = self.random.choices([self.random.uniform(4, 16), 0], [20, 1])[0]
            east = east + step * cos(heading)
            north = north + step * sin(heading)
        return line

    def mapped(self, line, offset=0.8):
        """Simulate OSM geometry by slightly offsetting a surveyed line and converting it to WGS84."""
        return [to_wgs84(x + offset, y - offset) for x, y, *_ in line]

    def scatter(self, east, north, jitter):
        return lon_lat_at(
            east + self.random.uniform(-jitter, jitter),
            north + self.random.uniform(-jitter, jitter),
        )

    def pieces(self, line, size=9):
        """Split a line into parts, shuffle them and reverse some at random."""
        parts = [
            with_measures(line)[start : start + size + 1]
            for start in range(0, len(line) - 1, size)
        ]
        return [
            part[:: self.random.choice([1, -1])]
            for part in self.random.sample(parts, len(parts))
        ]

    def lines(self):
        """Build overlapping, reversed, closed, null, short, distant, tile-corner, yard and duplicate lines."""
        ring = [
            point_at(round(300 + 60 * cos(k / 3), 2), round(-300 + 60 * sin(k / 3), 2))
            for k in range(19)
        ]
        lines = [
            self.trunk,
            self.trunk[20:61] + self.branch[1:],
            self.trunk[90:30:-1],
            self.trunk[40:50] + self.trunk[48:39:-1],
            ring + ring[:1],
            None,
            [],
            [point_at(0, 0), point_at(5, 9)],
            [point_at(30, 30, 0.0)] * 3,
            [point_at(-900, 400, 10.0), point_at(-100, 420, 20.0)],
            self.wander(40_000, -25_000, 1, 12),
            [
                point_at(0, 160),
                point_at(160, 160),
                point_at(160, 0),
                point_at(320, -160),
                point_at(5, 5),
            ],
            [
                point_at(self.random.uniform(-520, -480), self.random.uniform(-20, 20))
                for _ in range(60)
            ],
            *[self.trunk[100:104]] * 12,
        ]
        return list(enumerate(lines, -1))

    def ways(self):
        """Build OSM ways with duplicates, empty lines, a distant diagonal, bridges, a dense yard and a star junction."""
        parts = [
            line[start : start + 7 : 2]
            for line in (self.trunk, self.branch)
            for start in range(0, len(line) - 2, 6)
        ]
        lines = [self.mapped(part) for part in parts]
        lines += [
            lines[3],
            lines[5][::-1],
            [lines[8][1]] * 2,
            None,
            [],
            [lon_lat_at(9000, 0), lon_lat_at(30_000, -40_000)],
        ]
        lines += [
            [to_wgs84(x - 9, y + 30), to_wgs84(x + 9, y - 30)]
            for x, y, _ in self.trunk[11:140:9] + self.trunk[13:14]
        ]
        lines += [[self.scatter(-500, 0, 25) for _ in range(3)] for _ in range(40)]
        lines += [
            [lon_lat_at(300, -200), self.scatter(300, -150, 30)] for _ in range(15)
        ]
        choose = self.random.choice
        return [
            (
                way_id,
                choose([None, "no", "No", "", "contact_line", "contact_line"]),
                choose([None, 3000, 25000]),
                choose([None, "1435", "unknown"]),
                choose([None, 0, 40, 80, 80, 80, 80, 120]),
                choose([None, 1, 2]),
                choose([None, "main", "branch"]),
                line,
            )
            for way_id, line in zip(
                self.random.sample(range(-20, 400), len(lines)), lines
            )
        ] + [
            (
                way_id,
                "no",
                None,
                None,
                60,
                None,
                None,
                [lon_lat_at(0, -way_id), lon_lat_at(50, -way_id)],
            )
            for way_id in (500, 501, 502)
        ]

    def stations(self):
        """Build stations on and off the track, including null, chained, clustered and identical locations."""
        coords = [
            self.scatter(x - X0, y - Y0, 40)
            for x, y, _ in self.trunk[::12] + self.branch[::15]
        ]
        coords += [
            coords[2],
            coords[2],
            None,
            None,
            lon_lat_at(-500, 415),
            lon_lat_at(60_000, 9000),
            lon_lat_at(3, 3),
        ]
        coords += [lon_lat_at(2000 + 60 * step, 2000) for step in range(8)]
        coords += [self.scatter(-500, 0, 120) for _ in range(70)] + [
            lon_lat_at(-2000, 0)
        ] * 12
        names = [
            None,
            "",
            "Lhota",
            "Lhota",
            "lhota",
            "Lhota ",
            "Žďár",
            normalize("NFD", "Žďár"),
            "L'Arrêt",
        ]
        station_ids = self.random.sample(range(-5, 300), len(coords))
        return [
            (
                station_id,
                self.random.choice(names) if index % 5 == 0 else f"Stop {station_id}",
                coord,
            )
            for index, (station_id, coord) in enumerate(zip(station_ids, coords))
        ]

    def heights(self, count, null_rate=0.15):
        return [
            (
                None
                if self.random.random() < null_rate
                else round(self.random.gauss(300, 4), 2)
            )
            for _ in range(count)
        ]

    def fine_tiles(self):
        """Build adjacent, duplicate, overlapping and all-null DMR tiles, plus a dense cluster over the yard."""
        extents = [
            (*point_at(0, 160)[:2], 32, 32),
            (*point_at(160, 160)[:2], 32, 7),
            (*point_at(160, 0)[:2], 32, 32),
            (*point_at(0, 160)[:2], 32, 32),
        ]
        for x, y, _ in self.trunk[20:100:7] + self.trunk[125::8] + self.branch[10::9]:
            extents.append(
                (
                    x - 41.37,
                    y + 52.5,
                    self.random.choice([1, 20, 32]),
                    self.random.choice([13, 32]),
                )
            )
        extents += [
            (
                *point_at(
                    self.random.randrange(-540, -520), self.random.randrange(20, 30)
                )[:2],
                12,
                9,
            )
            for _ in range(40)
        ]
        rids = self.random.sample(range(1, 99), len(extents))
        return [
            (
                rid,
                f"OLD{rid % 4}",
                x0,
                y0,
                5.0,
                width,
                height,
                self.heights(width * height, 1 if index in (4, 17) else 0.15),
            )
            for index, (rid, (x0, y0, width, height)) in enumerate(zip(rids, extents))
        ]

    def coarse_tiles(self):
        x, y = (30.0 * round(value / 30) for value in to_laea(*lon_lat_at(0, 0)))
        extents = {
            5: (x - 300, y + 600, 30, 30),
            2: (x + 300, y + 900, 20, 35),
            9: (x + 300, y + 900, 20, 35),
        }
        return [
            (rid, "EU", x0, y0, 30.0, w, h, self.heights(w * h))
            for rid, (x0, y0, w, h) in extents.items()
        ]

    def rings(self):
        """Build border rings: a square country, an enclave containing an island, and a diamond-shaped exclave."""

        def make_square(west, south, side):
            return [
                (west, south),
                (west + side, south),
                (west + side, south + side),
                (west, south + side),
                (west, south),
            ]

        diamond = [(16.0, 50.0), (16.5, 50.5), (16.0, 51.0), (15.5, 50.5), (16.0, 50.0)]
        rings = [
            make_square(14.0, 49.5, 1.0),
            make_square(14.625, 49.625, 0.25)[::-1],
            make_square(14.6875, 49.6875, 0.125),
            diamond,
        ]
        return [
            (index, None if index % 2 else "outer", ring)
            for index, ring in enumerate(rings)
        ]

    def deliveries(self):
        """Build valid, closed, branching and malformed routes, with wide and tiny gaps and duplicate rows and keys."""
        a, b, c, d = with_measures(
            [
                point_at(0, 0, 301.0),
                point_at(40, 0, 302.0),
                point_at(40, 40, 303.0),
                point_at(0, 40, 304.0),
            ]
        )
        near_b = [
            (b[0] + gap, b[1], 310.0, None) for gap in (0.001, 0.009, 0.017, -0.02)
        ]
        geometries = [
            self.pieces(self.trunk[start : start + 60]) for start in range(0, 90, 15)
        ]
        geometries += [
            [[c, d], [a, b], [c, (*b[:2], 350.0, None)]],
            [[b, a], [b, c]],
            [[a, b], [c, b], [d, c], [a, d]],
            [[a, b], [a, b]],
            [[a, b, c, a]],
            [[a, a]],
            [[a, b, c, a], [a, d]],
            [[a, b], [c, d]],
            [[a, b], [b, c], [b, d]],
            [[a, b], [c, d], [d, c]],
            [[a, b], [near_b[0], c]],
            [[a, b], [near_b[1], c], [near_b[2], d]],
            [[a, b], [near_b[3], c]],
            None,
            [],
            [None, [a], []],
            [[a, None, b]],
            [[a, (nan, Y0, None, 0.0), (X0, inf, nan, 0.0), (None, Y0, 1.0, 0.0)]],
        ]
        rows = [
            (
                delivery_id,
                self.random.choice([None, 99, 0, 0, 1, 4, 5, 26, 27]),
                MONDAY + timedelta(self.random.randrange(3)),
                geom,
            )
            for delivery_id, geom in enumerate(geometries + geometries[:8])
        ]
        return rows + rows[::4]

    def cloud(self, east, north, side, count):
        elevations = (
            self.random.choices([self.random.gauss(300, 2), 0.0, 340.0], [25, 1, 1])[0]
            for _ in range(count)
        )
        uniform = self.random.uniform
        return [
            point_at(
                round(east + uniform(0, side), 2),
                round(north + uniform(0, side), 2),
                round(z, 2),
            )
            for z in elevations
        ]

    def laser_points(self):
        """Build shuffled lidar rows for dense, overlapping and degenerate sheets, with duplicates and a far outlier."""
        sheets = {
            "HOT": self.cloud(-20, -20, 200, 1500)
            + [point_at(1400, 30), point_at(50, 50, 290.0), point_at(50, 50, 295.0)],
            "Ž": self.cloud(-540, -40, 90, 150),
            "a": self.cloud(120, 40, 60, 60),
            "RING": self.cloud(330, -320, 50, 40),
            "ONE": [point_at(3000, 3000)],
            "ZEROS": [point_at(4000, 0, 0.0), point_at(4020, 10, 0.0)],
        }
        rows = [
            (sheet, 3 * seq, *point)
            for sheet, points in sheets.items()
            for seq, point in enumerate(points)
        ]
        return self.random.sample(rows + rows[::9], len(rows + rows[::9]))

    def fetched_ways(self):
        """Build ways that cross or touch the border or have unusual tags, plus alternate versions of some."""
        trunk_line = self.mapped(self.trunk[30:60:3], 0.1)
        branch_line = self.mapped(self.branch[:9], 0.2)
        stored_lines = {
            way_id: [lon_lat_at(0, -way_id), lon_lat_at(50, -way_id)]
            for way_id in (500, 501, 502)
        }
        lines = [
            trunk_line,
            [(13.9, 50.0), (15.1, 50.0)],
            [(13.5, 50.0), (14.0, 50.0)],
            [(13.75, 49.75), (14.25, 49.25)],
            [(13.0, 49.5), (13.5, 49.5)],
            [(14.63, 49.63), (14.64, 49.64)],
            [(14.7, 49.7), (14.71, 49.71)],
            trunk_line[:1],
            None,
        ]
        speeds = [
            " 60 ",
            "+70",
            "-5",
            "50 mph",
            "3000;25000",
            "62.5",
            "1234567890",
            "80\n",
            "٨٠",
            "",
        ]
        ways = [
            osm_element("way", 600 + n, line, railway="rail", maxspeed="100")
            for n, line in enumerate(lines)
        ]
        ways += [
            osm_element(
                "way",
                700 + n,
                branch_line,
                railway="rail",
                maxspeed=tag_value,
                voltage=tag_value,
            )
            for n, tag_value in enumerate(speeds)
        ]
        ways += [
            osm_element(
                "way", way_id, line, railway="rail", electrified="no", maxspeed="60"
            )
            for way_id, line in stored_lines.items()
        ]
        ways += [
            osm_element("way", None, trunk_line, railway="rail"),
            osm_element("way", 800, trunk_line, railway="Rail"),
            {"other": [1]},
        ]
        ways += [
            osm_element("way", 801, trunk_line, railway="rail", usage="x" * 21),
            osm_element("way", 802, trunk_line, railway="rail", gauge="🚂" * 20),
        ]
        alternate_ways = [
            osm_element(
                "way",
                600,
                trunk_line[::-1],
                railway="rail",
                maxspeed="30",
                electrified="rail",
            ),
            osm_element("way", 501, stored_lines[501], railway="rail", maxspeed="60"),
            osm_element(
                "way",
                502,
                stored_lines[502][::-1],
                railway="rail",
                electrified="no",
                maxspeed="60",
            ),
            osm_element("way", 801, trunk_line, railway="rail", usage="main"),
        ]
        return ways, alternate_ways

    def fetched_stops(self, node_ids):
        """Build stop nodes along the track, many of them close together or with duplicate names."""
        railway_types = ["station", "halt", "stop", "signal"]
        vertices = self.trunk + self.branch
        coords = (
            self.scatter(x - X0, y - Y0, 50)
            for x, y, _ in self.random.choices(vertices, k=len(node_ids))
        )
        return [
            osm_element(
                "node",
                node_id,
                at=coord,
                railway=self.random.choice(railway_types),
                name=f"New {self.random.randrange(30)}",
            )
            for node_id, coord in zip(node_ids, coords)
        ]

    def fetched_nodes(self):
        """Build stop nodes on, inside and outside the border rings, plus some with missing or oversized fields."""
        coords = [
            (14.0, 50.0),
            (15.0, 50.5),
            (14.65, 49.65),
            (14.75, 49.75),
            (13.0, 50.5),
            (15.75, 50.25),
            (15.25, 50.5),
            (16.0, 50.5),
        ]
        nodes = [
            osm_element("node", 900 + n, at=coord, railway="halt", name=f"Edge {n}")
            for n, coord in enumerate(coords)
        ]
        nodes += [
            osm_element(
                "node", 910 + n, at=(14.1, 49.6 + n / 10), railway="halt", **tags
            )
            for n, tags in enumerate(
                [
                    {},
                    {"name": ""},
                    {"name": "n" * 254},
                    {"name": "n" * 255},
                    {"name": 'a "b"\\'},
                ]
            )
        ]
        nodes += [
            osm_element("node", 600, at=(14.2,), railway="stop", name="Half"),
            osm_element("node", None, railway="stop"),
        ]
        return nodes

    def fetched_relations(self):
        """Build the parent relation and route relations with varied topologies and edge-case refs and names."""
        trunk_line = self.mapped(self.trunk[30:60:3], 0.1)
        a, b, c, d = trunk_line[:4]
        geometries = [
            [[a, b], [c, b]],
            [[a, b], [b, c], [c, a]],
            [[a, b], [c, d]],
            [[a, b], [b, c], [b, d]],
            [[a]],
            [trunk_line, trunk_line],
        ]
        tag_sets = [
            {"ref": ref, "name": "Line"}
            for ref in [
                "010",
                "0 10",
                "-",
                "123 a",
                " ",
                "0 0",
                "1234567",
                "00 00001",
                "",
            ]
        ]
        tag_sets += [
            {},
            {"name": "r" * 201},
            {"name": "Old", "abandoned": "yes"},
            {"name": "", "abandoned": "Yes"},
        ]
        relations = [
            osm_element(
                "relation",
                key,
                members=[
                    osm_member("node", 1),
                    *(
                        osm_member("way", 2, line)
                        for line in geometries[(key or 0) % 6]
                    ),
                ],
                **tags,
            )
            for key, tags in [
                *enumerate(tag_sets, 40),
                *((key, {"name": "Known"}) for key in (0, 24, 25, 26, 27, 99, None)),
            ]
        ]
        parent_relation = osm_element(
            "relation",
            1,
            members=[
                osm_member("relation", ref)
                for ref in [*range(40, 56), 40, 0, 24, 25, 26, 27]
            ],
        )
        return parent_relation, relations

    def responses(self):
        """Build valid, out-of-order responses spanning several weeks, plus malformed and failed responses."""
        (ways, alternate_ways), nodes, make_stops = (
            self.fetched_ways(),
            self.fetched_nodes(),
            self.fetched_stops,
        )
        parent_relation, relations = self.fetched_relations()
        valid_responses = [
            ("ways", 9, response_body(*ways)),
            ("ways", 2, response_body(*alternate_ways, indent=2)),
            ("ways", 20, response_body(*alternate_ways[1:]) + "\n"),
            ("stations", 15, response_body(*nodes, ensure_ascii=False)),
            *(
                (
                    "stations",
                    day,
                    response_body(*make_stops(self.random.sample(range(-30, 20), 14))),
                )
                for day in (22, 0, 6.9999, 7, 7)
            ),
            ("catalogue", 3, response_body(parent_relation)),
            ("route", 4, response_body(*relations[::2])),
            (
                "route",
                4,
                response_body(
                    *relations[1::2], osm_element("relation", 40, name="Second copy")
                ),
            ),
            (
                "route",
                1,
                response_body(osm_element("relation", 42, name="Earlier copy")),
            ),
            ("ways", 1, response_body()),
        ]
        payload = response_body(
            osm_element("way", 999, self.mapped(self.branch), railway="rail")
        )
        malformed_bodies = [
            None,
            "",
            "<html>Busy</html>",
            payload[:-1],
            payload[:-2],
            payload + "}",
            payload + payload,
            f"{payload},{payload}",
            f"[{payload}]",
        ]
        malformed_bodies += [
            payload.replace('"', "'"),
            '{"remark": "none"}',
            '{"elements": 3}',
            "null",
        ]
        responses = [
            (request, day, 200, body) for request, day, body in valid_responses
        ]
        responses += [("ways", 30, 200, body) for body in malformed_bodies] + [
            ("ways", 5, status, payload) for status in (None, 504)
        ]
        return [
            (n, MONDAY + timedelta(day), request, status, body)
            for n, (request, day, status, body) in enumerate(responses)
        ]

    def further_responses(self):
        """Build branch-line route responses on and just outside the listing's one-week bounds, including late ones."""
        week = timedelta(7)
        epsilon = timedelta(microseconds=1)
        delays = [
            (53, week),
            (53, timedelta(6)),
            (54, week + epsilon),
            (55, timedelta(0)),
            (55, -epsilon),
            (1, timedelta(6)),
        ]
        members = [osm_member("way", 3, self.mapped(self.branch))]
        return [
            (
                n,
                MONDAY + timedelta(3) + delay,
                "route",
                200,
                response_body(
                    *[osm_element("relation", route_id, members=members)] * 2
                ),
            )
            for n, (route_id, delay) in enumerate(delays, 100)
        ]

    def further_surveys(self):
        axes = [
            [with_measures(line)] for line in (self.trunk[70:35:-1], self.branch[20:])
        ]
        files = {
            "shp": formats.build_shp(axes),
            "dbf": formats.build_dbf({"ID": 5}, [(1,), (2,)]),
        }
        return [
            (f"tracks/more.{extension}", MONDAY, content)
            for extension, content in files.items()
        ]

    def feeds(self):
        """Build XML registries and feeds with mixed namespaces and duplicate, misplaced, missing or truncated entries."""

        def build_queries(*feed_ids):
            return "".join(
                f'<Query d:spatial_dataset_identifier_code="{feed_id}"/>'
                for feed_id in feed_ids
            )

        namespaces = 'xmlns:d="urn:d" xmlns:x="urn:x"'
        foreign_ns_query = '<x:Query d:spatial_dataset_identifier_code="hidden"/>'
        links = [
            "https://a.example/NEW.zip",
            " https://a.example/NEW.zip ",
            "https://a.example/x.y.zip?a=1&amp;b",
            "bare",
        ]
        links += [
            "https://a.example/new.zip",
            "https://b.example/new.zip",
            "https://a.example/EMPTY.zip",
        ]
        entries = "".join(
            f'<entry><link href="{link}"/><link/></entry>' for link in links
        )
        return [
            (
                "r1",
                "registry",
                f"<r {namespaces}>{build_queries('f1', 'f1', 'f2', 'gone', 'cut')}{foreign_ns_query}<i>{build_queries('hidden')}</i></r>",
            ),
            (
                "r2",
                "registry",
                f'<?xml version="1.0" encoding="UTF-8"?><r {namespaces}>{build_queries("f1", "none")}</r>',
            ),
            (
                "r3",
                "registry",
                f'<r xmlns="urn:r" {namespaces}>{build_queries("hidden")}</r>',
            ),
            ("r4", "registry", f"<r {namespaces}>{build_queries('hidden')}"),
            (
                "f1",
                "feed",
                f'<feed xmlns="urn:f"><link href="outside"/>{entries}</feed>',
            ),
            (
                "f2",
                "feed",
                f'<x:f {namespaces}><x:entry><link href="č/new.zip"/><p><link href="deep"/></p></x:entry></x:f>',
            ),
            (
                "hidden",
                "feed",
                '<feed><entry><link href="unlisted.zip"/></entry></feed>',
            ),
            ("cut", "feed", '<feed><entry><link href="cut.zip"/></entry>'),
            ("none", "feed", None),
        ]

    def files(self):
        """Build valid, incomplete, truncated and empty shapefile sets, ZIP archives and GeoTIFFs."""
        axes = [
            [with_measures(line)]
            for line in (
                self.trunk[:40],
                self.trunk[30:58],
                self.branch,
                self.branch,
                self.trunk[:1],
            )
        ]
        axes += [
            None,
            self.pieces(self.branch),
            [with_measures(self.trunk[50:])],
            [with_measures(self.wander(0, 900, 0, 5))],
        ]
        axes += [[[(*point_at(0, 0), 1.0), (*point_at(9, 4), -1e39)]]]
        fields = {"ID": 5, "popis": 210, "ROKZAMEREN": 4, "Zkratka": 8}
        attributes = [
            (n, "p" * 201 if n == 7 else " Přerov ", 2020, "") for n in range(len(axes))
        ]
        connected = self.pieces(self.trunk[:50])
        disconnected = self.pieces(self.trunk[:20]) + self.pieces(self.branch)
        records = [
            (24, disconnected),
            (24, connected),
            (24, connected),
            (24, None),
            ("", connected),
            ("2.5", connected),
            (98, connected),
            (0, connected),
        ]
        records += [(25, connected), (26, None), (27, self.pieces(self.branch))]
        raster = np.array(self.heights(150 * 140), float).reshape(150, 140)
        raster[:128, 128:] = -9999
        las_bytes = formats.build_las(
            self.cloud(0, 0, 170, 400), point_format=1, padding=54
        )
        files = {
            "tracks/a.shp": formats.build_shp(axes),
            "tracks/a.dbf": formats.build_dbf(
                fields, attributes, "cp1250", deleted=[1]
            ),
            "tracks/a.cpg": b"1250",
            "tracks/B.shp": formats.build_shp(axes[:2], measured=False),
            "tracks/B.dbf": formats.build_dbf(fields, attributes[:2], "cp1250"),
            "tracks/alone.shp": formats.build_shp(axes),
            "tracks/cut.shp": formats.build_shp(axes)[:-8],
            "tracks/cut.dbf": formats.build_dbf(fields, attributes),
            "tracks/short.shp": formats.build_shp(axes),
            "tracks/short.dbf": formats.build_dbf(fields, attributes)[:-30],
            "routes/a.shp": formats.build_shp([geom for _, geom in records]),
            "routes/a.dbf": formats.build_dbf({"relcislo": 18}, records, deleted=[9]),
            "routes/b.shp": formats.build_shp([connected, connected]),
            "routes/b.dbf": formats.build_dbf({"RELCISLO": 18}, [[26], [27]]),
            "routes/empty.shp": b"",
            "routes/empty.dbf": b"",
            "sheets/NEW.zip": formats.build_zip(
                {"about.txt": "text", "NEW.las": las_bytes}
            ),
            "sheets/Fine.zip": formats.build_zip(
                {
                    "Fine.las": formats.build_las(
                        self.cloud(200, 90, 40, 30), scale=0.001
                    )
                }
            ),
            "sheets/OLD1.zip": formats.build_zip(
                {"OLD1.las": formats.build_las(self.cloud(400, 200, 30, 9))}
            ),
            "sheets/NONE.zip": formats.build_zip({"NONE.las": formats.build_las([])}),
            "sheets/OTHER.zip": formats.build_zip({"NEW.las": las_bytes}),
            "sheets/PART.zip": formats.build_zip({"PART.las": las_bytes[:-1]}),
            "sheets/CUT.zip": formats.build_zip({"CUT.las": las_bytes})[:-5],
            "sheets/EMPTY.zip": b"",
            "dtm/strips.tif": formats.build_geotiff(
                raster, 4_600_020, 3_000_000, strip_rows=7, deflate=True
            ),
            "dtm/Tiles.tif": formats.build_geotiff(
                raster, 4_500_000, 3_000_000, tile_side=48
            ),
            "dtm/one.tif": formats.build_geotiff(
                [[0]], 4_400_010, 3_000_000, strip_rows=1, nodata="0"
            ),
            "dtm/empty.tif": b"",
        }
        return files | {"dtm/cut.tif": files["dtm/strips.tif"][:-40]}
