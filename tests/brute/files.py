"""Reference implementations of the raw file parsers and the database build that uses them."""

import io
import re
import struct
import zipfile
import zlib
from collections import Counter
from contextlib import suppress
from functools import cache
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.brute.base import Base, group_by, lines_to_rows, mean, points
from tests.brute.geometry import Segments
from tests.brute.surveys import merge_pieces, line_stats
from tests.brute.terrain import cut_into_tiles, describe


def read_shp_shapes(shp):
    offset, (num_words,) = 100, struct.unpack_from(">i", shp, 24)
    struct.unpack_from(f"{2 * num_words}x", shp)
    while offset < 2 * num_words:
        body = shp[
            offset + 8 : offset + 8 + 2 * struct.unpack_from(">i", shp, offset + 4)[0]
        ]
        offset += 8 + len(body)
        if not body[0]:
            yield []
            continue
        num_parts, n = struct.unpack_from("<2i", body, 36)
        values = [
            value for (value,) in struct.iter_unpack("<d", body[44 + 4 * num_parts :])
        ]
        measures = [None if m < -1e38 else m for m in values[3 * n + 4 :]] or [None] * n
        columns = (
            values[0 : 2 * n : 2],
            values[1 : 2 * n : 2],
            values[2 * n + 2 : 3 * n + 2],
            measures,
        )
        vertices = [dict(zip("xyzm", point)) for point in zip(*columns)]
        yield [
            vertices[start:end]
            for start, end in pairwise(
                [*struct.unpack_from(f"<{num_parts}i", body, 44), n]
            )
        ]


def read_dbf_records(dbf, encoding):
    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    fields = [
        struct.unpack_from("11s5xB", dbf, 32 * (i + 1))
        for i in range((header_size - 33) // 32)
    ]
    for idx in range(num_records):
        deletion_flag, *values = struct.unpack_from(
            "c" + "".join(f"{width}s" for _, width in fields),
            dbf,
            header_size + idx * record_size,
        )
        names = (name.strip(b"\0").decode().lower() for name, _ in fields)
        yield deletion_flag != b"*", {
            name: value.decode(encoding, "replace").strip(" ") or None
            for name, value in zip(names, values)
        }


def cloud(archive, sheet_id):
    las = zipfile.ZipFile(io.BytesIO(archive)).read(f"{sheet_id}.las")
    (data_offset,), (record_size, num_points) = struct.unpack_from(
        "<I", las, 96
    ), struct.unpack_from("<HI", las, 105)
    transform = struct.unpack_from("<6d", las, 131)
    raw_points = (
        struct.unpack_from(
            f"<3i{record_size - 12}x", las, data_offset + seq * record_size
        )
        for seq in range(num_points)
    )
    return [
        (sheet_id, seq, *(raw[i] * transform[i] + transform[i + 3] for i in range(3)))
        for seq, raw in enumerate(raw_points)
    ]


def read_geotiff(tif):
    (ifd_offset,), tags = struct.unpack_from("<I", tif, 4), {}
    for idx in range(struct.unpack_from("<H", tif, ifd_offset)[0]):
        entry_offset = ifd_offset + 2 + 12 * idx
        tag, field_type, count, offset = struct.unpack_from("<HHII", tif, entry_offset)
        fmt = f"<{count}{ {2: 's', 3: 'H', 4: 'I', 12: 'd'}[field_type] }"
        tags[tag] = struct.unpack_from(
            fmt, tif, offset if struct.calcsize(fmt) > 4 else entry_offset + 8
        )
    (width,), (height,) = tags[256], tags[257]
    block_width, block_height = (
        (tags[322][0], tags[323][0]) if 322 in tags else (width, tags[278][0])
    )
    elevations = np.full((height, width), np.nan)
    nodata = np.float32(tags[42113][0].strip(b"\0"))
    for idx, (offset, size) in enumerate(
        zip(tags.get(324) or tags[273], tags.get(325) or tags[279])
    ):
        (block,) = struct.unpack_from(f"{size}s", tif, offset)
        block_row, block_col = divmod(idx, -(-width // block_width))
        for cell, (z,) in enumerate(
            struct.iter_unpack(
                "<f", block if tags[259] == (1,) else zlib.decompress(block)
            )
        ):
            row = block_row * block_height + cell // block_width
            col = block_col * block_width + cell % block_width
            if row < height and col < width and z != nodata:
                elevations[row, col] = z
    return *tags[33922][3:5], tags[33550][0], elevations


def child_elements(node, name):
    return (
        [child for child in node.childNodes if child.localName == name] if node else []
    )


class Files(Base):
    def files(self, folder, extension):
        pattern = re.compile(rf"{folder}/(.*)\.{extension}")
        rows = sorted(self.table("source_files"), key=lambda row: row["path"].encode())
        return {
            match[1]: row["content"]
            for row in rows
            if (match := pattern.fullmatch(row["path"]))
        }

    def records(self, folder):
        dbf_files = self.files(folder, "dbf")
        code_pages = self.files(folder, "cpg")
        records = []
        for name, shp in self.files(folder, "shp").items():
            with suppress(KeyError, struct.error):
                encoding = "cp1250" if code_pages.get(name) == b"1250" else "utf-8"
                features = enumerate(
                    zip(
                        list(read_dbf_records(dbf_files[name], encoding)),
                        list(read_shp_shapes(shp)),
                    ),
                    1,
                )
                records += [
                    (f"{folder}/{name}.shp", record_no, row, shape)
                    for record_no, ((is_active, row), shape) in features
                    if is_active
                ]
        return records

    def tracks(self):
        for path, record_no, row, shape in self.records("tracks"):
            attrs = [row.get(name) for name in ("id", "popis", "rokzameren", "zkratka")]
            if (
                len(shape) == 1
                and len(shape[0]) > 1
                and all(len(value or "") <= 200 for value in attrs)
            ):
                yield path, record_no, attrs, points(shape[0])

    def track_shapefile_import(self):
        tracks = enumerate(self.tracks(), 1)
        return [
            (gid, *record_key, *attrs, *line_stats(line), line[0][2], line[-1][3])
            for gid, (*record_key, attrs, line) in tracks
        ]

    def track_route_assignment(self):
        segments, rows = Segments(self.lines()), []
        for path, record_no, _, line in self.tracks():
            match_counts = Counter(
                route_id
                for p in line
                for route_id in set(
                    segments.keys[segments.snap(*p[:2])[1] <= 5].tolist()
                )
            )
            rows += [
                (path, record_no, route_id, len(line), n)
                for route_id, n in match_counts.items()
                if 2 * n >= len(line)
            ]
        return rows

    def route_outcomes(self):
        known_ids = self.catalogued()
        loaded_ids = set(self.lines())
        for path, record_no, row, shape in self.records("routes"):
            route_id = (
                int(row["relcislo"])
                if re.fullmatch(r"[+-]?[0-9]+", row["relcislo"] or "")
                else None
            )
            status, line = merge_pieces(shape)
            violations = {
                "no_key": route_id is None,
                "unknown_route": route_id not in known_ids,
                "duplicate_key": route_id in loaded_ids,
            }
            status = next(
                filter(violations.get, violations), status.replace("merged", "loaded")
            )
            if status == "loaded":
                loaded_ids.add(route_id)
            yield (path, record_no, route_id, status, len(shape)), (
                line if status == "loaded" else None
            )

    def route_shapefile_import(self):
        return [
            (*outcome, *line_stats(line)) for outcome, line in self.route_outcomes()
        ]

    def lidar_archives_read(self):
        rows = []
        for sheet_id, archive in self.files("sheets", "zip").items():
            with suppress(zipfile.BadZipFile, KeyError, struct.error):
                rows += cloud(archive, sheet_id)
        return rows

    def archive_tiles(self):
        existing_tiles = self.table("dmr_tiles")
        loaded_sheets = {tile["sheet_id"] for tile in existing_tiles}
        rows = [
            dict(zip(("sheet_id", "seq", *"xyz"), row))
            for row in self.lidar_archives_read()
            if row[0] not in loaded_sheets
        ]
        return cut_into_tiles(
            self.having(lidar_points=rows).filled(),
            32,
            max((t["rid"] for t in existing_tiles), default=0),
        )

    def terrain_archives_append(self):
        return list(map(describe, self.archive_tiles()))

    def image_tiles(self):
        rasters = {}
        for name, tif in self.files("dtm", "tif").items():
            with suppress(struct.error):
                rasters[name] = read_geotiff(tif)
        return cut_into_tiles(rasters, 128)

    def dtm_geotiff_import(self):
        return list(map(describe, self.image_tiles()))

    @cache
    def sheet_manifest_build(self):
        roots, link_counts = {}, Counter()
        for row in self.table("sheet_feeds"):
            with suppress(ExpatError):
                roots[row["url"]] = minidom.parseString(
                    row["body"] or ""
                ).documentElement
        registries = [
            roots.get(row["url"])
            for row in self.table("sheet_feeds")
            if row["kind"] == "registry"
        ]
        queries = [
            query
            for root in registries
            for query in child_elements(root, "Query")
            if not query.namespaceURI
        ]
        for name, feed in (
            attribute for query in queries for attribute in query.attributes.items()
        ):
            if "spatial_dataset_identifier_code" in name:
                links = [
                    link
                    for entry in child_elements(roots.get(feed), "entry")
                    for link in child_elements(entry, "link")
                ]
                link_counts.update(
                    (feed, link.getAttribute("href").strip())
                    for link in links
                    if link.hasAttribute("href")
                )
        return [
            (feed, url, (name := url.split("/")[-1]), name.rsplit(".", 1)[0], n)
            for (feed, url), n in link_counts.items()
        ]

    def sheet_download_resume(self):
        existing_paths = {row["path"] for row in self.table("source_files")}
        missing = {
            row[1:4]
            for row in self.sheet_manifest_build()
            if f"sheets/{row[2]}" not in existing_paths
        }
        return [
            (*names, min(rows)[0], len(rows))
            for names, rows in group_by(missing, lambda row: row[1:]).items()
        ]

    @cache
    def building(self):
        """Return the input with empty target tables, plus the route catalogue and database built from it."""
        initial_db = self.having(
            osm_data_index=[],
            osm_ways=[],
            all_stations=[],
            processed_routes_line=[],
            dmr_tiles=[],
        )
        catalogue = [
            {"relcislo": route_id} for route_id, *_ in initial_db.added_routes()
        ]
        lines = {
            outcome[2]: line
            for outcome, line in initial_db.having(
                osm_data_index=catalogue
            ).route_outcomes()
            if line
        }
        tables = {
            "osm_ways": initial_db.added_ways(),
            "all_stations": initial_db.merged_stations([]),
            "dmr_tiles": initial_db.archive_tiles(),
        }
        built_db = self.having(
            processed_routes_line=lines_to_rows(lines),
            dtm_tiles=self.image_tiles(),
            **tables,
        )
        return initial_db, catalogue, built_db

    def database_build(self):
        initial_db, catalogue, built_db = self.building()
        tables, lines = built_db.tables, built_db.lines()
        vertex_counts = {
            "map_routes": [row[7] for row in initial_db.track_shapefile_import()],
            "osm_rails": [row[3] for row in initial_db.osm_rails_import()],
            "osm_ways": [len(way["geom"]) for way in tables["osm_ways"]],
            "processed_routes_line": list(map(len, lines.values())),
            "route_lines_dmr": Counter(
                row[0] for row in built_db.route_lines_dmr()
            ).values(),
            "even_route_lines_dmr": Counter(
                row[0] for row in built_db.even_route_lines_dmr()
            ).values(),
        }
        other_tables = {
            "osm_data_index": catalogue,
            "all_stations": tables["all_stations"],
            "dmr_tiles": tables["dmr_tiles"],
            "processed_routes_tags": built_db.route_tags(),
            "station_relation": built_db.station_relation(),
            "even_station_relation": built_db.even_station_relation(),
        }
        line_table_stats = [
            (name, len(counts), sum(counts)) for name, counts in vertex_counts.items()
        ]
        return line_table_stats + [
            (name, len(rows), None) for name, rows in other_tables.items()
        ]

    def database_sql_access(self):
        initial_db, catalogue, built_db = self.building()
        shapes = {record[:2]: record[3] for record in self.records("routes")}
        loaded = [
            outcome
            for outcome, line in initial_db.having(
                osm_data_index=catalogue
            ).route_outcomes()
            if line
        ]
        lines = [
            ("map_routes", -1, [point[2] for point in track[-1]])
            for track in initial_db.tracks()
        ]
        lines += [
            (
                "processed_routes",
                row[2],
                [p["z"] for part in shapes[row[:2]] for p in part],
            )
            for row in loaded
        ]
        lines += [
            ("osm_rails", row[1], [None] * row[3])
            for row in initial_db.osm_rails_import()
        ]
        lines += [
            ("processed_routes_tags", row[0], []) for row in built_db.route_tags()
        ]
        for prefix in ("", "even_"):
            runs = getattr(built_db, f"{prefix}route_line_ways")()
            lines += [
                (f"get_{prefix}route_line_ways", route_id, [None] * (end - start + 1))
                for route_id, start, end, *_ in runs
            ]
            for terrain in ("dmr", "dtm"):
                for route_id, rows in group_by(
                    getattr(built_db, f"{prefix}route_lines_{terrain}")(),
                    lambda row: row[0],
                ).items():
                    lines.append(
                        (
                            f"{prefix}processed_routes_line_{terrain}",
                            route_id,
                            [row[-1] for row in rows],
                        )
                    )
        return [
            (
                *group_key,
                len(rows),
                sum(len(row[2]) for row in rows) or None,
                mean(z for row in rows for z in row[2]),
            )
            for group_key, rows in group_by(lines, lambda row: row[:2]).items()
        ]

    def database_update(self):
        catalogued_db = self.having(
            osm_data_index=[{"relcislo": row[0]} for row in self.osm_routes_import()]
        )
        lines_by_source = {
            "stored": self.lines(),
            "shapefile": {
                outcome[2]: line
                for outcome, line in catalogued_db.route_outcomes()
                if line
            },
            "delivery": {
                route_id: line
                for route_id, (_, line) in catalogued_db.winners().items()
            },
        }
        source_by_route = {
            route_id: source
            for source, lines in lines_by_source.items()
            for route_id in lines
        }
        updated_db = self.having(
            processed_routes_line=lines_to_rows(
                {
                    route_id: lines_by_source[source][route_id]
                    for route_id, source in source_by_route.items()
                }
            ),
            osm_ways=self.upserted_ways(),
            all_stations=self.merged_stations(self.table("all_stations")),
            dmr_tiles=self.table("dmr_tiles") + self.archive_tiles(),
        )

        def derive_tables(db):
            station_rows = [row[:3] for row in db.even_station_relation()]
            tables = db.route_tags(), db.even_route_line_ways(), station_rows
            return [group_by(rows, lambda row: row[0]) for rows in tables]

        before = derive_tables(self)
        after = derive_tables(updated_db)
        elevations = group_by(updated_db.even_route_lines_dmr(), lambda row: row[0])
        return [
            (
                route_id,
                source_by_route.get(route_id),
                *(len(rows[route_id]) for rows in (*after, elevations)),
                mean(row[-1] for row in elevations[route_id]),
                *(
                    set(old[route_id]) != set(new[route_id])
                    for old, new in zip(before, after)
                ),
            )
            for route_id in catalogued_db.catalogued()
        ]
