"""Schemas and keys of all input and output tables.

Geometry is stored as plain structs and arrays. Surveyed lines, lidar points and fine terrain are in
EPSG:5514 metres, map data in EPSG:4326 degrees (x is longitude), coarse terrain in EPSG:3035.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

POINT = "struct<x: double, y: double>"
LINE = f"array<{POINT}>"
POINT_Z = "struct<x: double, y: double, z: double>"
LINE_Z = f"array<{POINT_Z}>"
LINE_ZM = "array<struct<x: double, y: double, z: double, m: double>>"
PIECES = f"array<{LINE_ZM}>"

# Maximum lengths of text columns, in characters.
ROUTE_NUMBER_CHARS = 6
WAY_TAG_CHARS = 20
ROUTE_NAME_CHARS = 200
TRACK_ATTRIBUTE_CHARS = 200
STATION_NAME_CHARS = 254


@dataclass(frozen=True)
class Schema:
    """A table's column types, upsert key and storage layout."""

    columns: dict[str, str]
    key: tuple[str, ...]
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    # Files are sorted by this column, so that a filter on it skips all but a few small pages.
    looked_up_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def plus(self, **columns: str) -> Schema:
        return replace(self, columns={**self.columns, **columns})

    def partitioned(self, **columns: str) -> Schema:
        return replace(self.plus(**columns), partition_by=tuple(columns))

    def sorted_by(self, column: str) -> Schema:
        return replace(self, looked_up_by=column)


def _keyed_schema(*key: str, **columns: str) -> Schema:
    return Schema(columns, key)


TILES = _keyed_schema(
    "rid",
    rid="bigint",
    sheet_id="string",
    x0="double",
    y0="double",
    cell="double",
    width="int",
    height="int",
    elevations="array<double>",
)
_POINTS = _keyed_schema(
    "sheet_id",
    "seq",
    sheet_id="string",
    seq="bigint",
    x="double",
    y="double",
    z="double",
)
_LINES = _keyed_schema("relcislo", relcislo="bigint", geom=LINE_Z)
_PROFILES = _LINES.plus(source_idx="array<int>")
_WAYS = _keyed_schema(
    "id",
    id="bigint",
    electrified="string",
    voltage="int",
    gauge="string",
    maxspeed="int",
    tracks="int",
    usage="string",
    geom=LINE,
)
_STATIONS = _keyed_schema("id", id="bigint", name="string", geom=POINT)
_STATION_POSITIONS = _keyed_schema(
    "station_id",
    relcislo="bigint",
    station_id="bigint",
    station_order="int",
    lon="double",
    lat="double",
)
_WAY_RUNS_SCHEMA = _keyed_schema(
    "relcislo",
    relcislo="bigint",
    start_order="int",
    end_order="int",
    way_id="bigint",
    maxspeed="int",
).sorted_by("relcislo")
_DELIVERIES_SCHEMA = _keyed_schema(
    "delivery_id",
    delivery_id="bigint",
    relcislo="bigint",
    sent_at="timestamp",
    geom=PIECES,
)
_RESPONSES_SCHEMA = _keyed_schema(
    "response_id",
    response_id="bigint",
    fetched_at="timestamp",
    request="string",
    http_status="int",
    body="string",
)
_LOAD_ORDER_COLUMNS = {"fetched_at": "timestamp", "response_id": "bigint", "pos": "int"}
_BAD_ELEMENTS_SCHEMA = _keyed_schema(
    "response_id",
    "pos",
    response_id="bigint",
    pos="int",
    element_id="bigint",
    reason="string",
)
_URLS_SCHEMA = Schema({"url": "string"}, ("url",), file_format="text")
_FILES_SCHEMA = _keyed_schema(
    "path", path="string", modified_at="timestamp", content="binary"
)
_FETCHES_SCHEMA = _keyed_schema(
    "relcislo",
    relcislo="bigint",
    listing_id="bigint",
    fetch_id="bigint",
    status="string",
)
_ARRIVAL_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "request": "string",
    "late": "boolean",
}
_CONTOURS_SCHEMA = _keyed_schema(
    "level_m", "side_i", "side_j", level_m="bigint", side_i="bigint", side_j="bigint"
)
_BAD_FILES_SCHEMA = _keyed_schema("path", path="string", reason="string")
_BAD_RECORDS_SCHEMA = _keyed_schema(
    "path", path="string", record_no="int", reason="string"
)

# Base tables from which all other route data is derived.
STORED_TABLES = (
    "osm_data_index",
    "processed_routes_line",
    "osm_ways",
    "all_stations",
    "dmr_tiles",
    "dtm_tiles",
)
# Additional tables written by imports: track centrelines, route member lines and surveyed route pieces.
RAW_TABLES = ("map_routes", "osm_rails", "processed_routes")

# Maps a base table to the change log in which jobs record their changes.
CHANGE_TABLES = {
    "processed_routes_line": "changed_lines",
    "osm_ways": "changed_ways",
    "all_stations": "changed_stations",
    "dmr_tiles": "changed_tiles",
}
# Maps each table that is derived per route to its upstream tables.
SOURCE_TABLES = {
    name: ("processed_routes_line", source)
    for source, names in {
        "osm_ways": (
            "route_marks",
            "processed_routes_tags",
            "route_line_ways",
            "even_route_line_ways",
        ),
        "all_stations": ("station_relation", "even_station_relation"),
        "dmr_tiles": ("route_lines_dmr", "even_route_lines_dmr"),
        "dtm_tiles": ("route_lines_dtm", "even_route_lines_dtm"),
    }.items()
    for name in names
}

TABLES = {
    # Core railway tables.
    "map_routes": _keyed_schema(
        "gid",
        gid="bigint",
        path="string",
        record_no="int",
        id="string",
        popis="string",
        rokzameren="string",
        zkratka="string",
        geom=LINE_ZM,
    ),
    "osm_data_index": _keyed_schema(
        "relcislo", relcislo="bigint", id="string", nazevtrasy="string"
    ),
    "osm_rails": _keyed_schema(
        "gid", gid="bigint", relcislo="bigint", member_pos="int", geom=LINE
    ),
    "osm_ways": _WAYS.sorted_by("id"),
    "all_stations": _STATIONS.sorted_by("id"),
    "processed_routes": _keyed_schema("relcislo", relcislo="bigint", geom=PIECES),
    "processed_routes_line": _LINES.sorted_by("relcislo"),
    "dmr_tiles": TILES,
    "dtm_tiles": TILES,
    # Input tables.
    "border_rings": _keyed_schema(
        "ring_id", ring_id="bigint", ring_role="string", geom=LINE
    ),
    "route_deliveries": _DELIVERIES_SCHEMA,
    "lidar_points": _POINTS.sorted_by("sheet_id"),
    "unpacked_points": _POINTS.partitioned(sheet="string"),
    "osm_responses": _RESPONSES_SCHEMA,
    "sheet_feeds": _keyed_schema("url", url="string", kind="string", body="string"),
    "source_files": _FILES_SCHEMA,
    "route_responses": _RESPONSES_SCHEMA,
    "track_surveys": _FILES_SCHEMA,
    # Derived tables.
    "processed_routes_tags": _keyed_schema(
        "relcislo",
        relcislo="bigint",
        tag_name="string",
        tag_value="string",
        defaulted="boolean",
        tag_portion="double",
    ),
    "route_line_ways": _WAY_RUNS_SCHEMA,
    "even_route_line_ways": _WAY_RUNS_SCHEMA,
    "station_relation": _STATION_POSITIONS,
    "even_station_relation": replace(_STATION_POSITIONS, key=("relcislo",)),
    "route_lines_dmr": _PROFILES,
    "even_route_lines_dmr": _PROFILES,
    "route_lines_dtm": _PROFILES,
    "even_route_lines_dtm": _PROFILES,
    "route_profile_export": _keyed_schema(
        "relcislo",
        "idx",
        relcislo="bigint",
        idx="int",
        lon="double",
        lat="double",
        z="double",
        way_id="bigint",
        maxspeed="int",
        electrified="string",
        station_id="bigint",
        station_name="string",
    ).partitioned(first_route="bigint", last_route="bigint"),
    "short_routes": _keyed_schema("relcislo", relcislo="bigint", length_m="double"),
    "terrain_overview": _keyed_schema(
        "grid_x",
        "grid_y",
        grid_x="bigint",
        grid_y="bigint",
        n_cells="bigint",
        min_z="double",
        mean_z="double",
        max_z="double",
    ),
    "tile_footprints": _keyed_schema(
        "table_name",
        "rid",
        table_name="string",
        rid="bigint",
        sheet_id="string",
        cell="double",
        width="int",
        height="int",
        n_nodata="int",
        west="double",
        south="double",
        east="double",
        north="double",
    ),
    "sheet_coverage": _keyed_schema(
        "sheet_id", sheet_id="string", n_rows="bigint", sketch="binary"
    ),
    "conflated_routes": _keyed_schema(
        "relcislo",
        relcislo="bigint",
        status="string",
        mapped_m="double",
        surveyed_m="double",
        geom=PIECES,
    ),
    "assembled_lines": _LINES,
    "assembled_pieces": _keyed_schema(
        "relcislo",
        relcislo="bigint",
        piece_no="int",
        path="string",
        record_no="int",
        from_idx="int",
        to_idx="int",
        **dict.fromkeys(("from_m", "to_m", "offset_m"), "double"),
    ),
    "assembly_report": _keyed_schema(
        "relcislo",
        relcislo="bigint",
        status="string",
        n_pieces="bigint",
        n_points="bigint",
        **dict.fromkeys(
            ("mapped_m", "covered_m", "length_m", "max_joint_m", "mean_offset_m"),
            "double",
        ),
    ),
    "way_crossings": _keyed_schema(
        "way_a",
        way_a="bigint",
        segment_a="int",
        way_b="bigint",
        segment_b="int",
        kind="string",
        **dict.fromkeys(("lon", "lat", "overlap_deg"), "double"),
    ),
    "way_pieces": _WAYS.plus(piece_no="int"),
    "point_classes": _POINTS.plus(kind="string", ground_z="double"),
    "ground_points": _POINTS,
    "terrain_triangles": _keyed_schema(
        "sheet_id", sheet_id="string", a=POINT_Z, b=POINT_Z, c=POINT_Z
    ),
    "contours": _CONTOURS_SCHEMA.plus(
        n_segments="bigint",
        length_m="double",
        closed="boolean",
        **dict.fromkeys(("min_x", "min_y", "max_x", "max_y"), "double"),
    ),
    "contour_vertices": _CONTOURS_SCHEMA.plus(idx="bigint", x="double", y="double"),
    "valid_deliveries": _DELIVERIES_SCHEMA,
    "rescued_lines": _keyed_schema(
        "delivery_id", delivery_id="bigint", relcislo="bigint", geom=LINE_Z
    ),
    "dtm_calibration": _keyed_schema(
        "n", n="bigint", intercept="double", slope="double", rmse_m="double"
    ),
    "model_scores": _keyed_schema(
        "model",
        model="string",
        folder="string",
        metric="string",
        n_test="bigint",
        model_error="double",
        baseline_error="double",
    ),
    # State of incremental and streaming jobs.
    "changed_lines": _keyed_schema("step", step="string", relcislo="bigint"),
    "changed_ways": _keyed_schema("step", step="string", id="bigint", geom=LINE),
    "changed_stations": _keyed_schema("step", step="string", id="bigint", geom=POINT),
    "changed_tiles": _keyed_schema(
        "step",
        step="string",
        rid="bigint",
        x0="double",
        y0="double",
        cell="double",
        width="int",
        height="int",
    ),
    **{
        f"{name}_sources": _keyed_schema("source", source="string", step="string")
        for name in SOURCE_TABLES
    },
    "route_marks": _keyed_schema(
        "relcislo", relcislo="bigint", mark="bigint"
    ).sorted_by("mark"),
    "redraped_routes": _keyed_schema("relcislo", relcislo="bigint"),
    "moved_shares": _keyed_schema(
        "relcislo",
        relcislo="bigint",
        tag_value="string",
        defaulted="boolean",
        old_portion="double",
        new_portion="double",
    ),
    "applied_deliveries": _keyed_schema(
        "relcislo", relcislo="bigint", sent_at="timestamp", delivery_id="bigint"
    ).sorted_by("relcislo"),
    "route_records": _keyed_schema(
        "path",
        path="string",
        record_no="int",
        relcislo="bigint",
        status="string",
        n_pieces="int",
        n_points="int",
        length_m="double",
    ),
    "sheet_manifest": _keyed_schema(
        "feed_url",
        feed_url="string",
        url="string",
        filename="string",
        sheet_id="string",
        times_listed="bigint",
    ),
    "manifest_addresses": _URLS_SCHEMA,
    "pending_addresses": _URLS_SCHEMA,
    "weekly_stations": _STATIONS.plus(added_week="date"),
    "way_origins": _keyed_schema("id", id="bigint", **_LOAD_ORDER_COLUMNS).sorted_by(
        "id"
    ),
    "seen_stations": _STATIONS.plus(**_LOAD_ORDER_COLUMNS, mark="bigint").sorted_by(
        "mark"
    ),
    "sheet_tiles": _keyed_schema(
        "sheet_id",
        **{name: dtype for name, dtype in TILES.columns.items() if name != "rid"},
        tile_row="int",
        tile_col="int",
    ),
    "import_progress": _keyed_schema(
        "fetch_date",
        "request",
        fetch_date="date",
        request="string",
        n_responses="bigint",
        n_failed="bigint",
        n_unreadable="bigint",
        n_elements="bigint",
    ),
    "download_marks": _keyed_schema(
        "download", download="string", last_id="bigint", newest="bigint"
    ),
    "response_arrivals": _keyed_schema(
        "response_id", download="string", **_ARRIVAL_COLUMNS, routes="array<bigint>"
    ),
    "route_events": _keyed_schema(
        "relcislo",
        "response_id",
        relcislo="bigint",
        **_ARRIVAL_COLUMNS,
        straggles="boolean",
    ).sorted_by("relcislo"),
    "route_fetches": _FETCHES_SCHEMA.plus(wait_s="bigint", late="boolean").sorted_by(
        "relcislo"
    ),
    "fetch_alerts": _FETCHES_SCHEMA,
    # Rejected input, with the rejection reason.
    "quarantined_responses": _RESPONSES_SCHEMA.plus(reason="string"),
    "quarantined_routes": _BAD_ELEMENTS_SCHEMA,
    "quarantined_ways": _BAD_ELEMENTS_SCHEMA,
    "quarantined_stations": _BAD_ELEMENTS_SCHEMA,
    "quarantined_deliveries": _DELIVERIES_SCHEMA.plus(reason="string"),
    "invalid_deliveries": _DELIVERIES_SCHEMA.plus(breaches="map<string, bigint>"),
    "quarantined_tracks": _BAD_RECORDS_SCHEMA,
    "quarantined_route_records": _BAD_RECORDS_SCHEMA,
    "quarantined_archives": _BAD_FILES_SCHEMA,
    "quarantined_rasters": _BAD_FILES_SCHEMA,
    "quarantined_feeds": _keyed_schema("url", url="string", reason="string"),
}
