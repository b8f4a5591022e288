"""Deduplicate stations (``id, name, geom``), match them to routes and compute the legs between them.

Proximity uses planar distance in degrees, so the radius is about 111 m north-south and less east-west.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbed.functions.geometry import distance, z_order
from trackbed.functions.sql import double, exprs
from trackbed.operators.graphs import (
    connected_components,
    shortest_paths,
    build_star_edges,
    with_component_sizes,
)
from trackbed.operators.grid import CELL_COLUMNS, explode_point_cells, with_cell
from trackbed.operators.keys import KeyFilter
from trackbed.operators.lines import explode_segments
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.nearest import TIE_TOLERANCE, SegmentIndex
from trackbed.operators.proximity import (
    link_lower_id_neighbours,
    join_points_within_radius,
)
from trackbed.operators.resample import ResampledLines
from trackbed.operators.sequences import (
    add_line_sums,
    add_running_sums,
    apply_bounded_window,
)
from trackbed.plans import routes, speeds
from trackbed.runtime import run_concurrently, stage, stage_join_side

# Maximum distance for matching a station to a route vertex or to another station.
RADIUS_DEG = 0.001

_ROUTE_STATION_KEY = ("relcislo", "station_id")
_STATION_COORD_COLUMNS = ("station_lon", "station_lat")

_INDEX_CELL_DEG = 2 * RADIUS_DEG
_ID_NAME_HASHES_SQL = "xxhash64(id), IF(name IS NULL, NULL, xxhash64(name))"
# Not hashed, so that neighbouring cells are stored together.
_CELL_KEY_SQL = "shiftleft(cx, 32) ^ cy"


def positions(stations: DataFrame) -> DataFrame:
    """Return ``station_id, station_lon, station_lat`` for stations with a non-null geometry."""
    located = stations.filter("geom IS NOT NULL")
    return located.selectExpr(
        "id AS station_id", "geom.x AS station_lon", "geom.y AS station_lat"
    )


def join_vertices_to_stations(vertices: DataFrame, stations: DataFrame) -> DataFrame:
    """Join WGS84 vertices to every station within the radius, adding the distance as ``dist``."""
    return join_points_within_radius(
        vertices,
        ("lon", "lat"),
        positions(stations),
        _STATION_COORD_COLUMNS,
        RADIUS_DEG,
    )


def station_relation(vertices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the nearest vertex within the radius for each route-station pair that has one.

    Stations with identical coordinates are matched once, so duplicates don't multiply the comparisons.
    The join back to stations is salted into 64 buckets, with each location's matches replicated across
    the range of buckets that its stations occupy.
    """
    salted_stations = positions(stations).selectExpr(
        "*", "pmod(hash(station_id), 64) AS share"
    )
    locations = salted_stations.groupBy(*_STATION_COORD_COLUMNS).agg(
        *exprs("min(share) AS first", "max(share) AS last")
    )
    pairs = join_points_within_radius(
        vertices, ("lon", "lat"), locations, _STATION_COORD_COLUMNS, RADIUS_DEG
    )
    return (
        _select_nearest_vertex(
            pairs, ["relcislo", *_STATION_COORD_COLUMNS, "first", "last"], "dist, idx"
        )
        .selectExpr("*", "explode(sequence(first, last)) AS share")
        .join(salted_stations, [*_STATION_COORD_COLUMNS, "share"])
        .selectExpr(*_ROUTE_STATION_KEY, "station_order", "lon", "lat")
    )


def even_station_relation(
    relation: DataFrame, even: ResampledLines, stations: DataFrame
) -> DataFrame:
    """Snap each ``station_relation`` pair to the nearest point of its route's resampled line.

    Every vertex is within one step of a resampled point, so the search radius is the station's distance
    to its matched vertex plus one step. The rest of the route is never compared.
    """
    distance_expr = distance("lon", "lat", *_STATION_COORD_COLUMNS)
    cell_size = 2 * RADIUS_DEG
    search_areas = (
        relation.join(positions(stations), "station_id")
        .join(even.routes().filter("n_points > 1"), "relcislo")
        .selectExpr(
            *_ROUTE_STATION_KEY,
            *_STATION_COORD_COLUMNS,
            f"{distance_expr} + step_deg AS reach",
        )
    )
    nearest = (
        with_cell(even.points(), cell_size, "lon", "lat")
        .join(
            stage_join_side(
                explode_point_cells(
                    search_areas, cell_size, "reach", *_STATION_COORD_COLUMNS
                )
            ),
            ["relcislo", *CELL_COLUMNS],
        )
        .selectExpr(
            *_ROUTE_STATION_KEY, "idx", "lon", "lat", f"{distance_expr} AS dist"
        )
        .selectExpr("*", "min(dist) OVER (PARTITION BY relcislo, station_id) AS least")
        .filter(f"dist <= least + {double(TIE_TOLERANCE)}")
    )
    return _select_nearest_vertex(nearest, _ROUTE_STATION_KEY, "idx")


def find_nearest_routes(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest route line for each station that has a position.

    ``missed`` flags stations that are within the radius of a line but not of any vertex.
    """
    index, route_counts = run_concurrently(
        lines.sparkSession,
        lambda: SegmentIndex(
            routes.reproject_segments_to_wgs84(
                explode_segments(lines, "relcislo AS line_id")
            ),
            reach=2**-11,
        ),
        lambda: stage_join_side(
            station_relation(routes.reproject_vertices_to_wgs84(lines), stations)
            .groupBy("station_id")
            .count()
        ),
    )
    points = positions(stations).toDF("station_id", "lon", "lat")
    return (
        index.nearest(points, ["station_id"])
        .filter("line_id IS NOT NULL")
        .join(route_counts, "station_id", "left")
        .selectExpr(
            "station_id",
            "line_id AS relcislo",
            "snap_x AS snap_lon",
            "snap_y AS snap_lat",
            "coalesce(count, 0) AS n_routes",
            f"count IS NULL AND dist <= {double(RADIUS_DEG)} AS missed",
        )
    )


def build_duplicate_edges(stations: DataFrame) -> DataFrame:
    """Build edges from each station ``src`` to lower-id duplicates ``dst``, matched ``by_name`` or by proximity.

    The edges include the lowest-id match of each kind, but not every matching pair.
    """
    name_edges = build_star_edges(stations.filter("name IS NOT NULL"), "id", "name")
    proximity_edges = link_lower_id_neighbours(
        positions(stations).toDF("id", "x", "y"), RADIUS_DEG
    )
    return name_edges.selectExpr("src", "dst", "true AS by_name").union(
        proximity_edges.selectExpr("*", "false")
    )


def find_duplicate_ids(stations: DataFrame) -> DataFrame:
    """Return the ``id`` of every station with a lower-id match, even if that match is itself a duplicate."""
    return build_duplicate_edges(stations).selectExpr("src AS id").distinct()


def filed(stations: DataFrame) -> DataFrame:
    """Build a station index with one row per lookup key (``mark``): id hash, name hash and grid cell."""
    with_cells = with_cell(stations, _INDEX_CELL_DEG, "geom.x", "geom.y")
    return with_cells.selectExpr(
        *stations.columns,
        f"explode(array_compact(array({_ID_NAME_HASHES_SQL}, {_CELL_KEY_SQL}))) AS mark",
    )


def index_vertices(lines: DataFrame) -> DataFrame:
    """Return WGS84 route vertices with their grid cell key as ``mark``."""
    vertices = routes.reproject_vertices_to_wgs84(lines)
    return with_cell(vertices, _INDEX_CELL_DEG, "lon", "lat").selectExpr(
        *vertices.columns, f"{_CELL_KEY_SQL} AS mark"
    )


def get_nearby_cell_keys(query_stations: DataFrame) -> KeyFilter:
    """Return a key filter for the grid cells within the radius of ``query_stations``."""
    return KeyFilter(_explode_nearby_cell_keys(query_stations))


def lookup_by_ids(station_index: DataFrame, query_stations: DataFrame) -> DataFrame:
    """Return the indexed stations (see ``filed``) whose id appears in ``query_stations``."""
    candidates = _lookup_by_index_keys(
        station_index, query_stations.selectExpr("xxhash64(id) AS mark")
    )
    return candidates.join(query_stations, "id", "semi")


def find_duplicate_candidates(
    station_index: DataFrame, query_stations: DataFrame
) -> DataFrame:
    """Return indexed stations matching ``query_stations`` by id, name or proximity. May include false positives."""
    return _lookup_by_index_keys(
        station_index,
        _explode_nearby_cell_keys(query_stations).union(
            query_stations.selectExpr(f"explode(array({_ID_NAME_HASHES_SQL}))")
        ),
    )


def find_duplicates(stations: DataFrame) -> DataFrame:
    """Return each duplicate station with its lowest matching id by name and by proximity."""
    min_id_exprs = exprs(
        "min(dst) FILTER (WHERE by_name) AS name_rival_id",
        "min(dst) FILTER (WHERE NOT by_name) AS near_rival_id",
    )
    return stations.drop("geom").join(
        build_duplicate_edges(stations).groupBy(F.expr("src AS id")).agg(*min_id_exprs),
        "id",
    )


def cluster_duplicates(stations: DataFrame) -> DataFrame:
    """Cluster stations into connected components of the duplicate graph, each labelled by its lowest id."""
    labels = connected_components(
        stations.selectExpr("id AS node"),
        _add_destination_z_order(
            build_duplicate_edges(stations).drop("by_name"), stations
        ),
    )
    return with_component_sizes(labels).selectExpr(
        "node AS id", "component AS cluster_id", "size AS cluster_size"
    )


def compute_legs(lines: DataFrame, relation: DataFrame, ways: DataFrame) -> DataFrame:
    """Compute the distance and minimum running time between each route's consecutive stations.

    Each leg is the difference between the running sums at its two stations. Its time is null if it
    includes a segment without a positive speed limit.
    """
    step_exprs = {
        "metres": "step_m",
        "seconds": "IF(maxspeed > 0, 3.6D * step_m / maxspeed, 0D)",
        "closed": "IF(maxspeed > 0, 0, 1)",
    }

    def lag_step_metrics(vertices: DataFrame, window: str) -> DataFrame:
        return vertices.selectExpr(
            "relcislo",
            "idx",
            "_block",
            *(
                f"lag({expr}, 1, 0) OVER ({window}) AS last_{name}"
                for name, expr in step_exprs.items()
            ),
        )

    def pair_with_next_stop(stops: DataFrame, window: str) -> DataFrame:
        return stops.selectExpr(
            "*",
            f"lead(station_id) OVER ({window}) AS to_station",
            *(
                f"lead({name}) OVER ({window}) - {name} AS leg_{name}"
                for name in step_exprs
            ),
        )

    incoming_steps = apply_bounded_window(
        speeds.match_speeds_with_lengths(lines, speeds.way_index(ways)),
        lag_step_metrics,
        before=1,
    )
    running_sums = add_line_sums(
        incoming_steps, {name: f"last_{name}" for name in step_exprs}
    )
    stops = relation.selectExpr(*_ROUTE_STATION_KEY, "station_order AS idx").join(
        running_sums, ["relcislo", "idx"]
    )
    stops = add_running_sums(
        stops, ["idx", "station_id"], {"stop_no": "1"}, keys=["relcislo"]
    )
    return (
        apply_bounded_window(stops, pair_with_next_stop, after=1, position="stop_no")
        .filter("to_station IS NOT NULL")
        .selectExpr(
            "relcislo",
            "int(stop_no - 1) AS leg_no",
            "station_id AS from_station",
            "to_station",
            "greatest(leg_metres, 0D) AS distance_m",
            "IF(leg_closed = 0, greatest(leg_seconds, 0D), NULL) AS seconds",
        )
    )


def compute_travel_times(
    lines: DataFrame, stations: DataFrame, ways: DataFrame
) -> DataFrame:
    """Compute the minimum running time to each station from its network's hub, the station on the most routes."""
    relation = stage(
        station_relation(routes.reproject_vertices_to_wgs84(lines), stations)
    )
    edges = (
        compute_legs(lines, relation, ways)
        .filter("seconds IS NOT NULL")
        .selectExpr(
            "stack(2, from_station, to_station, to_station, from_station) AS (src, dst)",
            "seconds",
        )
        .groupBy("src", "dst")
        .agg(F.expr("min(seconds) AS cost"))
    )
    edges = stage(_add_destination_z_order(edges, stations))
    nodes = connected_components(
        relation.groupBy(F.expr("station_id AS node")).count(), edges.drop("cost")
    )
    hubs = GroupLookup.of(
        nodes, ["component"], "min(struct(-count, node)).node AS hub_id"
    )
    path_costs = shortest_paths(edges, hubs.groups.selectExpr("hub_id AS node"))
    travel_times = hubs.join(nodes, salt="node").join(path_costs, "node")
    return travel_times.selectExpr("node AS station_id", "hub_id", "total AS seconds")


def _explode_nearby_cell_keys(stations: DataFrame) -> DataFrame:
    cells = explode_point_cells(
        stations, _INDEX_CELL_DEG, double(RADIUS_DEG), "geom.x", "geom.y"
    )
    return cells.selectExpr(f"{_CELL_KEY_SQL} AS mark")


def _lookup_by_index_keys(station_index: DataFrame, index_keys: DataFrame) -> DataFrame:
    return KeyFilter(index_keys).pick(station_index).drop("mark").dropDuplicates(["id"])


def _add_destination_z_order(edges: DataFrame, stations: DataFrame) -> DataFrame:
    return edges.join(
        stations.selectExpr("id AS dst", f"{z_order('geom.x', 'geom.y')} AS place"),
        "dst",
    )


def _select_nearest_vertex(
    pairs: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    nearest = pairs.groupBy(*keys).agg(
        F.expr(f"min(struct({order_by}, lon, lat)) AS best")
    )
    return nearest.selectExpr(
        *keys, "best.idx AS station_order", "best.lon", "best.lat"
    )
