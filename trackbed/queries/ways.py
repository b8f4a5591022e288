"""OSM way queries: network topology and route attributes derived from matched ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed import views
from trackbed.jobs import layers, models, route_refresh
from trackbed.operators.lines import vertices
from trackbed.operators.reproject import to_krovak
from trackbed.plans import network, paths, routes, speeds, way_models
from trackbed.queries import LINES_TABLE, RUN, read, scratch


def way_vertices_to_krovak(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject every way vertex to the Krovak national grid for comparison with surveys and terrain."""
    return to_krovak(
        vertices(*read(spark, folder, "osm_ways"), "id AS way_id"), source=("x", "y")
    )


def vertex_nearest_way(spark: SparkSession, folder: str) -> DataFrame:
    """Snap each route vertex to the nearest way that has a speed limit, regardless of distance."""
    lines, ways = read(spark, folder, LINES_TABLE, "osm_ways")
    matched = speeds.match_nearest_ways(
        routes.reproject_vertices_to_wgs84(lines), speeds.way_index(ways)
    )
    return matched.filter("way_id IS NOT NULL").selectExpr(
        "relcislo", "idx", "way_id", "maxspeed", "snap_lon", "snap_lat"
    )


def route_line_ways(spark: SparkSession, folder: str) -> DataFrame:
    """The way and speed limit of each stretch of every route; in SQL, ``get_route_line_ways(route)``."""
    lines, ways = read(spark, folder, LINES_TABLE, "osm_ways")
    return views.offer_way_runs("route_line_ways", speeds.route_line_ways(lines, ways))


def even_route_line_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resampled section's way and speed limit; exposed in SQL as ``get_even_route_line_ways(route)``."""
    lines, ways = read(spark, folder, LINES_TABLE, "osm_ways")
    return views.offer_way_runs(
        "even_route_line_ways", speeds.even_route_line_ways(lines, ways)
    )


def route_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each route's electrification shares, counted over its way runs."""
    database = scratch(spark, folder, link=[LINES_TABLE, "osm_ways"])
    route_refresh.rebuild_tags(database, RUN)
    return database.read(route_refresh.TAGS_TABLE)


def route_speed_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's speed limit sections, with start and end distances in metres."""
    return speeds.compute_speed_sections(*read(spark, folder, LINES_TABLE, "osm_ways"))


def route_tag_length_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's length-weighted shares of all six way tags."""
    return speeds.compute_tag_length_shares(
        *read(spark, folder, LINES_TABLE, "osm_ways")
    )


def route_match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how closely each route follows the OSM ways, to detect speed limits taken from distant track."""
    return speeds.compute_match_quality(*read(spark, folder, LINES_TABLE, "osm_ways"))


def route_path_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Map-match each resampled route to a connected path of ways, avoiding false matches to bridges and sidings."""
    lines, ways = read(spark, folder, LINES_TABLE, "osm_ways")
    return paths.match_paths(routes.even_lines(lines).points(), ways)


def network_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate track kilometres by usage, electrification and voltage, with subtotals."""
    return network.compute_inventory(*read(spark, folder, "osm_ways"))


def rail_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each way's connected component; small components indicate disconnected track."""
    return network.components(*read(spark, folder, "osm_ways"))


def way_loose_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Find dangling endpoints close to another way, which are likely mapping errors that disconnect track."""
    return network.find_near_miss_ends(*read(spark, folder, "osm_ways"))


def way_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find segments that cross, touch or overlap without a junction, and write all ways split at those intersections."""
    return layers.node_ways(scratch(spark, folder, link=["osm_ways"]), RUN)


def rail_network_weak_points(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cut edges and articulation points, and return each segment's biconnected component."""
    return network.flag_critical_segments(*read(spark, folder, "osm_ways"))


def way_maxspeed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a speed limit for every way, including ways excluded from matching because they have none."""
    estimates = models.estimate_way_tag(
        scratch(spark, folder, link=["osm_ways"]), way_models.MAXSPEED, RUN
    )
    return estimates.selectExpr("id", "split", "int(label) AS maxspeed", "predicted")


def way_electrification_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each way is electrified, a better default for untagged ways than 'no'."""
    estimates = models.estimate_way_tag(
        scratch(spark, folder, link=["osm_ways"]), way_models.ELECTRIFIED, RUN
    )
    return estimates.selectExpr(
        "id", "split", "boolean(label) AS label", "predicted AS probability"
    )
