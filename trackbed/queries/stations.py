"""Station queries: positions along routes, duplicate detection and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed import views
from trackbed.plans import routes, stations
from trackbed.queries import LINES_TABLE, read


def vertex_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each route vertex to every station within the snapping radius."""
    lines, stations_df = read(spark, folder, LINES_TABLE, "all_stations")
    pairs = stations.join_vertices_to_stations(
        routes.reproject_vertices_to_wgs84(lines), stations_df
    )
    return pairs.selectExpr("relcislo", "idx", "station_id", "dist AS dist_deg")


def station_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's stations with their snapped vertices, and register the ``station_relation`` view."""
    lines, stations_df = read(spark, folder, LINES_TABLE, "all_stations")
    route_stations = stations.station_relation(
        routes.reproject_vertices_to_wgs84(lines), stations_df
    )
    return views.offer_station_places("station_relation", route_stations)


def even_station_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Snap each route's stations to its resampled line, and register the ``even_station_relation`` view."""
    lines, stations_df = read(spark, folder, LINES_TABLE, "all_stations")
    route_stations = stations.station_relation(
        routes.reproject_vertices_to_wgs84(lines), stations_df
    )
    snapped_stations = stations.even_station_relation(
        route_stations, routes.even_lines(lines), stations_df
    )
    return views.offer_station_places("even_station_relation", snapped_stations)


def station_nearest_route(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's nearest route line, to identify stations missed by vertex snapping."""
    return stations.find_nearest_routes(
        *read(spark, folder, LINES_TABLE, "all_stations")
    )


def station_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stored duplicates an import would delete, with the lowest matching station id by name and by proximity."""
    return stations.find_duplicates(*read(spark, folder, "all_stations"))


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate stations by transitive name and proximity matches."""
    return stations.cluster_duplicates(*read(spark, folder, "all_stations"))


def route_station_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance and minimum running time between consecutive stations on each route."""
    lines, stations_df, ways = read(
        spark, folder, LINES_TABLE, "all_stations", "osm_ways"
    )
    return stations.compute_legs(
        lines,
        stations.station_relation(
            routes.reproject_vertices_to_wgs84(lines), stations_df
        ),
        ways,
    )


def station_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum running time from each network's hub to its stations, with no transfer penalty."""
    return stations.compute_travel_times(
        *read(spark, folder, LINES_TABLE, "all_stations", "osm_ways")
    )
