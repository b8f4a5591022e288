"""Route geometry queries: reprojection, lengths, resampling, simplification and shared track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed import views
from trackbed.jobs import snapshots
from trackbed.operators.lines import vertices
from trackbed.operators.reproject import to_laea, to_wgs84
from trackbed.operators.simplify import simplify
from trackbed.plans import clearances, publishing, routes, running
from trackbed.queries import LINES_TABLE, RUN, read, scratch


def vertices_to_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject every route vertex to WGS84, the CRS used to join routes to OSM data."""
    points = vertices(*read(spark, folder, LINES_TABLE), "relcislo")
    return to_wgs84(points).selectExpr("relcislo", "idx", "lon", "lat", "z")


def vertices_to_laea(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject every route vertex to LAEA, the coarse terrain's CRS, and return both axis orders."""
    projected = to_laea(vertices_to_wgs84(spark, folder))
    return projected.selectExpr(
        "relcislo", "idx", "x", "y", "z", "y AS flipped_x", "x AS flipped_y"
    )


def route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's length on the ellipsoid and on the national grid."""
    return routes.route_lengths(*read(spark, folder, LINES_TABLE))


def even_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every route at roughly 10 m intervals, so that point index corresponds to distance.

    Also registers the lines as a view, and writes routes too short to resample to ``short_routes``.
    """
    (lines,) = read(spark, folder, LINES_TABLE)
    resampled = routes.even_lines(lines)
    views.register_even_lines_view("even_processed_routes_line", resampled)
    scratch(spark, folder)["short_routes"].replace(
        routes.too_short(lines, resampled), RUN
    )
    return resampled.points()


def route_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each route for display with a 2 m tolerance, and return the retained vertices."""
    return simplify(*read(spark, folder, LINES_TABLE), routes.DISPLAY_TOLERANCE_M)


def route_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each route's curves and their minimum radius, which limits speed and adds to running resistance."""
    return routes.detect_curves(*read(spark, folder, LINES_TABLE))


def route_shared_track(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of routes that share segments, with the shared length."""
    return routes.find_shared_track(*read(spark, folder, LINES_TABLE))


def route_catalogue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per catalogued route, including routes without line geometry."""
    return publishing.summarise_catalogue(
        *read(spark, folder, "osm_data_index", LINES_TABLE, "osm_ways", "all_stations")
    )


def route_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish position, height, speed limit, electrification and station for every 10 m of route."""
    database = scratch(
        spark, folder, link=[LINES_TABLE, "osm_ways", "all_stations", "dmr_tiles"]
    )
    return snapshots.export_route_profiles(database, RUN)


def route_crossing_clearances(spark: SparkSession, folder: str) -> DataFrame:
    """Classify crossings between surveyed routes as at-grade, grade-separated or having insufficient clearance."""
    return clearances.compute_crossing_clearances(*read(spark, folder, LINES_TABLE))


def route_running_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a stopping train's speed, time and energy every 10 m, given speed limits, gradients and braking."""
    return running.simulate_fastest_runs(route_profile_export(spark, folder))
