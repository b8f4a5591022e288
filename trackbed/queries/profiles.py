"""Route elevation profile queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed.jobs import models, snapshots, terrain_load
from trackbed.operators.keys import with_key_flag
from trackbed.operators.lines import vertices
from trackbed.operators.reproject import to_wgs84
from trackbed.plans import profiles
from trackbed.queries import LINES_TABLE, RUN, SETUP, read, scratch


def vertex_terrain_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the fine terrain at every route vertex. Where tiles overlap, the first one loaded takes precedence."""
    samples = profiles.sample_fine_terrain(
        *read(spark, folder, LINES_TABLE, "dmr_tiles")
    )
    return samples.selectExpr("relcislo", "idx", "rid", "terrain_z")


def vertex_height_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surveyed, terrain and repaired heights for each vertex and every coarse tile covering it."""
    lines, tiles = read(spark, folder, LINES_TABLE, "dtm_tiles")
    return profiles.repair_heights(
        to_wgs84(vertices(lines, "relcislo")), tiles
    ).selectExpr(
        "relcislo",
        "idx",
        "row_number() OVER (PARTITION BY relcislo, idx ORDER BY rid) - 1 AS match_no",
        "rid",
        "z AS survey_z",
        "terrain_z",
        "replaced",
        "repaired_z",
    )


def route_lines_dmr(spark: SparkSession, folder: str) -> DataFrame:
    """Write each route's smoothed fine terrain profile, and return its vertices."""
    database = scratch(spark, folder, link=[LINES_TABLE, "dmr_tiles"])
    return profiles.explode_profile_vertices(
        snapshots.snapshot_fine_profiles(database, RUN)
    )


def even_route_lines_dmr(spark: SparkSession, folder: str) -> DataFrame:
    """Write each resampled route's smoothed fine terrain profile, and return its vertices."""
    database = scratch(spark, folder, link=[LINES_TABLE, "dmr_tiles"])
    return profiles.explode_profile_vertices(
        snapshots.snapshot_fine_profiles(database, RUN, even=True), "lon", "lat"
    )


def route_lines_dtm(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each route's surveyed heights, repaired from the coarse terrain and smoothed."""
    database = scratch(spark, folder, link=[LINES_TABLE, "dtm_tiles"])
    return profiles.explode_profile_vertices(
        snapshots.snapshot_coarse_profiles(database, RUN)
    )


def even_route_lines_dtm(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each resampled route's repaired and smoothed heights."""
    database = scratch(spark, folder, link=[LINES_TABLE, "dtm_tiles"])
    return profiles.explode_profile_vertices(
        snapshots.snapshot_coarse_profiles(database, RUN, even=True), "lon", "lat"
    )


def route_profiles_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored profiles after loading new lidar sheets; ``refreshed`` flags the recomputed routes."""
    database = scratch(spark, folder, copy=["dmr_tiles"], link=[LINES_TABLE])
    snapshots.snapshot_fine_profiles(database, SETUP)
    terrain_load.append_terrain(database, *read(spark, folder, "lidar_points"), RUN)
    snapshots.refresh_fine_profiles(database, RUN)
    profile_vertices = profiles.explode_profile_vertices(
        database.read("route_lines_dmr")
    )
    return with_key_flag(
        profile_vertices, database.read("redraped_routes"), "refreshed"
    )


def route_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's ascent, descent and maximum gradient from the smoothed fine terrain."""
    return profiles.compute_gradients(
        profiles.build_fine_profile(*read(spark, folder, LINES_TABLE, "dmr_tiles"))
    )


def route_earthworks(spark: SparkSession, folder: str) -> DataFrame:
    """Find embankments, bridges, cuttings and tunnels, where a terrain-derived profile is unreliable."""
    return profiles.find_earthworks(
        profiles.sample_fine_terrain(*read(spark, folder, LINES_TABLE, "dmr_tiles"))
    )


def route_terrain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sections of each route that have no fine terrain coverage yet."""
    return profiles.find_terrain_gaps(
        profiles.sample_fine_terrain(*read(spark, folder, LINES_TABLE, "dmr_tiles"))
    )


def route_height_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare surveyed, fine and coarse heights on each route to help choose a profile."""
    return profiles.compare_height_sources(
        profiles.sample_height_sources(
            *read(spark, folder, LINES_TABLE, "dmr_tiles", "dtm_tiles")
        )
    )


def dtm_calibration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's fine terrain height, falling back to the coarse height calibrated by linear regression."""
    return models.calibrate_coarse_terrain(
        scratch(spark, folder, link=[LINES_TABLE, "dmr_tiles", "dtm_tiles"]), RUN
    )


def route_grade_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's vertical alignment: the best piecewise linear fit to its terrain profile."""
    return profiles.fit_grade_sections(*read(spark, folder, LINES_TABLE, "dmr_tiles"))
