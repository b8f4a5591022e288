"""Terrain pipeline queries: lidar archive manifests, point clouds, rasterisation and terrain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed.jobs import downloads, layers, terrain_load
from trackbed.operators.gridding import TILE_CELLS, SheetGrids
from trackbed.plans import lidar, manifest, terrain
from trackbed.queries import LINES_TABLE, RUN, read, scratch
from trackbed.runtime import stage, union_all
from trackbed.sources import geotiff
from trackbed.sources.feeds import parse_documents


def sheet_manifest_build(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the registries' feeds, then write and return the manifest of all lidar archive URLs."""
    return downloads.build_manifest(
        scratch(spark, folder), *read(spark, folder, "sheet_feeds"), RUN
    )


def sheet_download_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the manifest entries that have no file in the download folder yet."""
    documents, files = read(spark, folder, "sheet_feeds", "source_files")
    archive_manifest = manifest.build_archive_manifest(
        stage(parse_documents(documents))
    )
    return downloads.list_pending(scratch(spark, folder), archive_manifest, files, RUN)


def lidar_archives_read(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the downloaded sheets into a table of points, numbered in file order."""
    database = scratch(spark, folder)
    terrain_load.unpack_archives(database, *read(spark, folder, "source_files"), RUN)
    return database.read("unpacked_points").drop("sheet")


def lidar_sheet_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute size, extent, height, duplicate and density statistics per sheet, for validation before gridding."""
    return lidar.compute_sheet_stats(*read(spark, folder, "lidar_points"))


def lidar_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate height percentiles per sheet and for the whole point cloud."""
    return lidar.compute_height_quantiles(*read(spark, folder, "lidar_points"))


def lidar_coverage_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Write mergeable sketches, and use them to estimate the number of 5 m cells covered per sheet and in total."""
    sketches = lidar.build_coverage_sketches(*read(spark, folder, "lidar_points"))
    return lidar.estimate_coverage(
        scratch(spark, folder).publish("sheet_coverage", lambda: sketches, RUN)
    )


def lidar_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers far above or below their neighbours, any of which could distort a grid cell's height."""
    return lidar.find_outliers(*read(spark, folder, "lidar_points"))


def lidar_track_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute route vertex heights directly from nearby lidar points."""
    return lidar.compute_track_heights(
        *read(spark, folder, "lidar_points", LINES_TABLE)
    )


def lidar_rasterize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's non-empty 5 m cells, with the height of the last point in each cell."""
    cells = SheetGrids(*read(spark, folder, "lidar_points")).cells()
    return cells.selectExpr(
        "sheet_id", "grid_row", "grid_col", "x0", "y0", "width", "height", "z"
    )


def raster_fill_nodata(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell of each sheet's grid, with nodata cells filled from the nearest measured cells."""
    tiles = SheetGrids(*read(spark, folder, "lidar_points")).filled_tiles()
    return tiles.selectExpr(
        "*", "posexplode(arrays_zip(elevations, filled)) AS (pos, value)"
    ).selectExpr(
        "sheet_id",
        f"tile_row * {TILE_CELLS} + int(pos div width) AS grid_row",
        f"tile_col * {TILE_CELLS} + pos % width AS grid_col",
        "value.elevations AS z",
        "value.filled",
    )


def terrain_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fine terrain table from lidar points, and summarise each written tile."""
    database = scratch(spark, folder)
    terrain_load.build_terrain(database, *read(spark, folder, "lidar_points"), RUN)
    return terrain.summarise_stored_tiles(database.read("dmr_tiles"), TILE_CELLS)


def terrain_archives_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append downloaded sheets missing from the fine terrain table, and summarise each new tile."""
    database = scratch(spark, folder, copy=["dmr_tiles"])
    terrain_load.append_archives(database, *read(spark, folder, "source_files"), RUN)
    return terrain.summarise_stored_tiles(
        database["dmr_tiles"].rows_of(RUN), TILE_CELLS
    )


def dtm_geotiff_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the elevation GeoTIFFs into the coarse terrain table, and summarise each written tile."""
    database = scratch(spark, folder)
    terrain_load.import_geotiffs(database, *read(spark, folder, "source_files"), RUN)
    return terrain.summarise_stored_tiles(
        database.read("dtm_tiles"), geotiff.TILE_CELLS
    )


def raster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tile footprints, and report each terrain table's extent, sizes and alignment."""
    footprints = union_all(
        terrain.compute_tile_footprints(*read(spark, folder, table_name), table_name)
        for table_name in ("dmr_tiles", "dtm_tiles")
    )
    return terrain.profile_rasters(
        scratch(spark, folder).publish("tile_footprints", lambda: footprints, RUN)
    )


def terrain_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fine terrain of all sheets, downsampled to a single 30 m grid."""
    (tiles,) = read(spark, folder, "dmr_tiles")
    return scratch(spark, folder).publish(
        "terrain_overview", lambda: terrain.build_overview(tiles), RUN
    )


def terrain_seams(spark: SparkSession, folder: str) -> DataFrame:
    """Measure height differences between overlapping fine tiles, which show the sensitivity to load order."""
    return terrain.compare_overlapping_tiles(*read(spark, folder, "dmr_tiles"))


def terrain_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cut and fill for each new lidar sheet relative to the stored terrain."""
    return terrain.compute_ground_change(
        *read(spark, folder, "lidar_points", "dmr_tiles")
    )


def lidar_ground_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each lidar point as ground, object, low noise or missing height, and write the ground points."""
    return layers.classify_ground(
        scratch(spark, folder), *read(spark, folder, "lidar_points"), RUN
    ).drop(*"xyz")


def terrain_triangulation(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sheet's Delaunay triangulation, and return interpolated heights for all grid cells, including gaps."""
    return layers.mesh_terrain(
        scratch(spark, folder), *read(spark, folder, "lidar_points"), RUN
    )


def terrain_contours(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2 m contour lines of the whole fine terrain, and return the size and bounds of each."""
    return layers.publish_contours(scratch(spark, folder, link=["dmr_tiles"]), RUN)
