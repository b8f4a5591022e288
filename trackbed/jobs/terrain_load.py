"""Load LiDAR archives and GeoTIFFs into the terrain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.functions.sql import double
from trackbed.jobs.freshness import record_changes
from trackbed.operators.gridding import CELL_M, TILE_CELLS, SheetGrids
from trackbed.operators.keys import max_or_zero
from trackbed.runtime import side_by_side
from trackbed.sources.geotiff import read_geotiffs
from trackbed.sources.lidar import read_archives


def unpack_archives(database: Database, files: DataFrame, run: str) -> None:
    """Overwrite ``unpacked_points`` with the points from the archives, partitioned by sheet."""
    if database.finished(run, "unpacked_points", "quarantined_archives"):
        return
    points, unreadable = read_archives(files)
    with side_by_side(database.spark) as start:
        start(database["quarantined_archives"].replace, unreadable, run)
        # Encode and truncate the sheet ID so that partition directory names are always short and path-safe.
        database["unpacked_points"].replace(
            points.selectExpr("*", "left(url_encode(sheet_id), 80) AS sheet"), run
        )


def build_terrain(
    database: Database, points: DataFrame, run: str, tile_size: int = TILE_CELLS
) -> None:
    """Overwrite the fine terrain with the gridded, gap-filled and tiled ``points``."""
    check_tiles(
        database.publish("dmr_tiles", lambda: SheetGrids(points).tiles(tile_size), run),
        CELL_M,
        tile_size,
    )


def append_terrain(
    database: Database, points: DataFrame, run: str, tile_size: int = TILE_CELLS
) -> None:
    """Append the tiles built from ``points`` in one write for all sheets, continuing from the highest stored ID."""
    tiles_table = database["dmr_tiles"]
    if not tiles_table.has(run):
        tiles_table.append(
            SheetGrids(points).tiles(tile_size, max_or_zero(tiles_table.read(), "rid")),
            run,
        )
    record_changes(database, "dmr_tiles", tiles_table.rows_of(run), run)


def append_archives(database: Database, files: DataFrame, run: str) -> None:
    """Append tiles from every readable archive whose sheet is not yet in the fine terrain."""
    if database.finished(run, "dmr_tiles", "changed_tiles", "quarantined_archives"):
        return
    points, unreadable = read_archives(
        files, skipping=database["dmr_tiles"].read(before=run)
    )
    with side_by_side(database.spark) as start:
        start(database["quarantined_archives"].replace, unreadable, run)
        append_terrain(database, points, run)


def import_geotiffs(database: Database, files: DataFrame, run: str) -> None:
    """Overwrite the coarse terrain with the tiles from all readable GeoTIFFs."""
    if database.finished(run, "dtm_tiles", "quarantined_rasters"):
        return
    tiles, unreadable = read_geotiffs(files)
    with side_by_side(database.spark) as start:
        start(database["quarantined_rasters"].replace, unreadable, run)
        database["dtm_tiles"].replace(tiles, run)


def check_tiles(tiles: DataFrame, cell_size: float, tile_size: int) -> None:
    """Raise ``ValueError`` if a tile has the wrong cell size, invalid dimensions or the wrong number of elevations."""
    has_valid_dimensions = (
        f"width BETWEEN 1 AND {tile_size} AND height BETWEEN 1 AND {tile_size}"
    )
    is_valid_tile = f"cell = {double(cell_size)} AND {has_valid_dimensions} AND size(elevations) = width * height"
    count, first_rid = (
        tiles.filter(f"({is_valid_tile}) IS NOT TRUE")
        .selectExpr("count(1)", "min(rid)")
        .first()
    )
    if count:
        raise ValueError(
            f"{count} tiles, from rid {first_rid} on, are not {cell_size} m tiles of at most {tile_size} cells a side."
        )
