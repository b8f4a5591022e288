"""Reader for coarse-resolution elevation GeoTIFFs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trackbed.kernels.geotiff import WINDOWS_SCHEMA, cut_windows, decode_windows
from trackbed.operators.gridding import georeference_tiles
from trackbed.runtime import Limit, stage, stage_with_metrics
from trackbed.sources.files import filter_files

FOLDER = "dtm"
TILE_CELLS = 128

# Side length, in cells, of the square raster window that is decompressed at once.
WINDOW_CELLS = Limit("spark.trackbed.imageWindowCells", 2048)

_TILES_SCHEMA = "sheet_id string, intact boolean, tile_row int, tile_col int, width int, height int, elevations array<double>"


def read_geotiffs(
    files: DataFrame, tile_size: int = TILE_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered tiles of all valid images, and ``path, reason`` for images that cannot be fully read."""
    split_into_windows = partial(
        cut_windows, tile_size=tile_size, side=WINDOW_CELLS.of(files)
    )
    windows = filter_files(files, FOLDER, "tif").mapInArrow(
        split_into_windows, from_arrow_schema(WINDOWS_SCHEMA)
    )
    windows = stage(windows.repartition("sheet_id", "top", "left"))
    decoded = windows.where("reason IS NULL").mapInArrow(
        partial(decode_windows, tile_size=tile_size), _TILES_SCHEMA
    )
    tiles, metrics = stage_with_metrics(decoded, broken="count_if(NOT intact)")

    images = windows.where("top = 0 AND left = 0")
    rejected = windows.where("reason IS NOT NULL").selectExpr("path", "reason")
    if metrics.broken:
        corrupt_sheets = tiles.where("NOT intact").selectExpr("sheet_id")
        rejected = rejected.union(
            images.join(corrupt_sheets, "sheet_id", "semi").selectExpr(
                "path", "'broken_block'"
            )
        )
        images = images.join(corrupt_sheets, "sheet_id", "anti")
    return (
        georeference_tiles(tiles.drop("intact"), images, tile_size, after_rid=0),
        rejected,
    )
