"""Summaries, overviews, consistency checks and change detection for the terrain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trackbed.functions.raster import (
    FOOTPRINT_EXPRS,
    HEIGHT_SUMMARY_EXPRS,
    VALID_CELL_COUNT,
    centre_x,
    centre_y,
    height_at,
)
from trackbed.functions.sql import with_pushdown_barrier, double, exprs
from trackbed.operators.gridding import SheetGrids
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.tiles import FootprintIndex, sample_first_tile
from trackbed.runtime import broadcast_if_small, ensure_parallelism, stage_with_metrics

OVERVIEW_CELL_M = 30
# Elevation changes larger than this count as raised or lowered ground.
CHANGE_THRESHOLD_M = 1
# Tiles are aligned if their corners lie on the same grid to within this fraction of a cell.
ALIGNMENT_TOLERANCE = 1e-6

# The columns and rows of a tile whose centres lie in the bounding box (west, south, east, north).
_COLS_IN_BOX = f"filter(sequence(0, width - 1), c -> {centre_x('c')} BETWEEN west AND east) AS box_cols"
_ROWS_IN_BOX = f"filter(sequence(0, height - 1), r -> {centre_y('r')} BETWEEN south AND north) AS box_rows"


def summarise_tiles(tiles: DataFrame, *leading_columns: str) -> DataFrame:
    """Replace each tile's elevations with summary statistics."""
    return tiles.selectExpr(
        *leading_columns,
        "sheet_id",
        "tile_row",
        "tile_col",
        "x0",
        "y0",
        "width",
        "height",
        *HEIGHT_SUMMARY_EXPRS,
    )


def summarise_stored_tiles(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Apply ``summarise_tiles`` to a stored table, deriving tile rows and columns from each sheet's origin."""
    sheet_origins = GroupLookup.of(
        tiles, ["sheet_id"], "min(x0) AS west", "max(y0) AS north"
    )
    indexed_tiles = sheet_origins.join(tiles, salt="rid").selectExpr(
        "*",
        f"int(rint((north - y0) / cell / {tile_size})) AS tile_row",
        f"int(rint((x0 - west) / cell / {tile_size})) AS tile_col",
    )
    return summarise_tiles(indexed_tiles, "rid")


def compute_tile_footprints(tiles: DataFrame, table_name: str) -> DataFrame:
    """Replace each tile's elevations with its bounding box and nodata cell count."""
    return ensure_parallelism(tiles).selectExpr(
        f"'{table_name}' AS table_name",
        "* EXCEPT (x0, y0, elevations)",
        f"size(elevations) - {VALID_CELL_COUNT} AS n_nodata",
        *FOOTPRINT_EXPRS,
    )


def profile_rasters(tile_footprints: DataFrame) -> DataFrame:
    """Report each terrain table's extent and whether its tiles share one cell size, tile size and grid."""
    # Safe to broadcast: one row per terrain table.
    grid_origins = broadcast(
        tile_footprints.groupBy("table_name").agg(
            *exprs("min_by(west, rid) AS x0", "min_by(north, rid) AS y0")
        )
    )
    offsets = ("(west - x0) / cell", "(north - y0) / cell")
    is_aligned = " AND ".join(
        f"abs({offset} - rint({offset})) <= {double(ALIGNMENT_TOLERANCE)}"
        for offset in offsets
    )
    agg_exprs = exprs(
        "count(1) AS n_tiles",
        "count(DISTINCT sheet_id) AS n_sheets",
        "sum(width * height) AS n_cells",
        "sum(n_nodata) AS n_nodata",
        "min(west) AS min_x",
        "min(south) AS min_y",
        "max(east) AS max_x",
        "max(north) AS max_y",
        "max(width) AS max_width",
        "max(height) AS max_height",
        "min(cell) = max(cell) AS same_scale",
        "min(width) = max(width) AND min(height) = max(height) AS same_block",
        f"min(cell) = max(cell) AND bool_and({is_aligned}) AS aligned",
    )
    return (
        tile_footprints.join(grid_origins, "table_name")
        .groupBy("table_name")
        .agg(*agg_exprs)
    )


def build_overview(tiles: DataFrame, cell_size: float = OVERVIEW_CELL_M) -> DataFrame:
    """Downsample all sheets into one seamless grid. Where tiles overlap, only the earliest is used.

    Hidden cells are determined from footprints alone and joined as one bitmask per overlapped
    tile, so cells are aggregated within their tile's partition and never shuffled individually.
    """
    masks, metrics = stage_with_metrics(
        _build_overlap_bitmasks(tiles), words="coalesce(sum(size(hidden)), 0)"
    )
    column, row = "pos % width", "pos div width"
    return (
        tiles.join(broadcast_if_small(masks, metrics.words), "rid", "left")
        .selectExpr(
            "x0", "y0", "cell", "width", "hidden", "posexplode(elevations) AS (pos, z)"
        )
        .filter(
            "z IS NOT NULL AND bit_get(coalesce(hidden[pos div 64], 0L), pos % 64) = 0"
        )
        .groupBy(
            *exprs(
                f"floor({centre_x(column)} / {double(cell_size)}) AS grid_x",
                f"floor({centre_y(row)} / {double(cell_size)}) AS grid_y",
            )
        )
        .agg(
            *exprs(
                "count(1) AS n_cells",
                "min(z) AS min_z",
                "avg(z) AS mean_z",
                "max(z) AS max_z",
            )
        )
    )


def compare_overlapping_tiles(tiles: DataFrame) -> DataFrame:
    """Compute elevation differences for each pair of overlapping tiles, sampled at the earlier tile's cells.

    Only the overlapping window of the earlier tile is shuffled for the join with the later one.
    """
    footprints = FootprintIndex(tiles, visible_only=False)
    tiles = tiles.drop("sheet_id")
    overlap_elevations = "flatten(transform(box_rows, r -> slice(elevations, r * width + box_cols[0] + 1, size(box_cols))))"
    abs_diff = f"abs(z - {height_at('x', 'y')})"
    return (
        footprints.overlaps()
        .filter(footprints.is_first_cell())
        .join(tiles.withColumnRenamed("rid", "rid_a").hint("merge"), "rid_a")
        .selectExpr("*", _COLS_IN_BOX, _ROWS_IN_BOX)
        .selectExpr(
            "rid_a",
            "rid_b",
            f"transform(box_cols, c -> {centre_x('c')}) AS xs",
            f"transform(box_rows, r -> {centre_y('r')}) AS ys",
            f"IF(size(box_cols) > 0, {overlap_elevations}, NULL) AS zs",
        )
        .join(tiles.withColumnRenamed("rid", "rid_b").hint("merge"), "rid_b")
        .selectExpr("* EXCEPT (zs)", "posexplode(zs) AS (pos, z)")
        .selectExpr("*", "xs[pos % size(xs)] AS x", "ys[int(pos div size(xs))] AS y")
        .selectExpr("rid_a", "rid_b", f"{abs_diff} AS gap")
        .groupBy("rid_a", "rid_b")
        .agg(
            *exprs(
                "count(gap) AS n_cells",
                "avg(gap) AS mean_abs_m",
                "max(gap) AS max_abs_m",
            )
        )
        .filter("n_cells > 0")
    )


def compute_ground_change(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute cut and fill cell counts and volumes for each lidar sheet, relative to the stored terrain."""
    sheets = SheetGrids(points)
    cell_size = double(sheets.cell)
    half_cell = double(sheets.cell / 2)
    centres = sheets.cells().selectExpr(
        "sheet_id",
        "z",
        f"x0 + {cell_size} * grid_col + {half_cell} AS x",
        f"y0 - {cell_size} * grid_row - {half_cell} AS y",
    )
    agg_exprs = exprs(
        "count(z) AS n_cells",
        "count(change) AS n_compared",
        f"count_if(change > {CHANGE_THRESHOLD_M}) AS n_raised",
        f"count_if(change < -{CHANGE_THRESHOLD_M}) AS n_lowered",
        f"{cell_size} * {cell_size} * sum(IF(change > {CHANGE_THRESHOLD_M}, change, 0D)) AS raised_m3",
        f"{cell_size} * {cell_size} * sum(IF(change < -{CHANGE_THRESHOLD_M}, -change, 0D)) AS lowered_m3",
    )
    changes = sample_first_tile(centres, tiles).selectExpr(
        "sheet_id", "z", "z - terrain_z AS change"
    )
    return changes.groupBy("sheet_id").agg(*agg_exprs)


def _build_overlap_bitmasks(tiles: DataFrame) -> DataFrame:
    """Return ``rid, hidden``: a bitmask (map of 64-bit words) of the cells whose centre an earlier tile covers."""
    boxes = FootprintIndex(tiles).hidden_boxes()
    return (
        boxes.join(tiles.drop("elevations"), "rid")
        .selectExpr("rid", "width", with_pushdown_barrier(_COLS_IN_BOX, _ROWS_IN_BOX))
        .selectExpr("*", "explode(box_rows) AS r")
        .selectExpr("*", "explode(box_cols) AS c")
        .selectExpr("rid", "r * width + c AS pos")
        .groupBy("rid", expr("pos div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, pos % 64)) AS bits"))
        .groupBy("rid")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS hidden"))
    )
