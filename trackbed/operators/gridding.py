"""Rasterize LiDAR points into elevation grids and tiles.

Each sheet has its own grid, but no step processes a whole sheet at once. Points are aggregated
to cells before the shuffle, and nodata cells are filled in fixed-size blocks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbed.functions.sql import double, exprs
from trackbed.kernels.filling import make_block_filler
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.sequences import assign_ids
from trackbed.runtime import Limit, repartition_by_keys

CELL_M = 5.0
TILE_CELLS = 32
FILL_REACH_CELLS = 100

# Side length, in cells, of the block that one task fills. The task also reads a halo as wide as the fill radius.
FILL_BLOCK_CELLS = Limit("spark.trackbed.fillBlockCells", 512)

_CELLS_PER_TASK = 8_000_000
_BLOCK_KEYS = ("sheet_id", "first_row", "first_col")
_FILLED_TILE_SCHEMA = (
    "sheet_id string, tile_row int, tile_col int, width int, height int,"
    " elevations array<double>, filled array<boolean>"
)


class SheetGrids:
    """One grid per sheet in ``points``, covering the extent of its points plus half a cell of padding."""

    def __init__(self, points: DataFrame, cell: float = CELL_M):
        self.points, self.cell = points, cell
        half_cell = double(cell / 2)
        self._row, self._col = (
            f"int(floor(({offset}) / {double(cell)}))"
            for offset in ("y0 - y", "x - x0")
        )
        extent_exprs = exprs(
            "count(1) AS size",
            f"min(x) - {half_cell} AS x0",
            f"max(y) + {half_cell} AS y0",
            "max(x) AS x",
            "min(y) AS y",
        )
        shape_exprs = (
            f"{double(cell)} AS cell",
            f"{self._col} + 1 AS width",
            f"{self._row} + 1 AS height",
        )
        grids = (
            points.groupBy("sheet_id")
            .agg(*extent_exprs)
            .selectExpr("* EXCEPT (x, y)", *shape_exprs)
        )
        self.grids = GroupLookup(
            grids, ["sheet_id"], cells="coalesce(sum(bigint(width) * height), 0)"
        )

    def cells(self) -> DataFrame:
        """Return ``grid_row, grid_col, z`` and the sheet's grid metadata for each cell that contains points.

        Each cell takes the elevation of its last point. An elevation of 0 is treated as nodata.
        """
        elevations = (
            self.grids.join(self.points, salt="seq div 4096")
            .groupBy(
                "sheet_id",
                *exprs(f"{self._row} AS grid_row", f"{self._col} AS grid_col"),
            )
            .agg(F.expr("nullif(max_by(z, seq), 0D) AS z"))
        )
        return self.grids.join(elevations, salt="grid_row, grid_col")

    def filled_tiles(
        self, tile_size: int = TILE_CELLS, fill_radius: int = FILL_REACH_CELLS
    ) -> DataFrame:
        """Tile the full grids, filling nodata cells from measured cells up to ``fill_radius`` cells away.

        The ``filled`` mask marks which of a tile's ``elevations`` were interpolated.
        """
        block_size = tile_size * ceil(FILL_BLOCK_CELLS.of(self.points) / tile_size)

        def block_starts_expr(index: str, extent: str) -> str:
            first_start = f"int(greatest({index} - {fill_radius}, 0) div {block_size} * {block_size})"
            return f"explode(sequence({first_start}, least({index} + {fill_radius}, {extent} - 1), {block_size}))"

        measured = (
            self.cells()
            .filter("z IS NOT NULL")
            .selectExpr("*", f"{block_starts_expr('grid_row', 'height')} AS first_row")
            .selectExpr("*", f"{block_starts_expr('grid_col', 'width')} AS first_col")
            .selectExpr(*_BLOCK_KEYS, "grid_row", "grid_col", "z")
        )
        blocks = (
            self.grids.groups.selectExpr(
                "*", f"explode(sequence(0, height - 1, {block_size})) AS first_row"
            )
            .selectExpr(
                "*", f"explode(sequence(0, width - 1, {block_size})) AS first_col"
            )
            .selectExpr(
                *_BLOCK_KEYS,
                f"least(height - first_row, {block_size})",
                f"least(width - first_col, {block_size})",
            )
            .toDF(*_BLOCK_KEYS, "n_rows", "n_cols")
        )
        num_tasks = self.grids.seen.cells // _CELLS_PER_TASK
        blocks, measured = (
            repartition_by_keys(df, _BLOCK_KEYS, num_tasks).groupBy(*_BLOCK_KEYS)
            for df in (blocks, measured)
        )
        return blocks.cogroup(measured).applyInArrow(
            make_block_filler(fill_radius, tile_size), _FILLED_TILE_SCHEMA
        )

    def tiles(
        self, tile_size: int = TILE_CELLS, after_rid: int | None = 0
    ) -> DataFrame:
        """Return filled, georeferenced tiles with IDs starting after ``after_rid``, or without IDs if it is None."""
        return georeference_tiles(
            self.filled_tiles(tile_size).drop("filled"),
            self.grids.groups,
            tile_size,
            after_rid,
        )


def georeference_tiles(
    tiles: DataFrame, rasters: DataFrame, tile_size: int, after_rid: int | None
) -> DataFrame:
    """Add ``x0, y0, cell`` from each tile's raster, and optionally a ``rid`` ordered by sheet, row and column.

    A raster's dimensions determine its tile count, so assigning IDs only requires sorting the rasters.
    """
    tiles_across, tiles_down = (
        f"(({extent} + {tile_size - 1}) div {tile_size})"
        for extent in ("width", "height")
    )
    rasters = rasters.selectExpr(
        "sheet_id",
        "x0",
        "y0",
        "cell",
        f"{tiles_across} AS across",
        f"across * {tiles_down} AS size",
    )
    column_exprs = {
        "x0": f"x0 + tile_col * {tile_size} * cell",
        "y0": f"y0 - tile_row * {tile_size} * cell",
    }
    if after_rid is not None:
        rasters = assign_ids(rasters, ["sheet_id"], "rid", after_rid, span="size")
        column_exprs["rid"] = "rid + tile_row * across + tile_col"
    return (
        GroupLookup(rasters, ["sheet_id"])
        .join(tiles, salt="tile_row, tile_col")
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("across", "size")
    )
