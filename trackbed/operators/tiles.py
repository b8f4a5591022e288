"""Spatial joins with terrain tiles.

Tiles are matched by their footprints first, and their heights fetched by ``rid`` afterwards. A
tile's array is therefore transferred once per task that needs it, not once per point.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.raster import BBOX_COLUMNS, FOOTPRINT_EXPRS, height_at
from trackbed.functions.sql import with_pushdown_barrier, double, listed
from trackbed.operators.grid import (
    CELL_COLUMNS,
    cell_index_expr,
    explode_box_cells,
    with_cell,
)
from trackbed.operators.keys import max_or_zero
from trackbed.operators.lookups import skew_join
from trackbed.runtime import CELL_ROWS, Limit, can_broadcast, stage, stage_with_metrics

# Grid cell sizes of the footprint index, in metres: slightly smaller than a tile.
FINE_CELL_M = 128
COARSE_CELL_M = 2048

# Maximum number of terrain cells (8 bytes each) to broadcast.
BROADCAST_CELLS = Limit("spark.trackbed.broadcastTerrainCells", 4_000_000)

CoordinateColumns = tuple[str, str]

_BBOX_INTERSECTION_FUNCS = ("greatest", "greatest", "least", "least")


class FootprintIndex:
    """Spatial index of tile footprints (boundaries included), staged by grid cell.

    With ``visible_only``, footprints are pruned from dense cells in which an earlier tile covers them.
    """

    def __init__(
        self, tiles: DataFrame, cell: float = FINE_CELL_M, visible_only: bool = True
    ):
        self.tiles, self.cell = tiles, cell
        footprints = tiles.selectExpr(
            "rid", *FOOTPRINT_EXPRS, "width * height AS n_cells"
        )
        terrain_cells_expr = f"sum(IF({self.is_first_cell()}, n_cells, 0))"
        self._unthinned, self.seen = stage_with_metrics(
            explode_box_cells(footprints, cell), terrain_cells=terrain_cells_expr
        )
        self.filed, self.fullest = (
            _prune_covered_tiles(self._unthinned, cell)
            if visible_only
            else (self._unthinned, inf)
        )
        self._is_small = can_broadcast(tiles, self.seen.count)

    def join(
        self, points: DataFrame, coord_cols: CoordinateColumns, how: str
    ) -> DataFrame:
        """Join points to the ``rid`` of the footprints that contain them."""
        indexed_points = with_cell(points, self.cell, *coord_cols)
        indexed_footprints = self.filed.drop("n_cells")
        return skew_join(
            indexed_points,
            indexed_footprints,
            CELL_COLUMNS,
            self._is_small,
            how,
            _bbox_contains_sql(coord_cols),
        ).drop(*CELL_COLUMNS, *BBOX_COLUMNS)

    def first(self, points: DataFrame, coord_cols: CoordinateColumns) -> DataFrame:
        """Add the lowest ``rid`` of the tiles containing each point, or null. The points must be distinct.

        Uses an array of footprints per cell, or a join and aggregation if overlapping tiles make the arrays too large.
        """
        if self.fullest > CELL_ROWS.of(points):
            return (
                self.join(points, coord_cols, "left")
                .groupBy(*points.columns)
                .agg(expr("min(rid) AS rid"))
            )
        footprints_by_cell = self.filed.groupBy(*CELL_COLUMNS).agg(
            expr(f"collect_list(struct(rid, {listed(BBOX_COLUMNS)})) AS boxes")
        )
        joined = skew_join(
            with_cell(points, self.cell, *coord_cols),
            footprints_by_cell,
            CELL_COLUMNS,
            self._is_small,
            "left",
        )
        min_rid_expr = f"array_min(filter(boxes, box -> {_bbox_contains_sql(coord_cols, 'box.')}).rid) AS rid"
        return joined.selectExpr(*points.columns, with_pushdown_barrier(min_rid_expr))

    def overlaps(self) -> DataFrame:
        """Return the pairs ``rid_a < rid_b`` in each cell whose footprints share an area, with their intersection."""
        footprints = self.filed.selectExpr(
            *CELL_COLUMNS, f"struct(rid, {listed(BBOX_COLUMNS)})"
        )
        intersection_exprs = (
            f"{func}(a.{edge}, b.{edge}) AS {edge}"
            for func, edge in zip(_BBOX_INTERSECTION_FUNCS, BBOX_COLUMNS)
        )
        return (
            skew_join(
                footprints.toDF(*CELL_COLUMNS, "a"),
                footprints.toDF(*CELL_COLUMNS, "b"),
                CELL_COLUMNS,
                self._is_small,
            )
            .selectExpr(
                *CELL_COLUMNS, "a.rid AS rid_a", "b.rid AS rid_b", *intersection_exprs
            )
            .filter("rid_a < rid_b AND west < east AND south < north")
        )

    def hidden_boxes(self) -> DataFrame:
        """Return boxes that together make up the part of each tile ``rid`` covered by earlier tiles."""
        covered_boxes = (
            self.overlaps().selectExpr("rid_b AS rid", *BBOX_COLUMNS).distinct()
        )
        if self.filed is self._unthinned:
            return covered_boxes
        cell_bbox_exprs = (
            f"({index}) * {double(self.cell)}"
            for index in ("cx", "cy", "cx + 1", "cy + 1")
        )
        return covered_boxes.union(
            self._unthinned.join(self.filed, ["rid", *CELL_COLUMNS], "anti").selectExpr(
                "rid", *cell_bbox_exprs
            )
        )

    def visible_tiles(self) -> DataFrame:
        """Return the tiles, excluding those that pruning found to be fully covered by earlier tiles."""
        return (
            self.tiles
            if self.filed is self._unthinned
            else self.tiles.join(self.filed, "rid", "semi")
        )

    def is_first_cell(self) -> str:
        """Return a SQL predicate that is true for exactly one grid cell of each bounding box."""
        return f"cx = {cell_index_expr('west', self.cell)} AND cy = {cell_index_expr('south', self.cell)}"

    def fetch_heights(
        self, points: DataFrame, coord_cols: CoordinateColumns
    ) -> DataFrame:
        """Add ``terrain_z`` from the tile referenced by each point's ``rid``."""
        is_broadcast = (self.seen.terrain_cells or 0) <= BROADCAST_CELLS.of(points)
        if not is_broadcast:
            points = stage(points)
        points_to_join = points if is_broadcast else points.filter("rid IS NOT NULL")
        joined = skew_join(
            points_to_join,
            self.tiles.drop("sheet_id"),
            ["rid"],
            is_broadcast,
            "left",
            is_stored=True,
        )
        sampled = joined.selectExpr(
            *points.columns,
            f"IF(rid IS NULL, NULL, {height_at(*coord_cols)}) AS terrain_z",
        )
        # Unmatched points bypass the shuffle, where their null join key would send them all to one partition.
        return (
            sampled
            if is_broadcast
            else sampled.unionByName(
                points.filter("rid IS NULL"), allowMissingColumns=True
            )
        )


def _bbox_contains_sql(coord_cols: CoordinateColumns, bbox_prefix: str = "") -> str:
    x, y = coord_cols
    return f"{bbox_prefix}west <= {x} AND {x} <= {bbox_prefix}east AND {bbox_prefix}south <= {y} AND {y} <= {bbox_prefix}north"


def _prune_covered_tiles(
    indexed_footprints: DataFrame, cell: float
) -> tuple[DataFrame, int]:
    """Where many tiles overlap, drop those whose part of the cell is covered by an earlier tile.

    Tiles are compared within small hash buckets, repeating while the maximum tile count per cell
    shrinks by more than 10%. Returns the remaining footprints and that maximum.
    """
    cell_row_limit = CELL_ROWS.of(indexed_footprints)
    cell_size_expr = double(cell)
    covers_condition = expr(
        f"""a.cx = b.cx AND a.cy = b.cy AND a.lot = b.lot AND a.rid < b.rid
        AND a.west <= greatest(b.west, b.cx * {cell_size_expr}) AND a.east >= least(b.east, (b.cx + 1) * {cell_size_expr})
        AND a.south <= greatest(b.south, b.cy * {cell_size_expr}) AND a.north >= least(b.north, (b.cy + 1) * {cell_size_expr})"""
    )
    previous_max_count = inf
    while (
        cell_row_limit
        < (
            max_count := max_or_zero(
                indexed_footprints.groupBy(*CELL_COLUMNS).count(), "count"
            )
        )
        < 0.9 * previous_max_count
    ):
        bucketed = indexed_footprints.selectExpr(
            "*", f"pmod(hash(rid, {max_count}), {max_count // cell_row_limit}) AS lot"
        )
        indexed_footprints = stage(
            bucketed.alias("b")
            .join(bucketed.hint("merge").alias("a"), covers_condition, "anti")
            .drop("lot")
        )
        previous_max_count = max_count
    return indexed_footprints, max_count


def sample_first_tile(
    points: DataFrame,
    tiles: DataFrame,
    coord_cols: CoordinateColumns = ("x", "y"),
    cell: float = FINE_CELL_M,
    how: str = "left",
) -> DataFrame:
    """Add ``rid`` and ``terrain_z`` from the earliest loaded tile containing each point. The points must be distinct.

    That tile is used even where it has no value. An inner join drops the points that match no tile.
    """
    footprint_index = FootprintIndex(tiles, cell)
    with_rid = footprint_index.first(points, coord_cols)
    return footprint_index.fetch_heights(
        with_rid if how == "left" else with_rid.filter("rid IS NOT NULL"), coord_cols
    )


def sample_all_tiles(
    points: DataFrame,
    tiles: DataFrame,
    coord_cols: CoordinateColumns = ("x", "y"),
    cell: float = COARSE_CELL_M,
) -> DataFrame:
    """Add ``rid`` and ``terrain_z`` from every tile containing each point; an unmatched point keeps one row."""
    footprint_index = FootprintIndex(tiles, cell, visible_only=False)
    return footprint_index.fetch_heights(
        footprint_index.join(points, coord_cols, "left"), coord_cols
    )
