"""Trace contour lines of a tiled terrain, continuous across tile and sheet boundaries.

The terrain is sampled on a single grid of nodes and traced in square blocks. Most contours end or close within a block.
The fragments of the rest are linked by their shared cell edges and ordered by list ranking, so no single task has to
hold an entire contour, even one that spans the whole country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.raster import FOOTPRINT_EXPRS
from trackbed.functions.sql import double
from trackbed.kernels import contours as kernels
from trackbed.operators.chains import order_chains
from trackbed.operators.grid import CELL_COLUMNS, explode_box_cells
from trackbed.operators.gridding import CELL_M, FILL_BLOCK_CELLS
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.tiles import FootprintIndex
from trackbed.runtime import repartition_by_keys, stage

INTERVAL_M = 2

_CELLS_PER_TASK = 2_000_000
# Fragments are first linked within spatial partitions about 80 km wide.
_BLOCK_CELL_EDGES = 1 << 15


class Contours:
    """Contour lines at multiples of ``interval`` metres, traced on a grid of nodes ``spacing`` metres apart.

    A node takes its height from the earliest loaded tile that contains it, and is high if it is at or above the level.
    Only cells with all four corner heights are traced, and saddles are resolved by separating the high corners.
    A contour is identified by its level and the minimum cell edge it crosses, where an edge's key ``side_i, side_j``
    is the sum of its two nodes' indices.
    """

    def __init__(
        self, tiles: DataFrame, interval: int = INTERVAL_M, spacing: float = CELL_M
    ):
        footprints = FootprintIndex(tiles)
        block_size = FILL_BLOCK_CELLS.of(tiles)
        # Adjacent blocks share their boundary nodes, so a tile is also assigned to the block that ends at its edge.
        west, south = (f"{edge} - {double(spacing / 2)}" for edge in ("west", "south"))
        block_tiles = explode_box_cells(
            footprints.visible_tiles().selectExpr("*", *FOOTPRINT_EXPRS),
            block_size * spacing,
            west,
            south,
        )
        blocks = repartition_by_keys(
            block_tiles,
            CELL_COLUMNS,
            (footprints.seen.terrain_cells or 0) // _CELLS_PER_TASK,
        ).groupBy(*CELL_COLUMNS)
        fragments = stage(
            blocks.applyInArrow(
                kernels.make_block_tracer(block_size, spacing, interval),
                kernels.FRAGMENTS_SCHEMA,
            )
        )

        fragments = fragments.selectExpr(
            "*", "concat_ws(' ', level, start_i, start_j) AS node"
        )
        links = fragments.filter("NOT is_whole").selectExpr(
            "node",
            "concat_ws(' ', level, end_i, end_j) AS next",
            "n_segments AS weight",
            f"struct(level, start_i div {_BLOCK_CELL_EDGES} AS i, start_j div {_BLOCK_CELL_EDGES} AS j) AS place",
        )
        self._fragments = (
            fragments.filter("NOT is_whole")
            .join(order_chains(links).hint("merge"), "node")
            .unionByName(
                fragments.filter("is_whole").selectExpr(
                    "*", "node AS chain", "0L AS offset"
                )
            )
        )
        self._contours = GroupLookup.of(
            self._fragments,
            ["chain"],
            f"min(level) * {interval} AS level_m",
            "min(struct(side_i, side_j, offset + side_at AS at)) AS least",
            "sum(n_segments) AS total",
            "sum(length_m) AS total_m",
            "min_by(array(start_i, start_j), offset) = max_by(array(end_i, end_j), offset) AS closed",
            *(
                f"{agg}(array_{agg}({axis}s)) AS {agg}_{axis}"
                for agg in ("min", "max")
                for axis in "xy"
            ),
        )

    def summary(self) -> DataFrame:
        """Return one row per contour with its segment count, length, bounds and ``closed`` flag."""
        return self._contours.groups.selectExpr(
            "level_m",
            "least.side_i",
            "least.side_j",
            "total AS n_segments",
            "total_m AS length_m",
            "closed",
            *(f"{agg}_{axis}" for agg in ("min", "max") for axis in "xy"),
        )

    def vertices(self) -> DataFrame:
        """Return the vertices ``idx, x, y`` of every contour, oriented with the higher ground on the left.

        A closed contour starts at its minimum cell edge and repeats that vertex at the end.
        """
        return (
            self._contours.join(
                self._fragments.select("chain", "offset", "xs", "ys"), salt="offset"
            )
            .selectExpr("*", "posexplode(arrays_zip(xs, ys)) AS (at, point)")
            .filter("at > 0 OR offset = 0 AND NOT closed")
            .selectExpr(
                "*",
                "IF(closed, pmod(offset + at - least.at, total), offset + at) AS number",
            )
            .selectExpr(
                "level_m",
                "least.side_i",
                "least.side_j",
                "explode(IF(closed AND number = 0, array(0L, total), array(number))) AS idx",
                "point.xs AS x",
                "point.ys AS y",
            )
        )
