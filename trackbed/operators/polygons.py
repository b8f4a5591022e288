"""Intersection tests of points and lines against a polygon defined by rings, including holes and islands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackbed.functions.geometry import SEGMENT, side
from trackbed.functions.sql import exprs
from trackbed.operators.grid import CELL_COLUMNS, cell_index_expr, explode_segment_cells
from trackbed.operators.lines import explode_segments
from trackbed.runtime import broadcast_if_small, stage_with_metrics

_BAND_DEG = 2**-9
_CELL_DEG = 2**-6
_EDGE_COLUMNS = ("px", "py", "qx", "qy")


class PolygonIndex:
    """Spatial index of the edges of closed rings in degrees, staged by latitude band and by grid cell.

    A point is in the polygon if it lies on a ring or inside an odd number of rings (even-odd rule).
    """

    def __init__(self, rings: DataFrame):
        edges = explode_segments(rings)
        bands_expr = f"sequence({cell_index_expr('ay', _BAND_DEG)}, {cell_index_expr('by', _BAND_DEG)})"
        indexed_edges = edges.selectExpr(
            "*", f"explode({bands_expr}) AS band"
        ).unionByName(explode_segment_cells(edges, _CELL_DEG), allowMissingColumns=True)
        indexed_edges, metrics = stage_with_metrics(
            indexed_edges.drop("idx").withColumnsRenamed(
                dict(zip(SEGMENT, _EDGE_COLUMNS))
            )
        )
        self._by_band = broadcast_if_small(
            indexed_edges.filter("band IS NOT NULL"), metrics.count
        )
        self._by_cell = broadcast_if_small(
            indexed_edges.filter("band IS NULL"), metrics.count
        )

    def keys_within(self, geometries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct ``keys`` of rows whose ``geom`` (one or more points) intersects the polygon.

        A line that touches no ring is entirely inside or outside, so ray casting from its first point is enough.
        """
        start_points = geometries.filter("size(geom) > 0").selectExpr(
            *keys,
            "geom[0].x AS x",
            "geom[0].y AS y",
            f"{cell_index_expr('geom[0].y', _BAND_DEG)} AS band",
        )
        orientation_expr = side(*_EDGE_COLUMNS, "x", "y")
        ray_tests = start_points.join(self._by_band, "band").selectExpr(
            *keys,
            f"{orientation_expr} = 0 AND {_edge_bbox_overlap_sql('x', 'y', 'x', 'y')} AS touches",
            f"(py > y) <> (qy > y) AND {orientation_expr} = signum(qy - py) AS passes_east",
        )
        straddle_condition = (
            f"{side(*_EDGE_COLUMNS, 'ax', 'ay')} * {side(*_EDGE_COLUMNS, 'bx', 'by')} <= 0"
            f" AND {side(*SEGMENT, 'px', 'py')} * {side(*SEGMENT, 'qx', 'qy')} <= 0"
        )
        edge_intersections = (
            explode_segment_cells(explode_segments(geometries, *keys), _CELL_DEG)
            .join(self._by_cell, CELL_COLUMNS)
            .filter(f"{_edge_bbox_overlap_sql(*SEGMENT)} AND {straddle_condition}")
            .selectExpr(*keys, "true AS touches", "false AS passes_east")
        )
        return (
            ray_tests.unionByName(edge_intersections)
            .groupBy(*keys)
            .agg(*exprs("bool_or(touches) OR count_if(passes_east) % 2 = 1 AS inside"))
            .filter("inside")
            .drop("inside")
        )


def _edge_bbox_overlap_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    return " AND ".join(
        f"least({start}, {end}) <= greatest(p{axis}, q{axis}) AND greatest({start}, {end}) >= least(p{axis}, q{axis})"
        for axis, start, end in (("x", x1, x2), ("y", y1, y2))
    )
