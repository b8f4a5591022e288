"""A grid index of square cells ``cx, cy``, which turns a spatial join into an equi-join plus an exact predicate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.sql import double

CELL_COLUMNS = ["cx", "cy"]

# Bounds are padded by this fraction of a cell, so that floating-point error never drops a cell.
_MARGIN = 1e-6


def cell_index_expr(coordinate: str, cell_size: float) -> str:
    return f"floor(({coordinate}) / {double(cell_size)})"


def with_cell(
    points: DataFrame, cell_size: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the grid cell ``cx, cy`` that contains each point."""
    return points.selectExpr(
        "*",
        f"{cell_index_expr(x, cell_size)} AS cx",
        f"{cell_index_expr(y, cell_size)} AS cy",
    )


def explode_box_cells(
    boxes: DataFrame,
    cell_size: float,
    west: str = "west",
    south: str = "south",
    east: str = "east",
    north: str = "north",
) -> DataFrame:
    """Explode each bounding box into one row per cell that it intersects."""
    with_cx = boxes.selectExpr(
        "*", f"{_explode_cell_range_expr(west, east, cell_size)} AS cx"
    )
    return with_cx.selectExpr(
        "*", f"{_explode_cell_range_expr(south, north, cell_size)} AS cy"
    )


def explode_point_cells(
    points: DataFrame, cell_size: float, radius: str, x: str = "x", y: str = "y"
) -> DataFrame:
    """Explode each point into one row per cell that may contain a position within ``radius`` of it."""
    pad = f"({radius} + {double(cell_size * _MARGIN)})"
    return explode_box_cells(
        points,
        cell_size,
        f"{x} - {pad}",
        f"{y} - {pad}",
        f"{x} + {pad}",
        f"{y} + {pad}",
    )


def explode_segment_cells(
    segments: DataFrame, cell_size: float, radius: float = 0
) -> DataFrame:
    """Explode each segment into one row per cell that may contain a position within ``radius`` of it.

    The segment is traversed one grid column at a time, so the cell count of a long diagonal scales with
    its length rather than the area of its bounding box.
    """
    pad = double(radius + cell_size * _MARGIN)

    def interpolate_y(x: str, fraction_if_vertical: int) -> str:
        return f"ay + (by - ay) * least(greatest(coalesce(try_divide({x} - ax, bx - ax), {fraction_if_vertical}), 0), 1)"

    entry_y = interpolate_y(f"cx * {double(cell_size)} - {pad}", 0)
    exit_y = interpolate_y(f"(cx + 1) * {double(cell_size)} + {pad}", 1)
    return explode_box_cells(
        segments,
        cell_size,
        f"least(ax, bx) - {pad}",
        f"least({entry_y}, {exit_y}) - {pad}",
        f"greatest(ax, bx) + {pad}",
        f"greatest({entry_y}, {exit_y}) + {pad}",
    )


def _explode_cell_range_expr(low: str, high: str, cell_size: float) -> str:
    return f"explode(sequence({cell_index_expr(low, cell_size)}, {cell_index_expr(high, cell_size)}))"
