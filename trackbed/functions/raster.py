"""Expressions over a raster tile: north-west corner ``x0, y0``, ``cell``, ``width``, ``height``, ``elevations``."""

from __future__ import annotations

BBOX_COLUMNS = ("west", "south", "east", "north")

FOOTPRINT_EXPRS = (
    "x0 AS west",
    "y0 - height * cell AS south",
    "x0 + width * cell AS east",
    "y0 AS north",
)

VALID_CELL_COUNT = "size(array_compact(elevations))"

HEIGHT_SUMMARY_EXPRS = (
    f"{VALID_CELL_COUNT} AS n_valid",
    "array_min(elevations) AS min_z",
    "array_max(elevations) AS max_z",
    "try_divide(aggregate(elevations, 0D, (total, z) -> total + coalesce(z, 0D)), n_valid) AS mean_z",
    "elevations[0] AS corner_z",
)


def height_at(x: str, y: str) -> str:
    """Return the elevation of the cell containing x, y. The tile's east and south edges are exclusive."""
    column = f"floor(({x} - x0) / cell)"
    row = f"floor((y0 - {y}) / cell)"
    in_bounds = f"{column} >= 0 AND {column} < width AND {row} >= 0 AND {row} < height"
    return f"IF({in_bounds}, get(elevations, int({row} * width + {column})), NULL)"


def centre_x(column: str) -> str:
    return f"(x0 + ({column} + 0.5D) * cell)"


def centre_y(row: str) -> str:
    return f"(y0 - ({row} + 0.5D) * cell)"
