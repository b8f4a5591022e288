"""Planar geometry expressions. A segment is always represented by the columns ``ax, ay, bx, by``."""

from __future__ import annotations

from trackbed.functions.sql import double

SEGMENT = ("ax", "ay", "bx", "by")


def norm(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return norm(f"{x2} - {x1}", f"{y2} - {y1}")


def box_distance(x: str, y: str) -> str:
    """Return the distance to the bounding box ``west, south, east, north``, or 0 for a point inside it."""
    return norm(
        f"greatest(west - {x}, {x} - east, 0D)",
        f"greatest(south - {y}, {y} - north, 0D)",
    )


def is_near_segment(x: str, y: str, max_distance: float) -> str:
    """Build a cheap prefilter matching all points within ``max_distance`` of the segment, with few false positives."""
    in_bbox = " AND ".join(
        f"{value} >= least(a{axis}, b{axis}) - {double(max_distance)}"
        f" AND {value} <= greatest(a{axis}, b{axis}) + {double(max_distance)}"
        for axis, value in (("x", x), ("y", y))
    )
    abs_cross_product = f"abs(({x} - ax) * (by - ay) - ({y} - ay) * (bx - ax))"
    return f"{in_bbox} AND {abs_cross_product} <= {double(1.001 * max_distance)} * {distance(*SEGMENT)}"


def segment_dot_product(x: str, y: str) -> str:
    """Return the dot product of the segment vector and the vector from its start to x, y.

    It is positive if the point projects past the start, and equals the squared segment length at the end.
    """
    return f"({x} - ax) * (bx - ax) + ({y} - ay) * (by - ay)"


def snap_to_segment(x: str, y: str) -> list[str]:
    """Return ``along``, ``snap_x``, ``snap_y`` and ``dist`` for the point on the segment nearest to x, y.

    Endpoints are returned unchanged, so segments that share one give exactly the same distance.
    """
    dot_product = segment_dot_product(x, y)
    lerp_template = "CASE WHEN along <= 0 THEN a{0} WHEN along >= 1 THEN b{0} ELSE a{0} + along * (b{0} - a{0}) END"
    return [
        f"coalesce(try_divide({dot_product}, (bx - ax) * (bx - ax) + (by - ay) * (by - ay)), 0D) AS along",
        f"{lerp_template.format('x')} AS snap_x",
        f"{lerp_template.format('y')} AS snap_y",
        f"{distance(x, y, 'snap_x', 'snap_y')} AS dist",
    ]


def side(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return 1 if x, y lies left of the line from point 1 to point 2, -1 if right of it, or 0 if collinear."""
    return f"signum(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def collection_size(collection: str) -> str:
    """Return the size of an array or map, or 0 if it is null."""
    return f"IF({collection} IS NULL, 0, size({collection}))"


def planar_length(line: str) -> str:
    """Return the 2D length of a line column, or 0 if it is null or empty."""
    length_expr = distance(f"{line}[i - 1].x", f"{line}[i - 1].y", "p.x", "p.y")
    segment_lengths = f"transform({line}, (p, i) -> IF(i = 0, 0D, {length_expr}))"
    return (
        f"coalesce(aggregate({segment_lengths}, 0D, (total, step) -> total + step), 0D)"
    )


def z_order(lon: str, lat: str) -> str:
    """Return the Z-order (Morton) index, a sort key that preserves spatial locality."""
    # Parsing binary digits as base 4 spreads them to every other bit, ready for interleaving.
    column, row = (
        f"bigint(conv(bin(pmod(floor({degrees} * 8192), 1 << 22)), 4, 10))"
        for degrees in (lon, lat)
    )
    return f"2 * {row} + {column}"
