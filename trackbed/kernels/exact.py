"""Exact-arithmetic planar geometry for the few cases where double precision is insufficient."""

from __future__ import annotations

from fractions import Fraction
from math import ulp


def turns(ends: list[float]) -> list[float]:
    """Return twice the signed areas of abc, abd, cda and cdb, rounded once, given the x, y endpoints of ab and cd."""
    a, b, c, d = ((Fraction(x), Fraction(y)) for x, y in zip(ends[::2], ends[1::2]))
    determinants = (
        (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        for p, q, r in ((a, b, c), (a, b, d), (c, d, a), (c, d, b))
    )
    return [float(det) or ((det > 0) - (det < 0)) * ulp(0) for det in determinants]


def to_integer_coordinates(
    xs: list[float], ys: list[float]
) -> tuple[list[int], list[int]]:
    """Translate and scale points to small integer coordinates, preserving their relative geometry exactly."""
    ratios = [value.as_integer_ratio() for value in (*xs, *ys)]
    scale = max(denominator for _, denominator in ratios)
    scaled = [numerator * (scale // denominator) for numerator, denominator in ratios]
    return tuple(
        [value - axis[0] for value in axis]
        for axis in (scaled[: len(xs)], scaled[len(xs) :])
    )
