"""Reference map projections and planar geometry. Uses iterative solutions where the library uses series expansions."""

from itertools import pairwise
from math import (
    asin,
    atan,
    atan2,
    cos,
    degrees,
    dist,
    hypot,
    log,
    pi,
    radians,
    sin,
    sqrt,
    tan,
)

import numpy as np


def _ellipsoid(a, inverse_flattening):
    return a, 1 - (1 - 1 / inverse_flattening) ** 2


BESSEL = _ellipsoid(6377397.155, 299.1528128)
WGS84 = _ellipsoid(6378137, 298.257223563)
GRS80 = _ellipsoid(6378137, 298.257222101)

E = sqrt(BESSEL[1])
CENTRE = radians(49.5)
ORIGIN = radians(24 + 50 / 60)
PARALLEL = radians(78.5)
AXIS = radians(30 + 17 / 60 + 17.30311 / 3600)
B = sqrt(1 + E**2 * cos(CENTRE) ** 4 / (1 - E**2))
N = sin(PARALLEL)
R0 = 0.9999 * BESSEL[0] * sqrt(1 - E**2) / (1 - E**2 * sin(CENTRE) ** 2) / tan(PARALLEL)


def _tan_half_angle(angle):
    return tan(pi / 4 + angle / 2)


def _eccentricity_factor(lat):
    return ((1 + E * sin(lat)) / (1 - E * sin(lat))) ** (E / 2)


T0 = (
    _tan_half_angle(asin(sin(CENTRE) / B))
    * (_eccentricity_factor(CENTRE) / _tan_half_angle(CENTRE)) ** B
)


def _shift_datum(lon, lat, source, target, sign):
    a, e2 = source
    normal_radius = a / sqrt(1 - e2 * sin(lat) ** 2)
    x = normal_radius * cos(lat) * cos(lon)
    y = normal_radius * cos(lat) * sin(lon)
    z = normal_radius * (1 - e2) * sin(lat)
    rx, ry, rz = (
        sign * radians(arcseconds / 3600) for arcseconds in (4.998, 1.587, 5.261)
    )
    scale = 1 + sign * 3.56e-6
    x, y, z = (
        sign * 570.8 + scale * (x - rz * y + ry * z),
        sign * 85.7 + scale * (rz * x + y - rx * z),
        sign * 462.8 + scale * (-ry * x + rx * y + z),
    )
    a, e2 = target
    for _ in range(8):
        lat = atan2(z + e2 * a / sqrt(1 - e2 * sin(lat) ** 2) * sin(lat), hypot(x, y))
    return atan2(y, x), lat


def to_wgs84(x, y):
    d = atan2(-x, -y) / N
    t = 2 * atan((R0 / hypot(x, y)) ** (1 / N) * _tan_half_angle(PARALLEL)) - pi / 2
    lat = u = asin(cos(AXIS) * sin(t) - sin(AXIS) * cos(t) * cos(d))
    for _ in range(8):
        lat = (
            2 * atan((_tan_half_angle(u) / T0) ** (1 / B) * _eccentricity_factor(lat))
            - pi / 2
        )
    return tuple(
        map(
            degrees,
            _shift_datum(
                ORIGIN - asin(cos(t) * sin(d) / cos(u)) / B, lat, BESSEL, WGS84, 1
            ),
        )
    )


def to_krovak(lon, lat):
    lon, lat = _shift_datum(radians(lon), radians(lat), WGS84, BESSEL, -1)
    u = 2 * atan(T0 * (_tan_half_angle(lat) / _eccentricity_factor(lat)) ** B) - pi / 2
    v = B * (ORIGIN - lon)
    t = asin(cos(AXIS) * sin(u) + sin(AXIS) * cos(u) * cos(v))
    bearing = N * asin(cos(u) * sin(v) / cos(t))
    radius = R0 * (_tan_half_angle(PARALLEL) / _tan_half_angle(t)) ** N
    return -radius * sin(bearing), -radius * cos(bearing)


def to_laea(lon, lat):
    (a, e2), lat0, delta_lon = GRS80, radians(52), radians(lon - 10)
    e = sqrt(e2)

    def q(angle):
        s = sin(angle)
        return (1 - e2) * (
            s / (1 - e2 * s * s) - log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    beta = asin(q(radians(lat)) / q(pi / 2))
    beta0 = asin(q(lat0) / q(pi / 2))
    radius = a * sqrt(q(pi / 2) / 2)
    d = a * cos(lat0) / sqrt(1 - e2 * sin(lat0) ** 2) / (radius * cos(beta0))
    b = radius * sqrt(
        2 / (1 + sin(beta0) * sin(beta) + cos(beta0) * cos(beta) * cos(delta_lon))
    )
    return (
        4321000 + b * d * cos(beta) * sin(delta_lon),
        3210000
        + b / d * (cos(beta0) * sin(beta) - sin(beta0) * cos(beta) * cos(delta_lon)),
    )


def ellipsoid_length(line):
    (a, e2), total = WGS84, 0.0
    for p, q in pairwise(line):
        lat = radians((p[1] + q[1]) / 2)
        w = sqrt(1 - e2 * sin(lat) ** 2)
        total += hypot(
            a * (1 - e2) / w**3 * radians(q[1] - p[1]),
            a / w * cos(lat) * radians(q[0] - p[0]),
        )
    return total


def steps(line):
    return [dist(p[:2], q[:2]) for p, q in pairwise(line)]


class Segments:
    """All segments of the given polylines, ordered by line key and segment index."""

    def __init__(self, lines):
        segments = [
            (key, p[:2], q[:2])
            for key in sorted(lines)
            for p, q in pairwise(lines[key])
        ]
        self.keys = np.array([row[0] for row in segments], dtype=np.int64)
        self.a, self.b = (
            np.array([complex(*row[end]) for row in segments]) for end in (1, 2)
        )

    def snap(self, x, y):
        """Return the closest point to ``(x, y)`` on each segment, and the distance to each of those points."""
        direction = self.b - self.a
        offset = complex(x, y) - self.a
        fraction = np.divide(
            offset, direction, out=np.zeros_like(offset), where=direction != 0
        ).real.clip(0, 1)
        return self.a + fraction * direction, np.abs(offset - fraction * direction)

    def nearest(self, x, y):
        snapped, distances = self.snap(x, y)
        nearest_idx = np.argmax(distances <= distances.min() + 1e-12)
        return (
            int(self.keys[nearest_idx]),
            snapped[nearest_idx].real,
            snapped[nearest_idx].imag,
            distances[nearest_idx],
        )
