"""Map projections and datum shifts, following IOGP Guidance Note 7-2.

Each conversion is a ``Formula``: named SQL expressions, each of which may reference earlier ones.
The inputs are ``_x`` and ``_y`` and the outputs are ``_to_x`` and ``_to_y``. Intermediate angles are in radians.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import atanh, cos, pi, radians, sin, sqrt, tan

from trackbed.functions.sql import double as d

Formula = dict[str, str]


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid with semi-axes ``a`` and ``b`` in metres, and eccentricity ``e``."""

    a: float
    inverse_flattening: float

    @property
    def b(self) -> float:
        return self.a * (1 - 1 / self.inverse_flattening)

    @property
    def e2(self) -> float:
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening

    @property
    def e(self) -> float:
        return sqrt(self.e2)


@dataclass(frozen=True)
class Helmert:
    """A seven-parameter, position-vector datum shift."""

    metres: tuple[float, ...]
    arc_seconds: tuple[float, ...]
    ppm: float

    def __neg__(self) -> Helmert:
        return Helmert(
            tuple(-t for t in self.metres),
            tuple(-r for r in self.arc_seconds),
            -self.ppm,
        )


BESSEL = Ellipsoid(6377397.155, 299.1528128)
WGS84 = Ellipsoid(6378137.0, 298.257223563)
GRS80 = Ellipsoid(6378137.0, 298.257222101)

# Datum shift from the national grid to WGS 84.
NATIONAL_TO_WGS84 = Helmert((570.8, 85.7, 462.8), (4.998, 1.587, 5.261), 3.56)

# EPSG:5514, the Krovak oblique conic projection on Bessel 1841.
KROVAK_CENTRE_LAT = radians(49.5)
KROVAK_ORIGIN_LON = radians(24 + 50 / 60)
KROVAK_AXIS_COLATITUDE = radians(30 + 17 / 60 + 17.30311 / 3600)
KROVAK_PARALLEL = radians(78.5)
KROVAK_SCALE = 0.9999

# EPSG:3035, the Lambert azimuthal equal-area projection on GRS 80.
LAEA_ORIGIN_LAT = radians(52)
LAEA_ORIGIN_LON = radians(10)
LAEA_FALSE_EASTING = 4321000
LAEA_FALSE_NORTHING = 3210000


def krovak_to_wgs84(shift: Helmert = NATIONAL_TO_WGS84) -> Formula:
    """Convert EPSG:5514 metres to WGS 84 degrees: apply the inverse projection, then the datum shift."""
    return {
        **_KROVAK.inverse(),
        **_shift_datum(BESSEL, shift, WGS84),
        "_to_x": "degrees(_shifted_lon)",
        "_to_y": "degrees(_shifted_lat)",
    }


def wgs84_to_krovak(shift: Helmert = NATIONAL_TO_WGS84) -> Formula:
    """Convert WGS 84 degrees to EPSG:5514 metres: apply the negated datum shift, then the projection."""
    return {
        "_lon": "radians(_x)",
        "_lat": "radians(_y)",
        **_shift_datum(WGS84, -shift, BESSEL),
        **_KROVAK.forward("_shifted_lon", "_shifted_lat"),
    }


def wgs84_to_laea() -> Formula:
    """Convert WGS 84 degrees to EPSG:3035 easting and northing, treating the two datums as identical."""
    e, e2 = GRS80.e, GRS80.e2

    def authalic_term(sin_lat: float) -> float:
        return sin_lat / (1 - e2 * sin_lat**2) + atanh(e * sin_lat) / e

    radius = GRS80.a * sqrt((1 - e2) * authalic_term(1) / 2)
    sin0 = authalic_term(sin(LAEA_ORIGIN_LAT)) / authalic_term(1)
    cos0 = sqrt(1 - sin0**2)
    axis_scale = (
        GRS80.a
        * cos(LAEA_ORIGIN_LAT)
        / sqrt(1 - e2 * sin(LAEA_ORIGIN_LAT) ** 2)
        / (radius * cos0)
    )
    return {
        "_s": "sin(radians(_y))",
        "_turn": f"radians(_x) - {d(LAEA_ORIGIN_LON)}",
        "_sin": f"(_s / (1 - {d(e2)} * _s * _s) + atanh({d(e)} * _s) / {d(e)}) / {d(authalic_term(1))}",
        "_cos": "sqrt(1 - _sin * _sin)",
        "_scale": f"{d(radius)} * sqrt(2 / (1 + {d(sin0)} * _sin + {d(cos0)} * _cos * cos(_turn)))",
        "_to_x": f"{LAEA_FALSE_EASTING} + _scale * {d(axis_scale)} * _cos * sin(_turn)",
        "_to_y": f"{LAEA_FALSE_NORTHING}"
        f" + _scale / {d(axis_scale)} * ({d(cos0)} * _sin - {d(sin0)} * _cos * cos(_turn))",
    }


def ellipsoid_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Approximate the length of a short WGS 84 segment using the radii of curvature at its mean latitude."""
    lat = f"radians(({lat1} + {lat2}) / 2)"
    w2 = f"(1 - {d(WGS84.e2)} * sin({lat}) * sin({lat}))"
    north = f"({d(1 - WGS84.e2)} / {w2} * radians({lat2} - {lat1}))"
    east = f"(cos({lat}) * radians({lon2} - {lon1}))"
    return f"{d(WGS84.a)} * sqrt(({north} * {north} + {east} * {east}) / {w2})"


class _Krovak:
    """Krovak projection: maps the ellipsoid to a conformal sphere, then to an oblique cone.

    Latitudes are expressed as isometric latitudes, ``atanh(sin(lat))``, which makes both steps linear.
    """

    def __init__(self) -> None:
        e = BESSEL.e
        e2 = BESSEL.e2
        sin_centre = sin(KROVAK_CENTRE_LAT)
        self.ratio = sqrt(1 + e2 * cos(KROVAK_CENTRE_LAT) ** 4 / (1 - e2))
        centre_isometric_lat = atanh(sin_centre) - e * atanh(e * sin_centre)
        self.offset = atanh(sin_centre / self.ratio) - self.ratio * centre_isometric_lat
        self.cone = sin(KROVAK_PARALLEL)
        sphere_radius = BESSEL.b / (1 - e2 * sin_centre**2)
        parallel_radius = KROVAK_SCALE * sphere_radius / tan(KROVAK_PARALLEL)
        self.equator_radius = (
            parallel_radius * tan(pi / 4 + KROVAK_PARALLEL / 2) ** self.cone
        )
        self.sin_axis = d(sin(KROVAK_AXIS_COLATITUDE))
        self.cos_axis = d(cos(KROVAK_AXIS_COLATITUDE))

    def forward(self, lon: str, lat: str) -> Formula:
        isometric_lat = (
            f"atanh(sin({lat})) - {d(BESSEL.e)} * atanh({d(BESSEL.e)} * sin({lat}))"
        )
        return {
            "_sin_u": f"tanh({d(self.offset)} + {d(self.ratio)} * ({isometric_lat}))",
            "_v": f"{d(self.ratio)} * ({d(KROVAK_ORIGIN_LON)} - {lon})",
            "_sin_t": f"{self.cos_axis} * _sin_u + {self.sin_axis} * sqrt(1 - _sin_u * _sin_u) * cos(_v)",
            "_bearing": f"{d(self.cone)} * asin(sin(_v) * sqrt((1 - _sin_u * _sin_u) / (1 - _sin_t * _sin_t)))",
            "_radius": f"{d(self.equator_radius)} * pow((1 - _sin_t) / (1 + _sin_t), {d(self.cone / 2)})",
            "_to_x": "-_radius * sin(_bearing)",
            "_to_y": "-_radius * cos(_bearing)",
        }

    def inverse(self) -> Formula:
        """Convert ``_x`` and ``_y`` to ``_lon`` and ``_lat`` on Bessel 1841."""
        sin_t = "(1 - _q * _q) / (1 + _q * _q)"
        cos_t = "2 * _q / (1 + _q * _q)"
        sine_terms = (
            f"{d(coeff)} * sin({2 * k} * _conformal)"
            for k, coeff in enumerate(_latitude_series(BESSEL), 1)
        )
        return {
            "_q": f"pow(sqrt(_x * _x + _y * _y) / {d(self.equator_radius)}, {d(1 / self.cone)})",
            "_d": f"atan2(-_x, -_y) / {d(self.cone)}",
            "_sin_u": f"{self.cos_axis} * {sin_t} - {self.sin_axis} * {cos_t} * cos(_d)",
            "_lon": f"{d(KROVAK_ORIGIN_LON)}"
            f" - asin({cos_t} * sin(_d) / sqrt(1 - _sin_u * _sin_u)) / {d(self.ratio)}",
            "_conformal": f"2 * atan(exp((ln((1 + _sin_u) / (1 - _sin_u)) / 2 - {d(self.offset)})"
            f" / {d(self.ratio)})) - {d(pi / 2)}",
            "_lat": f"_conformal + ({' + '.join(sine_terms)})",
        }


_KROVAK = _Krovak()


def _latitude_series(ellipsoid: Ellipsoid) -> list[float]:
    """Return Krueger's sine series coefficients, which convert conformal to geodetic latitude without iterating."""
    n = 1 / (2 * ellipsoid.inverse_flattening - 1)
    return [
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4 + 26 / 45 * n**5,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4 + 2704 / 315 * n**5,
        56 / 15 * n**3 - 136 / 35 * n**4 - 1262 / 105 * n**5,
        4279 / 630 * n**4 - 332 / 35 * n**5,
        4174 / 315 * n**5,
    ]


def _shift_datum(source: Ellipsoid, shift: Helmert, target: Ellipsoid) -> Formula:
    """Transform ``_lon`` and ``_lat`` at height 0 to ``_shifted_lon`` and ``_shifted_lat`` (Bowring, 1976)."""
    tx, ty, tz = map(d, shift.metres)
    rx, ry, rz = (d(radians(seconds / 3600)) for seconds in shift.arc_seconds)
    scale = d(1 + shift.ppm * 1e-6)
    prime_vertical_radius = (
        f"{d(source.a)} / sqrt(1 - {d(source.e2)} * sin(_lat) * sin(_lat))"
    )
    z = f"(_hz * {d(target.a)})"
    p = f"(_p * {d(target.b)})"
    hypotenuse = f"sqrt({z} * {z} + {p} * {p})"
    return {
        "_gx": f"{prime_vertical_radius} * cos(_lat) * cos(_lon)",
        "_gy": f"{prime_vertical_radius} * cos(_lat) * sin(_lon)",
        "_gz": f"{prime_vertical_radius} * {d(1 - source.e2)} * sin(_lat)",
        "_hx": f"{tx} + {scale} * (_gx - {rz} * _gy + {ry} * _gz)",
        "_hy": f"{ty} + {scale} * (_gy + {rz} * _gx - {rx} * _gz)",
        "_hz": f"{tz} + {scale} * (_gz - {ry} * _gx + {rx} * _gy)",
        "_p": "sqrt(_hx * _hx + _hy * _hy)",
        "_shifted_lon": "atan2(_hy, _hx)",
        "_shifted_lat": f"atan2(_hz + {d(target.e2 / (1 - target.e2) * target.b)} * pow({z} / {hypotenuse}, 3),"
        f" _p - {d(target.e2 * target.a)} * pow({p} / {hypotenuse}, 3))",
    }
