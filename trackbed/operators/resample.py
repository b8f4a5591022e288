"""Resampling of lines to evenly spaced points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.crs import ellipsoid_distance
from trackbed.functions.geometry import SEGMENT, distance
from trackbed.functions.sql import with_pushdown_barrier, double
from trackbed.operators.sequences import add_line_sums

# Planar lengths are summed as integer multiples of this unit. Integer sums are exact in any order,
# so adjacent segments agree on where one ends and the next begins.
_UNIT_DEG = 2**-48


class ResampledLines:
    """Routes resampled every ``step_m`` metres, from their segments in degrees with heights.

    The number of points is derived from a route's ellipsoidal length, but they are spaced evenly
    along its planar length in degrees. The spacing therefore matches ``step_m`` only on average.
    """

    def __init__(self, segments: DataFrame, step_m: float):
        with_lengths = segments.selectExpr(
            "*",
            f"bigint(rint({distance(*SEGMENT)} / {double(_UNIT_DEG)})) AS units",
            f"{ellipsoid_distance(*SEGMENT)} AS metres",
        )
        with_cumulative_lengths = add_line_sums(
            with_lengths,
            {"reached": "units"},
            totals={"whole": "units", "length_m": "metres"},
        )
        self._segments = with_cumulative_lengths.selectExpr(
            "*",
            f"floor(length_m / {double(step_m)}) AS n_points",
            f"try_divide(whole * {double(step_m)}, length_m) AS spacing",
        )

    def points(self) -> DataFrame:
        """Return the resampled points ``relcislo, idx, lon, lat, z``.

        A route's start point is excluded. Routes shorter than two steps produce no points.
        """
        first_sample = "floor((reached - units) / spacing) + 1"
        last_sample = (
            "IF(reached = whole, n_points, least(floor(reached / spacing), n_points))"
        )
        sample_indices = f"IF(n_points > 1 AND units > 0 AND {first_sample} <= {last_sample}, sequence({first_sample}, {last_sample}), NULL)"
        interpolation_exprs = (
            f"a{axis} + share * (b{axis} - a{axis}) AS {name}"
            for axis, name in zip("xyz", ("lon", "lat", "z"))
        )
        return (
            self._segments.selectExpr("*", f"explode({sample_indices}) AS k")
            .selectExpr(
                "*",
                "least(greatest((k * spacing - (reached - units)) / units, 0D), 1D) AS share",
            )
            .selectExpr(
                "relcislo",
                "int(k - 1) AS idx",
                with_pushdown_barrier(*interpolation_exprs),
            )
        )

    def routes(self) -> DataFrame:
        """Return ``relcislo, length_m, n_points, step_deg`` for every route that has vertices."""
        return self._segments.filter("idx = 0").selectExpr(
            "relcislo",
            "length_m",
            "n_points",
            f"spacing * {double(_UNIT_DEG)} AS step_deg",
        )
