"""Simulate the minimum running time of a stopping train from each route's speed limits and vertical profile.

The train is a point mass with constant acceleration within a step. The change in squared speed per step is then
independent of speed, so the fastest run is the maximal slope-limited envelope under the squared speed limits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackbed.functions.sql import double
from trackbed.operators.envelopes import with_slope_limited_envelope
from trackbed.operators.sequences import add_line_sums, apply_bounded_window
from trackbed.plans.routes import EVEN_STEP_M

GRAVITY = 9.81
# Fallback speed where the mapped limit is missing or 0.
RESTRICTED_KMH = 40

# Squared speeds (m^2/s^2) use fixed-point integers so that cumulative sums are exact along any line.
_FIXED_POINT_SCALE = 1 << 32
_STEP_SQL = double(EVEN_STEP_M)


@dataclass(frozen=True)
class Train:
    """Train performance parameters: acceleration, braking and resistance on level track (m/s^2), and top speed."""

    acceleration: float = 0.6
    braking: float = 0.7
    resistance: float = 0.03
    top_kmh: int = 160
    # Maximum gradient. A steeper profile reflects the terrain over a tunnel or under a bridge, not the track.
    steepest: float = 0.04

    def __post_init__(self):
        if (
            min(self.acceleration, self.braking) <= GRAVITY * self.steepest
            or self.top_kmh <= 0
        ):
            raise ValueError(
                "A train must be able to start, move and stop on its steepest gradient."
            )


def simulate_fastest_runs(points: DataFrame, train: Train = Train()) -> DataFrame:
    """Compute the train's speed, cumulative time and cumulative energy at each resampled point.

    ``points`` must have the columns ``relcislo, idx, z, maxspeed, station_id``. The train stops at both ends of the
    route and at every station, where ``limit_kmh`` is 0; dwell time is excluded. Steps with unknown elevation are
    treated as level. ``traction_wh_t`` is the work done at the wheels and ``braking_wh_t`` is the energy absorbed by
    the brakes, both in watt hours per tonne.
    """

    def add_limit_and_gravity(df: DataFrame, window: str) -> DataFrame:
        is_stop = (
            f"idx = 0 OR station_id IS NOT NULL OR lead(idx) OVER ({window}) IS NULL"
        )
        speed_limit = (
            f"least(IF(maxspeed > 0, maxspeed, {RESTRICTED_KMH}), {train.top_kmh})"
        )
        slope = f"coalesce(z - lag(z) OVER ({window}), 0) / {_STEP_SQL}"
        max_slope = double(train.steepest)
        return df.selectExpr(
            "*",
            f"IF({is_stop}, 0, {speed_limit}) AS limit_kmh",
            f"{double(GRAVITY)} * least(greatest({slope}, -{max_slope}), {max_slope}) AS pull",
        )

    def add_previous_squared_speed(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr("*", f"lag(squared) OVER ({window}) AS before")

    steps = apply_bounded_window(
        points.select("relcislo", "idx", "z", "maxspeed", "station_id"),
        add_limit_and_gravity,
        1,
        1,
    )
    net_accel = f"({double(train.acceleration)} - pull)"
    net_decel = f"({double(train.braking)} + pull)"
    bounds = (
        "pow(limit_kmh / 3.6D, 2)",
        f"2 * {_STEP_SQL} * {net_accel}",
        f"2 * {_STEP_SQL} * {net_decel}",
    )
    fixed_point_bounds = (
        f"bigint(rint({bound} * {_FIXED_POINT_SCALE}))" for bound in bounds
    )
    speeds = with_slope_limited_envelope(
        steps.select("relcislo", "idx", "limit_kmh", "pull"),
        *fixed_point_bounds,
        "squared",
    )

    # When a step has a stop at both ends, the train accelerates and then brakes within it.
    stop_to_stop_time = f"sqrt(2 * {_STEP_SQL} * (1 / {net_accel} + 1 / {net_decel}))"
    moving_time = f"2 * {_STEP_SQL} / (sqrt(before / {_FIXED_POINT_SCALE}) + sqrt(squared / {_FIXED_POINT_SCALE}))"
    work = f"((squared - before) / {2 * _FIXED_POINT_SCALE} + {_STEP_SQL} * (pull + {double(train.resistance)})) / 3.6D"
    sum_exprs = {
        "time_s": f"CASE WHEN before IS NULL THEN 0D WHEN before + squared = 0 THEN {stop_to_stop_time} ELSE {moving_time} END",
        "traction_wh_t": f"greatest({work}, 0)",
        "braking_wh_t": f"greatest(-{work}, 0)",
    }
    return add_line_sums(
        apply_bounded_window(speeds, add_previous_squared_speed, before=1), sum_exprs
    ).selectExpr(
        "relcislo",
        "idx",
        "limit_kmh",
        f"3.6D * sqrt(squared / {_FIXED_POINT_SCALE}) AS speed_kmh",
        *sum_exprs,
    )
