"""Geometry operations on the stored route lines ``relcislo, geom``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trackbed.functions.crs import ellipsoid_distance
from trackbed.functions.geometry import SEGMENT, distance
from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.lines import explode_segments, vertices
from trackbed.operators.reproject import to_wgs84
from trackbed.operators.resample import ResampledLines
from trackbed.operators.sequences import stretches, add_line_sums, apply_bounded_window
from trackbed.runtime import CELL_ROWS, stage, stage_join_side

EVEN_STEP_M = 10.0
DISPLAY_TOLERANCE_M = 2.0

# Sampling interval and averaging window for curvature. Averaging smooths out survey noise.
CURVE_STEP_M = 10
CURVE_WINDOW_M = 100
# A vertex's turn angle is distributed up to the midpoints of its two segments, capped at this distance each way.
CURVE_SPREAD_M = 100
# Track with a larger radius or a smaller turn angle is treated as straight.
CURVE_RADIUS_M = 2000
CURVE_TURN_DEG = 2


def filter_route(lines: DataFrame, relcislo: int | None) -> DataFrame:
    """Filter to one route using predicate pushdown, or return all lines if ``relcislo`` is None."""
    return lines if relcislo is None else lines.filter(col("relcislo") == relcislo)


def reproject_vertices_to_wgs84(lines: DataFrame) -> DataFrame:
    """Return ``relcislo, idx, lon, lat`` for every vertex."""
    return to_wgs84(vertices(lines, "relcislo")).drop("x", "y", "z")


def reproject_segments_to_wgs84(segments: DataFrame) -> DataFrame:
    """Reproject both segment endpoints in place. Transforming each vertex twice is cheaper than a shuffle."""
    return to_wgs84(
        to_wgs84(segments, ("ax", "ay"), ("ax", "ay")), ("bx", "by"), ("bx", "by")
    )


def route_lengths(lines: DataFrame) -> DataFrame:
    """Compute ``n_points``, ``length_m`` on the ellipsoid and ``plane_m`` on the national grid for each route."""
    segments = explode_segments(lines, "relcislo", keep_empty=True).selectExpr(
        "*", f"{distance(*SEGMENT)} AS plane_m"
    )
    length_aggs = exprs(
        "coalesce(max(idx) + 2, 0) AS n_points",
        f"coalesce(sum({ellipsoid_distance(*SEGMENT)}), 0D) AS length_m",
        "coalesce(sum(plane_m), 0D) AS plane_m",
    )
    return reproject_segments_to_wgs84(segments).groupBy("relcislo").agg(*length_aggs)


def even_lines(lines: DataFrame, step_m: float = EVEN_STEP_M) -> ResampledLines:
    """Reproject the lines to WGS84 and resample them about every ``step_m`` metres."""
    return ResampledLines(
        reproject_segments_to_wgs84(explode_segments(lines, "relcislo", axes="xyz")),
        step_m,
    )


def too_short(lines: DataFrame, even: ResampledLines) -> DataFrame:
    """Return ``relcislo, length_m`` for routes that are too short to resample."""
    return (
        lines.join(even.routes(), "relcislo", "left")
        .filter("coalesce(n_points, 0) < 2")
        .selectExpr("relcislo", "coalesce(length_m, 0D) AS length_m")
    )


def detect_curves(lines: DataFrame) -> DataFrame:
    """Find each line's 'left' and 'right' curves, with their position, length, turn angle and minimum radius.

    Curvature is the turn angle at each stored vertex divided by the track length that vertex represents,
    averaged by distance. It is therefore independent of survey point density.
    """

    def add_lag_columns(df: DataFrame, window: str) -> DataFrame:
        lag_exprs = (
            f"lag({name}) OVER ({window}) AS last_{name}"
            for name in ("dx", "dy", "metres")
        )
        return df.selectExpr("*", *lag_exprs)

    segments = explode_segments(lines, "relcislo").selectExpr(
        "relcislo",
        "idx",
        "bx - ax AS dx",
        "by - ay AS dy",
        f"{distance(*SEGMENT)} AS metres",
    )
    segments = add_line_sums(
        segments.filter("metres > 0"), {"reached": "metres", "number": "1"}
    )
    turns = apply_bounded_window(
        segments, add_lag_columns, before=1, position="number"
    ).filter("number > 1")
    step = double(CURVE_STEP_M)
    half_window = double(CURVE_WINDOW_M / 2)
    overlap = f"greatest(least(high, x + {half_window}) - greatest(low, x - {half_window}), 0)"
    curve_samples = (
        turns.selectExpr(
            "relcislo",
            "atan2(last_dx * dy - last_dy * dx, last_dx * dx + last_dy * dy) AS turn",
            f"reached - metres - least(last_metres / 2, {CURVE_SPREAD_M}) AS low",
            f"reached - metres + least(metres / 2, {CURVE_SPREAD_M}) AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence(ceil((low - {half_window}) / {step}), floor((high + {half_window}) / {step}))) AS idx",
        )
        .filter("idx >= 0")
        .selectExpr("*", f"idx * {step} AS x", "0D AS y")
        .groupBy("relcislo", "idx", "x", "y")
        .agg(
            expr(
                f"sum(turn * try_divide({overlap}, high - low)) / {CURVE_WINDOW_M} AS curvature"
            )
        )
        .filter(f"abs(curvature) * {CURVE_RADIUS_M} > 1")
        .selectExpr("*", "IF(curvature > 0, 'left', 'right') AS direction")
    )
    curve_aggs = (
        "min(x) AS from_m",
        f"count(1) * {step} AS length_m",
        f"degrees(sum(abs(curvature)) * {step}) AS turn_degrees",
        "1 / max(abs(curvature)) AS min_radius_m",
    )
    curves = stretches(curve_samples, "direction", *curve_aggs).filter(
        f"turn_degrees >= {CURVE_TURN_DEG}"
    )
    return curves.select(
        "relcislo", "from_m", "direction", "length_m", "turn_degrees", "min_radius_m"
    )


def find_shared_track(lines: DataFrame) -> DataFrame:
    """Find route pairs that share segments in either direction, with the shared length in metres.

    To avoid generating pairs per segment, segments used by the same set of routes (identified by a
    128-bit fingerprint) are first aggregated into one corridor. The self-join is then salted on both
    sides to distribute the pairs of skewed corridors across tasks.
    """
    endpoints = "struct(ax AS x, ay AS y), struct(bx AS x, by AS y)"
    route_segments = stage(
        explode_segments(lines, "relcislo")
        .filter("ax <> bx OR ay <> by")
        .selectExpr(
            "relcislo", f"least({endpoints}) AS a", f"greatest({endpoints}) AS b"
        )
        .selectExpr("relcislo", "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by")
        .distinct()
    )
    fingerprint_aggs = (
        f"bit_xor(xxhash64({seed}, string(relcislo))) AS print{seed}" for seed in (1, 2)
    )
    corridor_keys = ["print1", "print2"]
    corridor_aggs = exprs(
        "count(1) AS n_segments",
        f"sum({distance(*SEGMENT)}) AS shared_m",
        f"min(struct({listed(SEGMENT)})) AS one",
    )
    corridors = stage_join_side(
        route_segments.groupBy(*SEGMENT)
        .agg(*exprs("count(1) AS n_routes", *fingerprint_aggs))
        .filter("n_routes > 1")
        .groupBy(*corridor_keys, "n_routes")
        .agg(*corridor_aggs)
        .selectExpr(
            *corridor_keys,
            "n_segments",
            "shared_m",
            f"n_routes div {CELL_ROWS.of(lines)} + 1 AS shares",
            "one.*",
        )
    )
    corridor_routes = stage(
        route_segments.join(corridors, list(SEGMENT)).drop(*SEGMENT)
    )
    salt = "pmod(hash(relcislo), shares)"
    all_salts = "explode(sequence(0L, shares - 1))"
    left = corridor_routes.selectExpr(
        "*", "relcislo AS route_a", f"{salt} AS share_a", f"{all_salts} AS share_b"
    )
    right = corridor_routes.selectExpr(
        *corridor_keys,
        "relcislo AS route_b",
        f"{all_salts} AS share_a",
        f"{salt} AS share_b",
    )
    return (
        left.join(right.hint("shuffle_hash"), [*corridor_keys, "share_a", "share_b"])
        .filter("route_a < route_b")
        .groupBy("route_a", "route_b")
        .agg(*exprs("sum(n_segments) AS n_segments", "sum(shared_m) AS shared_m"))
    )
