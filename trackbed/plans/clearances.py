"""Find crossings between surveyed routes and compute their vertical clearance.

Routes share track, so segments are deduplicated before they are paired. A corridor that carries a third of
all routes then costs the same to process as a single route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.geometry import SEGMENT
from trackbed.functions.sql import double, exprs, first_violated_rule
from trackbed.operators.intersections import find_intersections
from trackbed.operators.lines import explode_segments
from trackbed.operators.lookups import GroupLookup
from trackbed.plans.network import PARALLEL_SINE
from trackbed.plans.profiles import MIN_TRACK_HEIGHT_M
from trackbed.runtime import stage

# Tracks whose heights differ by less than this are considered level with each other.
LEVEL_TOLERANCE_M = 1.0
# Minimum rail-to-rail clearance needed for a train, its overhead line and a bridge deck.
MIN_HEADROOM_M = 6.0

_CELL_M = 64


def compute_crossing_clearances(lines: DataFrame) -> DataFrame:
    """Return pairs of surveyed segments that cross or touch at ``x, y``, with heights, excluding shared endpoints.

    The ``kind`` is 'level', 'tight' or 'separated' based on the ``clearance_m`` between ``z_a`` and ``z_b``, or
    'unknown' if a side has no plausible heights. A tight crossing can be neither a diamond crossing nor a bridge, so it
    indicates a survey error. Pairs that intersect at a shallower angle than a turnout are two surveys of the same track
    and are excluded.

    Each side is identified by the first ``route`` and ``segment`` with plausible heights there, falling back to the
    first overall. Its ``passes`` column counts how many times routes traverse it.
    """
    segments = stage(deduplicate_segments(lines))
    crossings = find_intersections(
        segments.select("line_id", "idx", *SEGMENT), _CELL_M
    ).filter("kind <> 'overlap'")
    crossings = stage(crossings.select("line_a", "idx_a", "line_b", "idx_b", "x", "y"))
    enriched = crossings
    for side in "ab":
        join_key = [f"line_{side}", f"idx_{side}"]
        geometry_struct = "struct(ax AS x, ay AS y, az AS z, bx - ax AS dx, by - ay AS dy, bz - az AS dz, passes)"
        geometries = segments.selectExpr("line_id", "idx", geometry_struct).toDF(
            *join_key, side
        )
        crossed_segments = (
            crossings.groupBy(*join_key)
            .agg(*exprs("count(1) AS size"))
            .join(geometries, join_key)
        )
        enriched = (
            GroupLookup(crossed_segments, join_key)
            .join(enriched, salt="line_a, idx_a, line_b, idx_b")
            .drop("size")
        )

    abs_cross = "abs(a.dx * b.dy - a.dy * b.dx)"
    abs_dot = "abs(a.dx * b.dx + a.dy * b.dy)"
    kind_rules = {
        "level": f"clearance_m < {double(LEVEL_TOLERANCE_M)}",
        "tight": f"clearance_m < {double(MIN_HEADROOM_M)}",
        "unknown": "clearance_m IS NULL",
    }
    return enriched.filter(
        f"{abs_cross} >= {double(PARALLEL_SINE)} * hypot({abs_cross}, {abs_dot})"
    ).selectExpr(
        *(
            f"{old}_{side} AS {new}_{side}"
            for side in "ab"
            for old, new in (("line", "route"), ("idx", "segment"))
        ),
        *(f"{side}.passes AS passes_{side}" for side in "ab"),
        "x",
        "y",
        f"degrees(atan2({abs_cross}, {abs_dot})) AS angle_deg",
        *(f"{_segment_height_sql(side)} AS z_{side}" for side in "ab"),
        "abs(z_a - z_b) AS clearance_m",
        f"coalesce({first_violated_rule(kind_rules)}, 'separated') AS kind",
    )


def deduplicate_segments(lines: DataFrame) -> DataFrame:
    """Deduplicate segments by 2D endpoints, ignoring direction; ``az, bz`` are null if no copy has plausible heights."""
    start_point, end_point = (
        f"struct({end}x AS x, {end}y AS y, {end}z AS z)" for end in "ab"
    )
    survey_struct = f"struct(least(a.z, b.z) < {MIN_TRACK_HEIGHT_M} AS faulty, relcislo, idx, a.z AS az, b.z AS bz)"
    return (
        explode_segments(lines, "relcislo", axes="xyz")
        .selectExpr(
            "relcislo",
            "idx",
            f"least({start_point}, {end_point}) AS a",
            f"greatest({start_point}, {end_point}) AS b",
        )
        .groupBy(*exprs(*(f"{end}.{axis} AS {end}{axis}" for end, axis in SEGMENT)))
        .agg(*exprs(f"min({survey_struct}) AS first", "count(1) AS passes"))
        .selectExpr(
            "first.relcislo AS line_id",
            "first.idx",
            *SEGMENT,
            *(f"IF(first.faulty, NULL, first.{end}z) AS {end}z" for end in "ab"),
            "passes",
        )
    )


def _segment_height_sql(side: str) -> str:
    """Return a SQL expression that interpolates the height of the given side's segment at ``x, y``."""
    x, y, z, dx, dy, dz = (
        f"{side}.{name}" for name in ("x", "y", "z", "dx", "dy", "dz")
    )
    return f"{z} + {dz} * ((x - {x}) * {dx} + (y - {y}) * {dy}) / ({dx} * {dx} + {dy} * {dy})"
