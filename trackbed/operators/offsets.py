"""Exact distances from each vertex of a line to a paired line, with no limit on the search radius.

Both lines are split into a hierarchy of spans of 16, 256, ... vertices. The search runs top-down and
uses bounding boxes to prune the spans of the other line that cannot contain a nearest segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from trackbed.functions.geometry import SEGMENT, norm, snap_to_segment
from trackbed.functions.sql import exprs, listed
from trackbed.operators.lines import explode_segments
from trackbed.runtime import stage, stage_with_metrics

_SPAN_BITS = 4


def compute_bidirectional_offsets(
    lines: DataFrame, keys: Sequence[str], side: str
) -> DataFrame:
    """Return each vertex ``idx, x, y`` with its distance ``dist`` to the other line with the same ``keys``.

    The boolean column ``side`` distinguishes the two lines. Neither ``geom`` may be empty.
    """
    # Duplicate the last vertex so that every vertex starts a segment.
    padded_lines = lines.selectExpr(
        *keys, side, "array_append(geom, element_at(geom, -1)) AS geom"
    )
    segments, metrics = stage_with_metrics(
        explode_segments(padded_lines, *keys, side), last="coalesce(max(idx), 0)"
    )
    line_keys = [*keys, side]
    num_levels = max(1, ceil(metrics.last.bit_length() / _SPAN_BITS) - 1)
    spans = stage(_build_span_bounding_boxes(segments, line_keys, num_levels))

    lower_bounds = (
        f"greatest(b.low_{axis} - a.high_{axis}, a.low_{axis} - b.high_{axis}, 0)"
        for axis in "xy"
    )
    upper_bounds = (
        f"greatest(b.point.{axis} - a.low_{axis}, a.high_{axis} - b.point.{axis})"
        for axis in "xy"
    )
    is_candidate_expr = f"{norm(*lower_bounds)} <= min({norm(*upper_bounds)}) OVER (PARTITION BY {listed(line_keys)}, own) AS can_win"
    pairs = segments.filter("idx = 0").selectExpr(
        *line_keys, "0 AS mine", "0 AS theirs"
    )
    for level in range(num_levels, 0, -1):
        level_spans = spans.filter(f"level = {level}")
        parent_expr = f"span >> {_SPAN_BITS}"
        source_spans = level_spans.selectExpr(
            *line_keys, f"{parent_expr} AS mine", "span AS own", "box AS a"
        )
        target_spans = level_spans.selectExpr(
            *keys,
            f"NOT {side} AS {side}",
            f"{parent_expr} AS theirs",
            "span AS other",
            "box AS b",
        )
        child_pairs = (
            pairs.join(source_spans, [*line_keys, "mine"])
            .join(target_spans, [*line_keys, "theirs"])
            .selectExpr("*", is_candidate_expr)
        )
        pairs = child_pairs.filter("can_win").selectExpr(
            *line_keys, "own AS mine", "other AS theirs"
        )

    vertices = segments.selectExpr(
        *line_keys, f"idx >> {_SPAN_BITS} AS mine", "idx", "ax AS x", "ay AS y"
    )
    target_segments = segments.selectExpr(
        *keys, f"NOT {side} AS {side}", f"idx >> {_SPAN_BITS} AS theirs", *SEGMENT
    )
    return (
        pairs.join(vertices, [*line_keys, "mine"])
        .join(target_segments, [*line_keys, "theirs"])
        .selectExpr("*", *snap_to_segment("x", "y"))
        .groupBy(*line_keys, "idx", "x", "y")
        .agg(*exprs("min(dist) AS dist"))
    )


def _build_span_bounding_boxes(
    segments: DataFrame, line_keys: Sequence[str], num_levels: int
) -> DataFrame:
    """Return the bounding ``box`` of each span at each level, including a representative ``point`` on the span."""
    bound_exprs = (
        f"min(least(a{axis}, b{axis})) AS low_{axis}, max(greatest(a{axis}, b{axis})) AS high_{axis}"
        for axis in "xy"
    )
    return (
        segments.selectExpr("*", f"explode(sequence(1, {num_levels})) AS level")
        .groupBy(*line_keys, "level", *exprs(f"idx >> (level * {_SPAN_BITS}) AS span"))
        .agg(
            *exprs(
                f"struct({listed(bound_exprs)}, struct(min_by(ax, idx) AS x, min_by(ay, idx) AS y) AS point) AS box"
            )
        )
    )
