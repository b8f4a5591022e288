"""Detect segment intersections with exact predicates and split lines at them.

Candidate pairs come from a self-join on grid cells, with dense cells subdivided first. The intersection test uses
the signs of four triangle areas. Double precision resolves nearly all pairs; the rest fall back to rational arithmetic.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import SEGMENT, distance, segment_dot_product
from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import with_pushdown_barrier, exprs, listed
from trackbed.kernels import exact
from trackbed.operators.grid import CELL_COLUMNS, explode_segment_cells
from trackbed.operators.lookups import skew_join
from trackbed.runtime import (
    CELL_ROWS,
    broadcast_if_small,
    can_broadcast,
    stage,
    stage_join_side,
    stage_with_metrics,
    union_all,
)

# Dense cells are split 8 by 8, up to a maximum depth, unless the pair count would grow by more than this factor.
_SPLIT, _MOST_SPLITS, _SPLIT_PAIRS = 8, 4, 1.25

# Vertices of the four triangles formed by a segment pair with endpoints a, b and c, d.
_TRIANGLES = ("abc", "abd", "cda", "cdb")
# A floating-point area is reliable above this fraction of its terms' magnitude, where nine digits survive cancellation.
_RELATIVE_AREA_TOLERANCE = 1e-7


def find_intersections(segments: DataFrame, cell_size: float) -> DataFrame:
    """Find all pairs of segments ``line_id, idx, ax, ay, bx, by`` that intersect other than at a shared endpoint.

    Pairs are keyed by ``line_a, idx_a, line_b, idx_b``, with the lower key first. ``kind`` is 'overlap' for a collinear
    overlap with midpoint ``x, y`` and length ``shared``, 'touch' if they intersect at an endpoint of one segment, and
    'cross' otherwise. ``start`` and ``stop`` are the endpoints of the intersection. Zero-length segments are skipped.
    """
    lower_bounds = {
        axis: f"greatest(least(a{axis}, b{axis}), least(c{axis}, d{axis}))"
        for axis in "xy"
    }
    bboxes_intersect = " AND ".join(
        f"{bound} <= least(greatest(a{axis}, b{axis}), greatest(c{axis}, d{axis}))"
        for axis, bound in lower_bounds.items()
    )
    signs = [f"signum(areas[{i}]) * signum(areas[{i + 1}])" for i in (0, 2)]
    is_collinear = "areas[0] = 0 AND areas[1] = 0"
    overlap_start = f"greatest({_extreme_endpoint_expr('least')})"
    overlap_end = f"least({_extreme_endpoint_expr('greatest')})"
    intersects = f"IF({is_collinear}, {overlap_start} < {overlap_end}, {signs[0]} + {signs[1]} < 0)"

    areas, precision_checks = zip(*map(_signed_area_exprs, _TRIANGLES))
    pairs, metrics = stage_with_metrics(
        _find_candidate_pairs(segments.filter("ax <> bx OR ay <> by"), cell_size)
        .filter(bboxes_intersect)
        .selectExpr(
            "*",
            with_pushdown_barrier(
                f"array({listed(areas)}) AS areas",
                f"{' AND '.join(precision_checks)} AS is_sure",
            ),
        )
        .filter(f"NOT is_sure OR {intersects}")
        .distinct(),
        unsure="count_if(NOT is_sure)",
    )
    if metrics.unsure:
        exact_areas = apply_arrow_udf(
            exact.turns, pa.list_(pa.float64()), "array(ax, ay, bx, by, cx, cy, dx, dy)"
        )
        pairs = pairs.filter("is_sure").union(
            pairs.filter("NOT is_sure")
            .withColumn("areas", exact_areas)
            .filter(intersects)
        )

    crossing_coords = listed(
        f"a{axis} + areas[2] / (areas[2] - areas[3]) * (b{axis} - a{axis}) AS {axis}"
        for axis in "xy"
    )
    touch_cases = " ".join(
        f"WHEN areas[{i}] THEN {_point_expr(corners[2])}"
        for i, corners in enumerate(_TRIANGLES)
    )
    return pairs.selectExpr(
        "line_a",
        "idx_a",
        "line_b",
        "idx_b",
        f"CASE WHEN {is_collinear} THEN 'overlap' WHEN {signs[0]} = {signs[1]} THEN 'cross' ELSE 'touch' END AS kind",
        f"IF({is_collinear}, {overlap_start}, CASE 0D {touch_cases} ELSE struct({crossing_coords}) END) AS start",
        f"IF({is_collinear}, {overlap_end}, start) AS stop",
        *(f"(start.{axis} + stop.{axis}) / 2 AS {axis}" for axis in "xy"),
        f"{distance('start.x', 'start.y', 'stop.x', 'stop.y')} AS shared",
    )


def split_lines_at_intersections(
    segments: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Split lines into ``line_id, piece_no, geom`` at every ``start`` and ``stop`` from ``find_intersections``."""
    split_points = (
        intersections.selectExpr(
            "stack(2, line_a, idx_a, line_b, idx_b) AS (line_id, idx)", "start", "stop"
        )
        .selectExpr("line_id", "idx", "inline(array(start, stop))")
        .distinct()
    )
    valid_segments = segments.filter("ax <> bx OR ay <> by")
    endpoints = valid_segments.selectExpr(
        "*", "stack(2, ax, ay, bx, by) AS (x, y)", "false AS is_cut"
    )
    points = endpoints.unionByName(
        valid_segments.join(split_points, ["line_id", "idx"]).selectExpr(
            "*", "true AS is_cut"
        )
    )
    endpoint_cases = "WHEN x = ax AND y = ay THEN double('-inf') WHEN x = bx AND y = by THEN double('inf')"
    position_expr = f"CASE {endpoint_cases} ELSE {segment_dot_product('x', 'y')} END"
    window = "PARTITION BY line_id ORDER BY idx, along, x, y"
    # Deduplicate consecutive points: a vertex appears once per adjacent segment and again for any split there.
    vertices = (
        points.selectExpr(
            "line_id", "idx", "x", "y", "is_cut", f"{position_expr} AS along"
        )
        .selectExpr(
            "*", f"NOT lag(struct(x, y)) OVER ({window}) <=> struct(x, y) AS moves"
        )
        .selectExpr("*", f"count_if(moves) OVER ({window}) AS stop")
        .groupBy("line_id", "stop", "x", "y")
        .agg(expr("bool_or(is_cut) AND stop > 1 AS is_cut"))
        .selectExpr(
            "*", "count_if(is_cut) OVER (PARTITION BY line_id ORDER BY stop) AS cuts"
        )
    )
    return (
        vertices.selectExpr(
            "*", "explode(sequence(int(cuts) - int(is_cut), int(cuts))) AS piece_no"
        )
        .groupBy("line_id", "piece_no")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(stop, struct(x, y) AS point))).point AS geom"
            )
        )
        .filter("size(geom) > 1")
    )


def _point_expr(endpoint: str) -> str:
    return f"struct({endpoint}x AS x, {endpoint}y AS y)"


def _extreme_endpoint_expr(func: str) -> str:
    """Build SQL for each segment's least or greatest endpoint. Sorting by x, y orders collinear points along their line."""
    return listed(
        f"{func}({_point_expr(start)}, {_point_expr(end)})"
        for start, end in ("ab", "cd")
    )


def _signed_area_exprs(corners: str) -> tuple[str, str]:
    """Build SQL for twice a triangle's signed area and for whether that value is numerically reliable."""
    p, q, r = corners
    left = f"({q}x - {p}x) * ({r}y - {p}y)"
    right = f"({q}y - {p}y) * ({r}x - {p}x)"
    is_degenerate = f"({q}x = {p}x OR {r}y = {p}y) AND ({q}y = {p}y OR {r}x = {p}x) OR {q}x = {r}x AND {q}y = {r}y"
    exceeds_tolerance = f"abs({left} - {right}) > {_RELATIVE_AREA_TOLERANCE} * (abs({left}) + abs({right})) + 1e-300"
    return f"{left} - {right}", f"({is_degenerate} OR {exceeds_tolerance})"


def _find_candidate_pairs(segments: DataFrame, cell_size: float) -> DataFrame:
    """Return pairs of segments that pass through the same cell, with one row per shared cell."""
    indexed, levels, has_dense_cells = (
        stage(explode_segment_cells(segments, cell_size)),
        [],
        False,
    )
    while len(levels) < _MOST_SPLITS:
        dense_cells, metrics = stage_with_metrics(
            indexed.groupBy(*CELL_COLUMNS)
            .count()
            .filter(f"count > {CELL_ROWS.of(indexed)}")
        )
        if not metrics.count:
            break
        has_dense_cells = True
        cell_size = cell_size / _SPLIT
        unsplit, indexed = _split_dense_cells(
            indexed, broadcast_if_small(dense_cells, metrics.count), cell_size
        )
        levels.append(unsplit)
    join_keys = ["level", *CELL_COLUMNS]
    entry_expr = f"struct(line_id, idx, {listed(SEGMENT)}) AS one"
    entries = union_all(
        df.selectExpr(f"{level} AS level", *CELL_COLUMNS, entry_expr)
        for level, df in enumerate([*levels, indexed])
    )
    use_broadcast = not has_dense_cells and can_broadcast(entries, entries.count())
    pairs = skew_join(
        entries,
        entries.toDF(*join_keys, "other"),
        join_keys,
        use_broadcast,
        condition="one < other",
    )
    return pairs.select("one.*", "other.*").toDF(
        "line_a", "idx_a", *SEGMENT, "line_b", "idx_b", "cx", "cy", "dx", "dy"
    )


def _split_dense_cells(
    entries: DataFrame, dense_cells: DataFrame, subcell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Split dense cells where beneficial, returning the unsplit entries and the entries reindexed into subcells.

    Duplicate lines, or lines through a common point, would just be paired again in the subcells, so their cells are
    salted instead of split.
    """
    parent_keys = ["whole_x", "whole_y"]
    children = explode_segment_cells(
        entries.join(dense_cells, CELL_COLUMNS, "semi").drop(*CELL_COLUMNS).distinct(),
        subcell_size,
    )
    children = children.selectExpr(
        "*", *(f"floor(c{axis} / {_SPLIT}) AS whole_{axis}" for axis in "xy")
    )
    children = stage(
        children.join(dense_cells.toDF(*parent_keys, "crowd"), parent_keys)
    )
    entry_counts = children.groupBy(*parent_keys, "crowd", *CELL_COLUMNS).count()
    pair_counts = entry_counts.groupBy(*parent_keys, "crowd").agg(
        expr("sum(pow(count, 2)) AS n")
    )
    to_split = stage_join_side(
        pair_counts.filter(f"n <= {_SPLIT_PAIRS} * pow(crowd, 2)").select(parent_keys)
    )
    return entries.join(
        to_split.toDF(*CELL_COLUMNS), CELL_COLUMNS, "anti"
    ), children.join(to_split, parent_keys, "semi").select(entries.columns)
