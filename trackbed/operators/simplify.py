"""Line simplification with the Douglas-Peucker algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from trackbed.functions.geometry import snap_to_segment
from trackbed.functions.sql import double
from trackbed.kernels.simplify import make_simplifier
from trackbed.operators.lines import vertices
from trackbed.runtime import (
    TASK_ROWS,
    broadcast_if_small,
    ensure_parallelism,
    stage,
    stage_with_metrics,
    union_all,
)

# Distances this close to the maximum count as ties, which are resolved by taking the first vertex.
TIE_TOLERANCE = 1e-7

_SPAN_KEY = ["relcislo", "head"]
_VERTEX_COLUMNS = ("relcislo", "idx", "x", "y", "z")


def simplify(lines: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each line to within ``tolerance`` and return the retained vertices ``relcislo, idx, x, y, z``.

    Lines are simplified in batches within their partitions. A line too long for one task is first
    split at its farthest vertices using aggregations, until each span fits in a task.
    """
    max_vertices = max(TASK_ROWS.of(lines), 2)
    short_lines = ensure_parallelism(
        lines.filter(f"size(geom) BETWEEN 1 AND {max_vertices}")
    ).selectExpr("relcislo", "0 AS head", "geom")
    long_lines, metrics = stage_with_metrics(
        lines.filter(f"size(geom) > {max_vertices}"), vertices="sum(size(geom))"
    )
    if not metrics.count:
        return _simplify_spans(short_lines, tolerance)
    return _simplify_spans(short_lines, tolerance).unionByName(
        _simplify_long_lines(
            long_lines, tolerance, max_vertices, 2 * metrics.vertices // max_vertices
        )
    )


def _simplify_spans(spans: DataFrame, tolerance: float) -> DataFrame:
    simplify_udf = arrow_udf(
        make_simplifier(tolerance, TIE_TOLERANCE), "array<int>"
    ).asNondeterministic()
    retained_vertices_expr = "transform(kept, i -> struct(head + i AS idx, geom[i].x AS x, geom[i].y AS y, geom[i].z AS z))"
    return spans.withColumn("kept", simplify_udf("geom.x", "geom.y")).selectExpr(
        "relcislo", f"inline({retained_vertices_expr})"
    )


def _simplify_long_lines(
    lines: DataFrame, tolerance: float, max_vertices: int, max_spans: int
) -> DataFrame:
    """Simplify long lines. Each vertex row stores its span's ``head`` and ``tail`` indices and their chord."""
    chord_exprs = (
        f"{point}.{axis} AS {prefix}{axis}"
        for prefix, point in (("a", "geom[0]"), ("b", "element_at(geom, -1)"))
        for axis in "xy"
    )
    points = vertices(
        lines, "relcislo", "0 AS head", "size(geom) - 1 AS tail", *chord_exprs
    )
    points = points.repartition("relcislo", expr(f"idx div {max_vertices}"))
    is_too_long = f"tail - head >= {max_vertices}"
    endpoint_dfs, short_span_dfs = [], []
    while True:
        points, metrics = stage_with_metrics(points, open=f"count_if({is_too_long})")
        endpoint_dfs.append(
            points.filter("idx IN (head, tail)").selectExpr(*_VERTEX_COLUMNS)
        )
        short_span_dfs.append(points.filter(f"NOT {is_too_long}"))
        if not metrics.open:
            break
        offsets = points.filter(is_too_long).selectExpr("*", *snap_to_segment("x", "y"))
        max_offsets = offsets.groupBy(*_SPAN_KEY).agg(expr("max(dist) AS greatest"))
        split_points = stage(
            offsets.join(broadcast_if_small(max_offsets, max_spans), _SPAN_KEY)
            .filter(
                f"dist >= greatest - {double(TIE_TOLERANCE)} AND idx NOT IN (head, tail)"
            )
            .groupBy(*_SPAN_KEY)
            .agg(expr("min(struct(idx, x, y, dist)) AS cut"))
            .filter(f"cut.dist > {double(tolerance)}")
        )
        left_span_expr = (
            "struct(head, cut.idx AS tail, ax, ay, cut.x AS bx, cut.y AS by)"
        )
        right_span_expr = (
            "struct(cut.idx AS head, tail, cut.x AS ax, cut.y AS ay, bx, by)"
        )
        points = (
            offsets.join(broadcast_if_small(split_points, max_spans), _SPAN_KEY)
            .selectExpr(
                *_VERTEX_COLUMNS,
                f"explode(array({left_span_expr}, {right_span_expr})) AS half",
            )
            .selectExpr(*_VERTEX_COLUMNS, "half.*")
            .filter("idx BETWEEN head AND tail")
        )
    spans = (
        union_all(short_span_dfs)
        .groupBy(*_SPAN_KEY)
        .agg(expr("sort_array(collect_list(struct(idx, x, y, z))) AS geom"))
    )
    return union_all([*endpoint_dfs, _simplify_spans(spans, tolerance)]).distinct()
