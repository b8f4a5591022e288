"""Convert between lines stored as arrays and rows of vertices or segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import distance
from trackbed.functions.sql import listed
from trackbed.operators.sequences import assign_blocks
from trackbed.runtime import BLOCK_ROWS, ensure_parallelism


def vertices(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``geom`` into one row per vertex, with ``keep_cols``, a zero-based ``idx`` and the coordinates."""
    return _explode_vertices(lines, keep_cols, with_next=False).selectExpr(
        "* EXCEPT (item)", "item.*"
    )


def vertices_with_steps(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return vertices ``idx, x, y`` with ``step_m``, the distance to the next vertex (0 for the last one)."""
    step_length = distance("item.a.x", "item.a.y", "item.b.x", "item.b.y")
    return _explode_vertices(lines, keep_cols, with_next=True).selectExpr(
        "* EXCEPT (item)",
        "item.a.x AS x",
        "item.a.y AS y",
        f"coalesce({step_length}, 0D) AS step_m",
    )


def explode_segments(
    lines: DataFrame, *keep_cols: str, axes: str = "xy", keep_empty: bool = False
) -> DataFrame:
    """Return one row per segment, with its first vertex's ``idx`` and endpoints ``ax, ay, bx, by`` (per ``axes``).

    With ``keep_empty``, a null or empty line produces one row of nulls.
    """
    pairs = _explode_vertices(
        lines, keep_cols, with_next=True, keep_empty=keep_empty
    ).filter("idx IS NULL OR item.b IS NOT NULL")
    return pairs.selectExpr(
        "* EXCEPT (item)",
        *(f"item.{end}.{axis} AS {end}{axis}" for end in "ab" for axis in axes),
    )


def make_lines(
    points: DataFrame, x: str, y: str, position: str = "idx", also: Sequence[str] = ()
) -> DataFrame:
    """Build one 3D line per route, collecting the columns in ``also`` into arrays aligned with ``geom``.

    A line's blocks are collected and sorted in parallel, and only concatenated in the final step.
    """
    point_expr = (
        f"struct({listed([position, f'struct({x} AS x, {y} AS y, z) AS geom', *also])})"
    )
    return (
        assign_blocks(points)
        .groupBy("relcislo", "_block")
        .agg(expr(f"sort_array(collect_list({point_expr})) AS points"))
        .groupBy("relcislo")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(_block, points))).points) AS points"
            )
        )
        .selectExpr(
            "relcislo", *(f"points.{name} AS {name}" for name in ("geom", *also))
        )
    )


def _explode_vertices(
    lines: DataFrame,
    keep_cols: Sequence[str],
    with_next: bool,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode lines into ``idx, item`` rows, where ``item`` is a vertex or a pair ``a, b`` of consecutive vertices.

    Lines are split into blocks first so that a very long line can be distributed across tasks.
    """
    block_size = BLOCK_ROWS.of(lines)
    fields = ["head AS _head", f"slice(geom, head + 1, {block_size}) AS a"]
    if with_next:
        fields.append(f"slice(geom, head + 2, {block_size}) AS b")
    block_starts = f"sequence(0, greatest(size(geom) - 1, 0), {block_size})"
    blocks = lines.selectExpr(
        *keep_cols,
        f"inline(transform({block_starts}, head -> struct({listed(fields)})))",
    )
    generator = "posexplode_outer" if keep_empty else "posexplode"
    items = "arrays_zip(a, b)" if with_next else "a"
    return (
        ensure_parallelism(blocks)
        .selectExpr("*", f"{generator}({items}) AS (_step, item)")
        .withColumn("idx", expr("_head + _step"))
        .drop("a", "b", "_head", "_step")
    )
