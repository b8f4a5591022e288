"""Optimal piecewise linear segmentation of profiles of any length.

The dynamic programme runs backwards through a profile, but a vertex depends on later ones only up to a provable
horizon, and only on the differences of their costs. All blocks of a profile are therefore solved in parallel from an
initial estimate, and a block is recomputed only if the costs within its horizon have changed (Maleki et al., 2014).
The effect of the estimate decays quickly, so this usually converges in two passes. The converged result equals that
of a single sequential pass over the whole profile.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import exprs, listed
from trackbed.kernels import segmentation as kernels
from trackbed.runtime import BLOCK_ROWS, repartition_by_keys, stage, stage_with_metrics

_ARRAY_COLUMNS = ("x", "z", "drops", "slacks")
_INITIAL_COSTS_SQL = "array_repeat(0D, size(points))"


def find_optimal_sections(
    points: DataFrame, keys: Sequence[str], penalty: float
) -> DataFrame:
    """Return the sections of each profile's minimum-cost segmentation, as ``start, end`` vertex numbers.

    A profile is identified by ``keys`` and has vertices ``number, x, z`` with consecutive numbers and increasing x.
    A section costs ``penalty`` plus the sum of squared z residuals from the chord between its endpoints. Ties go to
    the segmentation whose first differing section ends earlier. A profile with a single vertex has no sections.
    """
    block_keys = [*keys, "block"]
    block_size = BLOCK_ROWS.of(points)
    blocks, metrics = stage_with_metrics(
        points.groupBy(*keys, expr(f"number div {block_size} AS block"))
        .agg(
            *exprs(
                "min(number) AS first",
                "sort_array(collect_list(struct(number, x, z))) AS points",
            )
        )
        .selectExpr(
            *block_keys,
            "first",
            "points.x",
            "points.z",
            *(f"{_INITIAL_COSTS_SQL} AS {name}" for name in ("drops", "slacks")),
        ),
        points="coalesce(sum(size(x)), 0)",
    )
    pending = blocks.selectExpr(*block_keys, "1L AS reach")
    num_tasks = metrics.points // block_size
    solved = stage(_solve_blocks(blocks, pending, block_keys, penalty, num_tasks))
    while True:
        pending, metrics = stage_with_metrics(_find_stale_blocks(solved, keys))
        if not metrics.count:
            return _trace_sections(solved, keys)
        unchanged = solved.join(pending, block_keys, "anti").withColumn(
            "kept", expr("bigint(size(x))")
        )
        solved = stage(
            _solve_blocks(
                solved, pending, block_keys, penalty, metrics.count
            ).unionByName(unchanged)
        )


def _solve_blocks(
    blocks: DataFrame,
    pending: DataFrame,
    block_keys: list[str],
    penalty: float,
    num_tasks: int,
) -> DataFrame:
    """Solve each ``pending`` block with a lookahead of ``reach`` blocks."""
    lookahead_expr = "explode(sequence(block, block + reach)) AS block"
    dependencies = pending.selectExpr(
        "* EXCEPT (block)", "block AS viewer", lookahead_expr
    )
    solver_inputs = (
        blocks.select(*block_keys, "first", *_ARRAY_COLUMNS)
        .join(dependencies, block_keys)
        .withColumn("block", col("viewer"))
    )
    solver_args = listed(f"flatten(parts.{name}) AS {name}" for name in _ARRAY_COLUMNS)
    solve_udf = arrow_udf(
        kernels.make_batch_solver(penalty), from_arrow_type(kernels.SOLUTION_TYPE)
    ).asNondeterministic()
    return (
        repartition_by_keys(solver_inputs, block_keys, num_tasks)
        .groupBy(*block_keys, "reach")
        .agg(
            expr(
                f"sort_array(collect_list(struct(first, {listed(_ARRAY_COLUMNS)}))) AS parts"
            )
        )
        .withColumn(
            "solution",
            solve_udf(expr(f"struct({solver_args}, size(parts[0].x) AS own)")),
        )
        .selectExpr(
            *block_keys,
            "reach",
            *(f"parts[0].{name} AS {name}" for name in ("first", "x", "z")),
            "solution.*",
        )
    )


def _find_stale_blocks(solved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the blocks whose horizon contains a changed cost or exceeds their ``reach``, which is then doubled."""
    later_blocks_window = f"PARTITION BY {listed(keys)} ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    lookahead_end = f"(block + reach + 1) * {BLOCK_ROWS.of(solved)}"
    return (
        solved.selectExpr(
            *keys, "block", "reach", "first", "first + size(x) AS stop", "needs", "kept"
        )
        .selectExpr(
            "*",
            f"min(nullif(first + kept, stop)) OVER ({later_blocks_window}) < stop + needs AS is_changed",
            f"least(stop + needs, coalesce(max(stop) OVER ({later_blocks_window}), 0)) > {lookahead_end} AS is_short",
        )
        .where("is_changed OR is_short")
        .selectExpr(*keys, "block", "IF(is_short, 2 * reach, reach) AS reach")
    )


def _trace_sections(solved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reconstruct each profile's optimal path, first across blocks via their few entry vertices, then within blocks."""
    block_keys = [*keys, "block"]
    block_size = BLOCK_ROWS.of(solved)
    profile_starts = solved.groupBy(*keys).agg(expr("min(first) AS entry"))
    candidate_entries = profile_starts.union(
        solved.selectExpr(
            *keys, "explode(transform(array_distinct(exits), at -> first + at))"
        )
    )
    extend_path_expr = (
        "IF(hop.entry = element_at(path, -1), concat(path, array(hop.exit)), path)"
    )
    path_entries = (
        candidate_entries.distinct()
        .selectExpr("*", f"entry div {block_size} AS block")
        .join(solved, block_keys)
        .where("entry < first + size(x)")
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(entry, first + exits[int(entry - first)] AS exit))) AS hops"
            )
        )
        .selectExpr(
            *keys,
            f"explode(aggregate(hops, array(hops[0].entry), (path, hop) -> {extend_path_expr})) AS entry",
        )
    )
    return (
        path_entries.selectExpr("*", f"entry div {block_size} AS block")
        .join(solved, block_keys)
        .where("entry < first + size(x)")
        .withColumn(
            "starts",
            apply_arrow_udf(
                kernels.walk,
                pa.list_(pa.int32()),
                "struct(entry - first AS entry, ends)",
            ),
        )
        .selectExpr(
            *keys,
            "inline(transform(starts, at -> struct(first + at AS start, first + ends[at] AS end)))",
        )
        .join(
            solved.groupBy(*keys).agg(expr("max(first + size(x)) AS stop")), list(keys)
        )
        .where("end < stop")
        .drop("stop")
    )
