"""Window functions and running sums over ordered groups of any size.

A standard window sends a whole group to one task. Here each group is split into blocks of consecutive
rows, identified by the ``_block`` column. Neighbour lookups use a few rows replicated from adjacent
blocks, and running sums are offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import distance
from trackbed.functions.sql import exprs, listed
from trackbed.runtime import (
    BLOCK_ROWS,
    TASK_ROWS,
    broadcast_if_small,
    stage,
    stage_with_metrics,
)

SumExpressions = dict[str, str]

ROUTE_KEY = ("relcislo",)

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def assign_blocks(points: DataFrame) -> DataFrame:
    """Derive ``_block`` from ``idx``, keeping any ``_block`` from an earlier window so its shuffle can be reused."""
    if "_block" in points.columns:
        return points
    return points.selectExpr("*", f"idx div {BLOCK_ROWS.of(points)} AS _block")


def apply_bounded_window(
    points: DataFrame,
    window_func: Callable[[DataFrame, str], DataFrame],
    before: int = 0,
    after: int = 0,
    position: str = "idx",
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Apply window functions along each line, looking at most ``before`` positions back and ``after`` ahead.

    ``window_func`` receives the DataFrame and the SQL window specification to use.
    """
    block_size = BLOCK_ROWS.of(points)
    blocks_expr = f"sequence(greatest({position} - {after}, 0) div {block_size}, ({position} + {before}) div {block_size})"
    padded = points.withColumn("_block", expr(f"explode({blocks_expr})"))
    windowed = window_func(
        padded, f"PARTITION BY {listed(keys)}, _block ORDER BY {position}"
    )
    return windowed.filter(f"_block = {position} div {block_size}")


def add_line_sums(
    points: DataFrame,
    running: SumExpressions,
    totals: SumExpressions | None = None,
    order: str = "idx",
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add sums along each line: ``running`` up to and including the current row, ``totals`` over the whole line.

    The result is staged. ``order`` must begin with ``idx``.
    """
    totals = totals or {}
    partial_sums = _sum_in_blocks(assign_blocks(points), keys, order, running, totals)
    partial_sums, metrics = stage_with_metrics(partial_sums, last_block="max(_block)")
    return (
        _add_block_offsets(partial_sums, keys, running, totals)
        if metrics.last_block
        else partial_sums
    ).drop("_block")


def add_running_sums(
    df: DataFrame,
    order: Sequence[str],
    running: SumExpressions,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running sums in an arbitrary ``order``, per group of ``keys`` or over the whole table."""
    df, metrics = stage_with_metrics(df)
    num_partitions = max(1, ceil(metrics.count / TASK_ROWS.of(df)))
    with_blocks = df.repartitionByRange(num_partitions, *keys, *order).selectExpr(
        "*", "spark_partition_id() AS _block"
    )
    partial_sums = _sum_in_blocks(with_blocks, keys, listed(order), running, {})
    return (
        _add_block_offsets(stage(partial_sums), keys, running, {})
        if num_partitions > 1
        else partial_sums
    ).drop("_block")


def add_running_max(
    df: DataFrame, key: str, order: str, value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running maximum of ``value_expr`` per ``key``, by the integer ``order``."""
    with_blocks = df.selectExpr(
        "*", f"{order} div {BLOCK_ROWS.of(df)} AS _block"
    ).fillna({"_block": -(2**62)})
    block_maxima = with_blocks.groupBy(key, "_block").agg(
        expr(f"max({value_expr}) AS _top")
    )
    block_maxima = block_maxima.selectExpr(
        key,
        "_block",
        f"max(_top) OVER (PARTITION BY {key} ORDER BY _block {_PRECEDING_FRAME}) AS _top",
    )
    partial_max_expr = (
        f"max({value_expr}) OVER (PARTITION BY {key}, _block ORDER BY {order})"
    )
    return with_blocks.join(block_maxima, [key, "_block"]).selectExpr(
        *df.columns, f"greatest(_top, {partial_max_expr}) AS {output_col}"
    )


def assign_ids(
    df: DataFrame, order: Sequence[str], id_col: str, after: int = 0, span: str = "1"
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``; each row reserves ``span`` ids and gets the first."""
    numbered = add_running_sums(df, order, {id_col: span})
    return numbered.withColumn(id_col, expr(f"{after} + {id_col} - ({span}) + 1"))


def stretches(
    points: DataFrame, label_col: str, *agg_exprs: str, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Return one row per run of consecutive points of a line with the same non-null ``label_col`` (gaps and islands).

    ``agg_exprs`` may use ``step_m``, the planar distance from the previous point in the run.
    """

    def compare_with_previous(df: DataFrame, window: str) -> DataFrame:
        lag_exprs = (
            f"lag({name}) OVER ({window}) AS _last_{name}"
            for name in ("idx", label_col, "x", "y")
        )
        return df.selectExpr("*", *lag_exprs).selectExpr(
            *df.columns,
            f"_last_idx <=> idx - 1 AND _last_{label_col} <=> {label_col} AS _continues",
            f"IF(_continues, {distance('_last_x', '_last_y', 'x', 'y')}, 0D) AS step_m",
        )

    flagged_points = apply_bounded_window(
        points.filter(f"{label_col} IS NOT NULL"),
        compare_with_previous,
        before=1,
        keys=keys,
    )
    return (
        add_line_sums(flagged_points, {"_stretch": "int(NOT _continues)"}, keys=keys)
        .groupBy(*keys, "_stretch", label_col)
        .agg(*exprs("min(idx) AS start_order", "max(idx) AS end_order", *agg_exprs))
        .drop("_stretch")
    )


def aggregate_run_ranges(
    points: DataFrame,
    run_start_expr: str,
    *label_cols: str,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Return ``start_order`` and ``end_order`` for each run of a line, grouped by ``label_cols``.

    ``run_start_expr`` is 1 where a run begins. Points are pre-aggregated within their blocks, so only
    the ranges are staged, and they are shuffled only if a line has multiple blocks.
    """
    numbered = _sum_in_blocks(
        assign_blocks(points), keys, "idx", {"_run": run_start_expr}, {}
    )
    agg_exprs = exprs(
        "min(idx) AS start_order",
        "max(idx) AS end_order",
        f"sum({run_start_expr}) AS _starts",
    )
    ranges = numbered.groupBy(*keys, "_block", "_run", *label_cols).agg(*agg_exprs)
    ranges, metrics = stage_with_metrics(ranges, last_block="max(_block)")
    if metrics.last_block:
        merge_exprs = exprs(
            "min(start_order) AS start_order", "max(end_order) AS end_order"
        )
        ranges = (
            _add_block_offsets(ranges, keys, {"_run": "_starts"}, {})
            .groupBy(*keys, "_run", *label_cols)
            .agg(*merge_exprs)
        )
    return ranges.selectExpr(*keys, "start_order", "end_order", *label_cols)


def _sum_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    running: SumExpressions,
    totals: SumExpressions,
) -> DataFrame:
    window = f"PARTITION BY {listed([*keys, '_block'])} ORDER BY {order}"
    return df.selectExpr(
        "*",
        *(
            f"sum({value}) OVER ({window} {_RUNNING_FRAME}) AS {name}"
            for name, value in running.items()
        ),
        *(
            f"sum({value}) OVER ({window} {_UNBOUNDED_FRAME}) AS {name}"
            for name, value in totals.items()
        ),
    )


def _add_block_offsets(
    partial_sums: DataFrame,
    keys: Sequence[str],
    running: SumExpressions,
    totals: SumExpressions,
) -> DataFrame:
    """Convert per-block sums to group-wide sums for multi-block groups, using a table with one row per block."""
    window = (
        f"PARTITION BY {listed(keys)} ORDER BY _block" if keys else "ORDER BY _block"
    )
    sum_exprs = {**running, **totals}
    block_offsets, metrics = stage_with_metrics(
        partial_sums.groupBy(*keys, "_block")
        .agg(*exprs(*(f"sum({value}) AS {name}" for name, value in sum_exprs.items())))
        .selectExpr(
            *keys,
            "_block",
            *(
                f"sum({name}) OVER ({window} {_PRECEDING_FRAME}) AS _carried{name}"
                for name in running
            ),
            *(
                f"sum({name}) OVER ({window} {_UNBOUNDED_FRAME}) AS _carried{name}"
                for name in totals
            ),
            f"count(1) OVER ({window} {_UNBOUNDED_FRAME}) AS _blocks",
        )
        .filter("_blocks > 1")
    )
    return (
        partial_sums.join(
            broadcast_if_small(block_offsets, metrics.count), [*keys, "_block"], "left"
        )
        .withColumns(
            {name: expr(f"{name} + coalesce(_carried{name}, 0)") for name in running}
        )
        .withColumns(
            {name: expr(f"coalesce(_carried{name}, {name})") for name in totals}
        )
        .selectExpr(*partial_sums.columns)
    )
