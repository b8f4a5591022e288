"""Slope-limited envelopes: the highest curve along a line, subject to an upper bound and a maximum rate of change.

The sequential algorithm uses one forward and one backward sweep. With prefix sums of the allowed changes, each
sweep becomes a running minimum. Blocks of a line compute these in parallel and exchange only two values each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackbed.functions.sql import exprs, listed
from trackbed.operators.sequences import ROUTE_KEY, assign_blocks, add_line_sums
from trackbed.runtime import stage_join_side


def with_slope_limited_envelope(
    points: DataFrame,
    upper_bound: str,
    max_increase: str,
    max_decrease: str,
    output_col: str,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add ``output_col``: the highest value that respects ``upper_bound`` and the limits on change between points.

    ``max_increase`` and ``max_decrease`` limit the change from the previous point and must be non-null and
    non-negative. A null upper bound means unbounded, and a line with no bounds gets nulls.
    With integers, the result is exact at any block size.
    """
    prefix_sums = assign_blocks(
        add_line_sums(points, {"_risen": max_increase, "_fallen": max_decrease})
    )
    block_keys = [*keys, "_block"]
    prefix_sums = prefix_sums.selectExpr(
        "*",
        f"({upper_bound}) - _risen AS _behind",
        f"({upper_bound}) + _fallen AS _ahead",
    )
    sweeps = {"_behind": "ASC", "_ahead": "DESC"}

    block_minima = prefix_sums.groupBy(*block_keys).agg(
        *exprs(*(f"min({sweep}) AS {sweep}" for sweep in sweeps))
    )
    carry_exprs = (
        f"min({sweep}) OVER (PARTITION BY {listed(keys)} ORDER BY _block {order} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carried{sweep}"
        for sweep, order in sweeps.items()
    )
    carried_minima = block_minima.selectExpr(*block_keys, *carry_exprs).filter(
        "coalesce(_carried_behind, _carried_ahead) IS NOT NULL"
    )
    forward_min, backward_min = (
        f"least(_carried{sweep}, min({sweep}) OVER (PARTITION BY {listed(block_keys)} ORDER BY idx {order}))"
        for sweep, order in sweeps.items()
    )
    return prefix_sums.join(
        stage_join_side(carried_minima), block_keys, "left"
    ).selectExpr(
        *points.drop("_block").columns,
        f"least({forward_min} + _risen, {backward_min} - _fallen) AS {output_col}",
    )
