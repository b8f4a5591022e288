"""Compute exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.operators.sequences import add_running_sums
from trackbed.runtime import TASK_ROWS, broadcast_if_small, stage_with_metrics


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, *agg_exprs: str
) -> DataFrame:
    """Return each group's row count ``n``, the median of the non-null column ``value_col``, and any ``agg_exprs``.

    Spark's built-in median collects a group's values in one task, so it is only used for groups that fit
    in one. Larger groups are ranked with a distributed sort. ``df`` is read more than once.
    """
    keys = list(keys)
    other_aggs = exprs("count(1) AS n", *agg_exprs)
    median = expr(f"median({value_col}) AS {output_col}")
    group_sizes = df.groupBy(*keys).agg(expr("count(1) AS _size"))
    large_groups, metrics = stage_with_metrics(
        group_sizes.filter(f"_size > {TASK_ROWS.of(df)}")
    )
    if not metrics.count:
        return df.groupBy(*keys).agg(median, *other_aggs)
    large_groups = broadcast_if_small(large_groups, metrics.count)
    value_counts = (
        df.join(large_groups, keys).groupBy(*keys, "_size", value_col).count()
    )
    middle_values = add_running_sums(
        value_counts, [value_col], {"_through": "count"}, keys
    ).filter("_through >= (_size + 1) div 2 AND _through - count <= _size div 2")
    medians = middle_values.groupBy(*keys).agg(
        expr(f"avg({value_col}) AS {output_col}")
    )
    large_group_stats = (
        df.join(large_groups, keys, "semi")
        .groupBy(*keys)
        .agg(*other_aggs)
        .join(medians, keys)
    )
    return (
        df.join(large_groups, keys, "anti")
        .groupBy(*keys)
        .agg(median, *other_aggs)
        .unionByName(large_group_stats)
    )
