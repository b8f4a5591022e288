"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs, listed
from trackbed.operators.keys import KeyFilter
from trackbed.runtime import (
    TASK_ROWS,
    broadcast_if_small,
    can_broadcast,
    repartition_by_keys,
    stage,
    stage_with_metrics,
)

# Number of pairs a task can generate and discard for the cost of holding one row.
_PAIRS_PER_ROW = 10
# Salt buckets are hash partitioned, so each must be smaller than a task for the load to balance.
_SALTS_PER_TASK = 4


class GroupLookup:
    """A staged lookup table with one row per group and the group's row count in ``size``."""

    def __init__(self, groups: DataFrame, keys: Sequence[str], **metrics: str):
        self.keys = list(keys)
        self._most = TASK_ROWS.of(groups)
        self.groups, self.seen = stage_with_metrics(
            groups, hot=f"count_if(size > {self._most})", **metrics
        )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> GroupLookup:
        """Build a lookup by aggregating ``rows`` by ``keys``."""
        return cls(
            rows.groupBy(*keys).agg(*exprs("count(1) AS size", *agg_exprs)), keys
        )

    def join(self, rows: DataFrame, salt: str) -> DataFrame:
        """Join each row to its group, broadcasting the lookup table if it is small enough."""
        if can_broadcast(rows, self.seen.count):
            return rows.join(self.groups.hint("broadcast"), self.keys)
        return self.shuffle_join(rows, salt)

    def shuffle_join(self, rows: DataFrame, salt: str) -> DataFrame:
        """Sort-merge join each row to its group, splitting hot keys by ``salt``."""
        if not self.seen.hot:
            return rows.join(self.groups.hint("merge"), self.keys)
        groups = self.groups.selectExpr("*", f"ceil(size / {self._most}) AS _shares")
        hot_keys = broadcast_if_small(
            groups.filter("_shares > 1").selectExpr(*self.keys, "_shares"),
            self.seen.hot,
        )
        salted = rows.join(hot_keys, self.keys, "left").selectExpr(
            "* EXCEPT (_shares)", f"pmod(hash({salt}), coalesce(_shares, 1)) AS _share"
        )
        replicated = groups.selectExpr(
            "* EXCEPT (_shares)", "explode(sequence(0L, _shares - 1)) AS _share"
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_share"]).drop(
            "_share"
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_small: bool,
    how: str = "inner",
    condition: str = "true",
    is_stored: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` with an additional ``condition``, balancing the generated pairs across tasks.

    ``right`` is broadcast if the caller has counted it and sets ``is_small``. Otherwise it is prefiltered to matching
    keys before the shuffle, and each key is salted according to its pair count. Set ``is_stored`` if ``right`` is
    backed by a table or checkpoint: it is then read twice, which is cheaper than staging a copy.
    """
    return skew_join_with_salt(
        left, right, keys, is_small, how, condition, is_stored
    ).drop("_share")


def skew_join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_small: bool,
    how: str,
    condition: str,
    is_stored: bool,
) -> DataFrame:
    """Join like ``skew_join``, but keep the salt column ``_share`` (absent if ``right`` is broadcast).

    All pairs for a ``left`` row have the same salt, so grouping by the keys and the salt needs no further shuffle.
    """
    if is_small:
        right = right.hint("broadcast")
    else:
        left, right = _salt_hot_keys(left, right, list(keys), is_stored)
        keys, right = [*keys, "_share"], right.hint("merge")
    key_aliases = {key: f"_partner{key}" for key in keys}
    keys_equal = " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        expr(f"{keys_equal} AND ({condition})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], is_stored: bool
) -> tuple[DataFrame, DataFrame]:
    """Add the salt ``_share`` to both sides, hashing a hot key's ``left`` rows into buckets and replicating its ``right`` rows."""
    key_counts, key_metrics = stage_with_metrics(left.groupBy(*keys).count())
    if not is_stored:
        right = stage(KeyFilter(key_counts.select(*keys)).pick(right))
    elif can_broadcast(key_counts, key_metrics.count):
        # With too many keys to broadcast, prefiltering would require the same shuffle it is meant to reduce.
        right = KeyFilter(key_counts.select(*keys)).pick(right)
    tasks_expr = (
        f"count * greatest(partners / {_PAIRS_PER_ROW}, 1) / {TASK_ROWS.of(left)}"
    )
    key_stats = key_counts.join(
        right.groupBy(*keys).agg(expr("count(1) AS partners")), keys, "left"
    )
    num_salts_expr = (
        f"IF(tasks > 1, least(count, ceil({_SALTS_PER_TASK} * tasks)), 1) AS _shares"
    )
    key_stats, metrics = stage_with_metrics(
        key_stats.selectExpr(*keys, f"{tasks_expr} AS tasks", num_salts_expr),
        hot="count_if(_shares > 1)",
        tasks="coalesce(ceil(sum(tasks)), 0)",
    )
    hot_keys = broadcast_if_small(
        key_stats.filter("_shares > 1").drop("tasks"), metrics.hot
    )
    salt_expr = f"pmod(hash({listed(left.columns)}), coalesce(_shares, 1)) AS _share"
    replicate_expr = "explode(sequence(0L, coalesce(_shares, 1) - 1)) AS _share"
    left = left.join(hot_keys, keys, "left").selectExpr(*left.columns, salt_expr)
    return repartition_by_keys(left, [*keys, "_share"], metrics.tasks), right.join(
        hot_keys, keys, "left"
    ).selectExpr(*right.columns, replicate_expr)
