"""Relational key and constraint enforcement, implemented as DataFrame operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs, first_violated_rule, listed
from trackbed.runtime import Limit, stage_join_side

# Maximum number of keys to inline in an IN predicate.
LISTED_KEYS = Limit("spark.trackbed.listedKeys", 4096)


class KeyFilter:
    """Filter large tables by a set of integer or string keys, avoiding a shuffle of those tables.

    A small single-column key set becomes a pushed-down predicate, so Parquet statistics can skip
    pages in a table sorted by that column. Other key sets are counted and applied with a semi join.
    """

    def __init__(self, keys: DataFrame):
        keys, max_keys = keys.dropna().distinct(), LISTED_KEYS.of(keys)
        self.columns, self._filter = keys.columns, None
        if (
            len(self.columns) == 1
            and len(values := keys.limit(max_keys + 1).toArrow()[0].to_pylist())
            <= max_keys
        ):
            literals = (
                (
                    f"string(X'{key.encode().hex()}')"
                    if isinstance(key, str)
                    else f"{key}L"
                )
                for key in values
            )
            self._filter = (
                f"{self.columns[0]} IN ({listed(literals)})" if values else "false"
            )
        else:
            self._keys = stage_join_side(keys)

    def pick(self, df: DataFrame) -> DataFrame:
        if self._filter:
            return df.filter(self._filter)
        return df.join(self._keys, self.columns, "semi").selectExpr(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``. Spark applies the limit map-side first, so hot keys are safe."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by}) AS _rank",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def select_rows_to_insert(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first incoming row for each new key, like ``INSERT ... ON CONFLICT DO NOTHING``."""
    return first_per_key(incoming, [key], order_by).join(
        existing.selectExpr(key), key, "anti"
    )


def select_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[str],
    earliest: bool,
) -> DataFrame:
    """Return the earliest or latest incoming row per key, unless the existing row ties with or outranks it.

    An existing row with nulls in ``order_by`` sorts earliest. Applying the result batch by batch
    gives the same final rows regardless of how the batches are split, ordered or replayed.
    """
    direction, comparison = ("ASC", "<=") if earliest else ("DESC", ">=")
    deduplicated = first_per_key(
        incoming, [key], listed(f"{name} {direction}" for name in order_by)
    ).alias("new")
    old, new = (
        f"struct({listed(f'{side}.{name}' for name in order_by)})"
        for side in ("held", "new")
    )
    return deduplicated.join(
        existing.alias("held"),
        expr(f"held.{key} = new.{key} AND {old} {comparison} {new}"),
        "anti",
    )


def with_key_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key is in ``keys``, which must be distinct."""
    flagged = df.join(keys.selectExpr("*", f"true AS {flag_col}"), keys.columns, "left")
    return flagged.selectExpr(*df.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def with_rejection_reason(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``reason``: the name of the first rule whose condition is true, or null for a valid row."""
    return df.selectExpr("*", f"{first_violated_rule(rules)} AS reason")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return keys that occur more than once, with their row count ``n``."""
    return df.groupBy(*keys).agg(*exprs("count(1) AS n", *agg_exprs)).filter("n > 1")


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign ``key`` has no matching parent."""
    return children.filter(f"{key} IS NOT NULL").join(
        parents.selectExpr(key), key, "anti"
    )


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if there are no rows."""
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]
