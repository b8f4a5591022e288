"""Small helpers for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Columns for ``agg`` and ``groupBy``, which take no SQL text."""
    return [expr(expression) for expression in expressions]


def alias_exprs(expressions: dict[str, str]) -> list[str]:
    """``expression AS name`` for each entry. In one ``selectExpr``, later ones may use earlier names."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def listed(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def double(value: float) -> str:
    """A double literal. Without the suffix, SQL would read ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def is_finite(value: str) -> str:
    """False for null, NaN and the infinities."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def first_violated_rule(rules: dict[str, str]) -> str:
    """The name of the first rule whose condition holds, or null."""
    return f"CASE {' '.join(f'WHEN {broken} THEN {rule!r}' for rule, broken in rules.items())} END"


def with_pushdown_barrier(*fields: str) -> str:
    """Select ``fields`` behind a generator.

    Catalyst pushes filters and inferred join conditions through projections by copying the
    projected expression into them. It stops at a generator, so a costly value is evaluated once.
    """
    return f"inline(array(struct({listed(fields)})))"
