"""Arrow UDF wrapper for small scalar Python functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from trackbed.kernels.arrays import vectorize


def apply_arrow_udf(
    function: Callable, return_type: pa.DataType, input_expr: str
) -> Column:
    """Apply ``function`` to a SQL expression in Arrow batches.

    The UDF is marked non-deterministic only to prevent Catalyst from evaluating it twice.
    """
    udf = arrow_udf(vectorize(function, return_type), from_arrow_type(return_type))
    return udf.asNondeterministic()(expr(input_expr))
