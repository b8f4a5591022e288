"""Helpers for comparing results as multisets of rows, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from math import isclose

import pyarrow as pa

# Columns in degrees use a tighter tolerance than those in metres.
_DEGREE_COLUMN_MARKERS = ("lon", "lat", "_deg")


def rows_of(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples (nulls first), optionally selecting the given SQL expressions."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: pa.Table, expected: list[tuple]) -> None:
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]
    sort_columns = sorted(range(len(float_mask)), key=float_mask.__getitem__)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
        )

    for actual_row, expected_row in zip(
        sort_rows(rows_of(actual)), sort_rows(expected)
    ):
        for name, is_float, a, b in zip(
            actual.column_names, float_mask, actual_row, expected_row, strict=True
        ):
            if is_float and None not in (a, b):
                tolerance = 1e-10 if name.endswith(_DEGREE_COLUMN_MARKERS) else 1e-6
                assert isclose(
                    a, b, rel_tol=1e-12, abs_tol=tolerance
                ), f"{name}: {actual_row} is not {expected_row}"
            else:
                assert a == b, f"{name}: {actual_row} is not {expected_row}"
    assert actual.num_rows == len(expected)
