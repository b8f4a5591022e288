"""Merge separate line pieces into a single line.

All of a route's pieces are in one row, so no shuffle is needed. The Python UDFs receive only
the endpoints and return the piece order; the vertices stay in the JVM.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import is_finite
from trackbed.kernels import pieces as kernels

_MERGE_RESULT_TYPE = pa.struct({"status": pa.string(), "chain": pa.list_(pa.int32())})
_SNAP_RESULT_TYPE = pa.struct(
    [
        *_MERGE_RESULT_TYPE,
        ("status_before", pa.string()),
        ("targets", pa.list_(pa.float64())),
        ("n_moved", pa.int32()),
    ]
)

_IS_VALID_POINT = " AND ".join(is_finite(f"p.{axis}") for axis in "xyz")
_IS_VALID_GEOMETRY = f"size(geom) > 0 AND forall(geom, piece -> size(piece) > 1 AND forall(piece, p -> {_IS_VALID_POINT}))"
_ENDPOINTS = (
    "flatten(transform(geom, piece ->"
    " array(piece[0].x, piece[0].y, element_at(piece, -1).x, element_at(piece, -1).y)))"
)
_VALID_ENDPOINTS = f"IF({_IS_VALID_GEOMETRY}, {_ENDPOINTS}, NULL)"

_PIECE = "element_at(geom, abs(number))"
_ORIENTED_PIECE = f"slice(IF(number > 0, {_PIECE}, reverse({_PIECE})), IF(i = 0, 1, 2), size({_PIECE}))"
_MERGED_LINE = f"transform(flatten(transform(merge.chain, (number, i) -> {_ORIENTED_PIECE})), p -> struct(p.x, p.y, p.z))"


def merge_pieces(routes: DataFrame) -> DataFrame:
    """Merge the pieces in ``geom``, adding a ``status`` and, if it is 'merged', the 3D ``line``.

    Pieces connect where exactly two endpoints have equal x and y; otherwise the status is 'bad_geometry',
    'branch' or 'gap'. The line follows the direction of most pieces, with the first piece breaking ties.
    A shared endpoint keeps the elevation of the preceding piece, and a ring starts with the first piece.
    """
    ordered = routes.withColumn(
        "merge",
        apply_arrow_udf(kernels.order_pieces, _MERGE_RESULT_TYPE, _VALID_ENDPOINTS),
    )
    return ordered.selectExpr(
        "* EXCEPT (merge)", "merge.status", f"{_MERGED_LINE} AS line"
    )


def snap_and_merge_pieces(routes: DataFrame, tolerance: float) -> DataFrame:
    """Snap together endpoints within ``tolerance`` of each other, then merge the pieces.

    Adds the ``merge_pieces`` status before and after snapping (``status_before``, ``status_after``),
    the number of moved endpoints (``n_moved``) and the resulting ``line``.
    """
    snap = partial(kernels.snap_and_order, tolerance=tolerance)
    snapped = routes.withColumn(
        "merge", apply_arrow_udf(snap, _SNAP_RESULT_TYPE, _VALID_ENDPOINTS)
    )
    x, y = (f"merge.targets[4 * number + IF(i = 0, 0, 2) + {axis}]" for axis in (0, 1))
    point_expr = f"IF(i IN (0, size(piece) - 1), struct({x} AS x, {y} AS y, p.z AS z, p.m AS m), p)"
    snapped_geom = f"IF(merge.chain IS NULL, geom, transform(geom, (piece, number) -> transform(piece, (p, i) -> {point_expr})))"
    return snapped.selectExpr("* EXCEPT (geom)", f"{snapped_geom} AS geom").selectExpr(
        "* EXCEPT (merge)",
        "merge.status_before",
        "merge.status AS status_after",
        "merge.n_moved",
        f"{_MERGED_LINE} AS line",
    )


def count_connections(routes: DataFrame) -> DataFrame:
    """Add ``n_loose_ends``, ``n_junctions`` and ``n_pieces`` for the lines in ``geom``."""
    endpoints_expr = "sort_array(flatten(transform(geom, piece -> array(piece[0], element_at(piece, -1))))) AS ends"
    count_template = (
        "size(filter(ends, (tip, i) -> NOT get(ends, i - 1) <=> tip AND {} <=> tip))"
    )
    return (
        routes.selectExpr("*", endpoints_expr)
        .selectExpr(
            *routes.columns,
            f"{count_template.format('NOT get(ends, i + 1)')} AS n_loose_ends",
            f"{count_template.format('get(ends, i + 2)')} AS n_junctions",
        )
        .withColumn(
            "n_pieces", apply_arrow_udf(kernels.count_groups, pa.int32(), _ENDPOINTS)
        )
    )
