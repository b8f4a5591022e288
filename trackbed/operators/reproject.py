"""Reprojection of coordinate columns, entirely in generated JVM code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions import crs
from trackbed.functions.sql import with_pushdown_barrier, alias_exprs

CoordinateColumns = tuple[str, str]


def to_wgs84(
    df: DataFrame,
    source: CoordinateColumns = ("x", "y"),
    target: CoordinateColumns = ("lon", "lat"),
    datum_shift: crs.Helmert = crs.NATIONAL_TO_WGS84,
) -> DataFrame:
    """Reproject from the national grid (EPSG:5514) to WGS84 degrees."""
    return _transform_coordinates(df, crs.krovak_to_wgs84(datum_shift), source, target)


def to_krovak(
    df: DataFrame,
    source: CoordinateColumns = ("lon", "lat"),
    target: CoordinateColumns = ("x", "y"),
    datum_shift: crs.Helmert = crs.NATIONAL_TO_WGS84,
) -> DataFrame:
    """Reproject from WGS84 degrees to the national grid (EPSG:5514)."""
    return _transform_coordinates(df, crs.wgs84_to_krovak(datum_shift), source, target)


def to_laea(
    df: DataFrame,
    source: CoordinateColumns = ("lon", "lat"),
    target: CoordinateColumns = ("x", "y"),
    flip: bool = False,
) -> DataFrame:
    """Reproject from WGS84 degrees to the European equal-area grid (EPSG:3035); ``flip`` puts the northing first."""
    return _transform_coordinates(
        df, crs.wgs84_to_laea(), source, (target[1], target[0]) if flip else target
    )


def _transform_coordinates(
    df: DataFrame,
    formula: crs.Formula,
    source: CoordinateColumns,
    target: CoordinateColumns,
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name not in target]
    transform_exprs = alias_exprs({"_x": source[0], "_y": source[1], **formula})
    return df.selectExpr(*passthrough_cols, *transform_exprs).selectExpr(
        *passthrough_cols,
        with_pushdown_barrier(f"_to_x AS {target[0]}", f"_to_y AS {target[1]}"),
    )
