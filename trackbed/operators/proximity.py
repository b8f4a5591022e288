"""Spatial joins within a fixed planar distance (inclusive)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trackbed.functions.geometry import (
    is_near_segment,
    box_distance,
    distance,
    snap_to_segment,
)
from trackbed.functions.raster import BBOX_COLUMNS
from trackbed.functions.sql import with_pushdown_barrier, double, exprs
from trackbed.operators.grid import (
    CELL_COLUMNS,
    explode_segment_cells,
    explode_point_cells,
    with_cell,
)
from trackbed.operators.lookups import skew_join
from trackbed.runtime import (
    CELL_ROWS,
    broadcast_if_small,
    can_broadcast,
    stage,
    stage_with_metrics,
    union_all,
)

# A dense cell is split into 4 by 4 subcells, and a coarse cell covers 8 by 8 cells.
_SPLIT_FACTOR = 4
_COARSE_CELL_BITS = 3


def join_points_within_radius(
    large_df: DataFrame,
    large_coord_cols: tuple[str, str],
    small_df: DataFrame,
    small_coord_cols: tuple[str, str],
    radius: float,
) -> DataFrame:
    """Return all point pairs within ``radius``, with their ``dist``. Only ``small_df`` is replicated (four times)."""
    cell_size = 2 * radius
    pairs = _join_on_cell(
        with_cell(large_df, cell_size, *large_coord_cols),
        explode_point_cells(small_df, cell_size, double(radius), *small_coord_cols),
    )
    return pairs.selectExpr(
        "*", f"{distance(*large_coord_cols, *small_coord_cols)} AS dist"
    ).filter(f"dist <= {double(radius)}")


def join_segments_within_radius(
    points: DataFrame,
    coord_cols: tuple[str, str],
    segments: DataFrame,
    radius: float,
    cell_size: float,
) -> DataFrame:
    """Return all point-segment pairs within ``radius``, with their ``dist``."""
    return filter_within_radius(
        _join_on_cell(
            with_cell(points, cell_size, *coord_cols),
            explode_segment_cells(segments, cell_size, radius),
        ),
        coord_cols,
        radius,
    )


def filter_within_radius(
    pairs: DataFrame, coord_cols: tuple[str, str], radius: float
) -> DataFrame:
    """Filter point-segment pairs to those within ``radius`` and add their ``dist``."""
    return (
        pairs.filter(is_near_segment(*coord_cols, radius))
        .selectExpr("*", *snap_to_segment(*coord_cols))
        .selectExpr(*pairs.columns, with_pushdown_barrier("dist"))
        .filter(f"dist <= {double(radius)}")
    )


def link_lower_id_neighbours(points: DataFrame, radius: float) -> DataFrame:
    """Return edges ``id, near_id`` from points ``id, x, y`` to points with lower ids within ``radius``.

    The edges include each point's lowest-id neighbour and give the same connected components as
    the full set of pairs, without enumerating it. A dense cell is represented by its lowest-id
    point, and is subdivided where that point is not enough to determine connectivity.
    """
    cell_size = 2 * radius
    radius_expr = double(radius)
    is_neighbour = (
        f"near_id < id AND {distance('x', 'y', 'near_x', 'near_y')} <= {radius_expr}"
    )
    is_unresolved = (
        f"NOT ({is_neighbour} AND {distance(*BBOX_COLUMNS)} <= {radius_expr})"
    )
    candidates = points.selectExpr("id AS near_id", "x AS near_x", "y AS near_y")
    probes = explode_point_cells(points, cell_size, radius_expr)
    pair_dfs = []
    while True:
        candidates = with_cell(candidates, cell_size, "near_x", "near_y")
        dense_cells, metrics = stage_with_metrics(_crowded_cells(candidates))
        sparse_candidates = (
            candidates.join(dense_cells, CELL_COLUMNS, "anti")
            if metrics.count
            else candidates
        )
        pair_dfs.append(probes.join(sparse_candidates, CELL_COLUMNS))
        if not metrics.count:
            break
        dense_matches, metrics = stage_with_metrics(
            probes.join(
                broadcast_if_small(dense_cells, metrics.count), CELL_COLUMNS
            ).filter(f"near_id < id AND {box_distance('x', 'y')} <= {radius_expr}"),
            open=f"count_if({is_unresolved})",
        )
        pair_dfs.append(dense_matches)
        if not metrics.open:
            break
        cell_size /= _SPLIT_FACTOR
        subcell_exprs = (
            f"explode(sequence({col} * {_SPLIT_FACTOR}, {col} * {_SPLIT_FACTOR} + {_SPLIT_FACTOR - 1})) AS part_{col}"
            for col in CELL_COLUMNS
        )
        probes = (
            dense_matches.filter(is_unresolved)
            .selectExpr("id", "x", "y", *subcell_exprs)
            .toDF("id", "x", "y", *CELL_COLUMNS)
        )
        candidates = stage(
            candidates.join(dense_cells, CELL_COLUMNS, "semi").drop(*CELL_COLUMNS)
        )
    return union_all(
        pairs.filter(is_neighbour).selectExpr("id", "near_id") for pairs in pair_dfs
    )


def _join_on_cell(large_df: DataFrame, replicated_df: DataFrame) -> DataFrame:
    """Join on the grid cell. If a shuffle is needed, try to reduce it by pre-filtering ``large_df`` on coarse cells."""
    replicated_df, metrics = stage_with_metrics(replicated_df)
    if not can_broadcast(large_df, metrics.count):
        coarse_cell_expr = (
            f"xxhash64(cx >> {_COARSE_CELL_BITS}, cy >> {_COARSE_CELL_BITS})"
        )
        coarse_cells, coarse_metrics = stage_with_metrics(
            replicated_df.selectExpr(f"{coarse_cell_expr} AS district").distinct()
        )
        if can_broadcast(large_df, coarse_metrics.count):
            large_df = large_df.join(
                broadcast(coarse_cells), expr(f"{coarse_cell_expr} = district"), "semi"
            )
    return skew_join(
        large_df, replicated_df, CELL_COLUMNS, can_broadcast(large_df, metrics.count)
    ).drop(*CELL_COLUMNS)


def _crowded_cells(candidates: DataFrame) -> DataFrame:
    agg_exprs = exprs(
        "count(1) AS members",
        "min(near_id) AS near_id",
        "min_by(near_x, near_id) AS near_x",
        "min_by(near_y, near_id) AS near_y",
        "min(near_x) AS west",
        "min(near_y) AS south",
        "max(near_x) AS east",
        "max(near_y) AS north",
    )
    return (
        candidates.groupBy(*CELL_COLUMNS)
        .agg(*agg_exprs)
        .filter(f"members > {CELL_ROWS.of(candidates)}")
    )
