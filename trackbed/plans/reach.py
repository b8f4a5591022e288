"""Find the routes a change may affect, using a multi-resolution spatial grid index.

A station or tile affects only the routes next to it. A way affects a route if it is at least as close to one of the
route's points as that point's nearest way. Each point is therefore indexed by the cells within that radius, in the
finest grid with a comparable cell size. The ``mark`` column is a cell key that packs the grid level and cell into
one integer.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from trackbed.functions.raster import FOOTPRINT_EXPRS
from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.grid import (
    CELL_COLUMNS,
    explode_segment_cells,
    explode_point_cells,
    explode_box_cells,
    with_cell,
)
from trackbed.operators.keys import KeyFilter
from trackbed.operators.lines import explode_segments
from trackbed.operators.reproject import to_wgs84
from trackbed.plans.routes import reproject_segments_to_wgs84
from trackbed.plans.stations import RADIUS_DEG
from trackbed.runtime import stage, stage_join_side, stage_with_metrics, union_all

# Cell sizes in degrees. Points too far from any way for the coarsest grid are indexed under GLOBAL_CELL_KEY.
GRID_CELL_SIZES_DEG = (2**-9, 2**-4, 2)
GLOBAL_CELL_KEY = -1


def route_marks(matched_points: DataFrame) -> DataFrame:
    """Return distinct ``relcislo, mark`` pairs for points ``relcislo, lon, lat`` with nearest-way distance ``dist``."""
    radius = f"greatest(coalesce(dist, double('inf')), {double(RADIUS_DEG)}) AS radius"
    levels = enumerate(pairwise(map(double, (0, *GRID_CELL_SIZES_DEG))))
    grids = listed(
        f"struct({level} AS grid, {finer_size} AS finer, {size} AS size)"
        for level, (finer_size, size) in levels
    )
    # Lengths are in cell units. Cell sizes are powers of two, so the division is exact.
    circle_exprs = (
        "lon / size AS x",
        "lat / size AS y",
        f"IF(radius <= size, radius, {double(RADIUS_DEG)}) / size AS reach",
    )
    circles = matched_points.selectExpr("relcislo", "lon", "lat", radius).selectExpr(
        "*", f"inline(array({grids}))"
    )
    cells = explode_point_cells(
        circles.filter("radius > finer").selectExpr("*", *circle_exprs), 1, "reach"
    )
    cell_keys_expr = f"explode(IF(radius > {GRID_CELL_SIZES_DEG[-1]}, array(mark, {GLOBAL_CELL_KEY}L), array(mark))) AS mark"
    return (
        cells.selectExpr("*", _cell_key_sql("grid"))
        .selectExpr("relcislo", cell_keys_expr)
        .distinct()
    )


def near_ways(marks: DataFrame, ways: DataFrame) -> DataFrame:
    """Return routes whose nearest way may be, or may have been, one of ``ways``."""
    segments = explode_segments(ways)
    cell_keys = [
        explode_segment_cells(segments, size).selectExpr(_cell_key_sql(level))
        for level, size in enumerate(GRID_CELL_SIZES_DEG)
    ]
    return union_all(
        _lookup_routes_by_cell(marks, keys)
        for keys in (*cell_keys, segments.selectExpr(f"{GLOBAL_CELL_KEY}L AS mark"))
    )


def near_stations(marks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return routes that may pass through any of the ``stations``."""
    return _lookup_routes_by_cell(
        marks,
        with_cell(stations, GRID_CELL_SIZES_DEG[0], "geom.x", "geom.y").selectExpr(
            _cell_key_sql(0)
        ),
    )


def near_tiles(marks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return routes that may intersect any of the fine ``tiles``."""
    corners = "stack(4, west, south, east, south, east, north, west, north) AS (x, y)"
    bbox_aggs = exprs(
        "min(lon) AS west", "min(lat) AS south", "max(lon) AS east", "max(lat) AS north"
    )
    bboxes = (
        to_wgs84(tiles.selectExpr("rid", *FOOTPRINT_EXPRS).selectExpr("rid", corners))
        .groupBy("rid")
        .agg(*bbox_aggs)
    )
    return _lookup_routes_by_cell(
        marks,
        explode_box_cells(bboxes, GRID_CELL_SIZES_DEG[0]).selectExpr(_cell_key_sql(0)),
    )


def find_candidate_ways(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ways with a speed limit that may be nearest to a position on ``lines``, without shuffling ``ways``.

    If any way intersects a position's cell, the nearest way is at most two cells away. Each route cell uses
    the finest grid in which this holds.
    """
    ways = ways.filter("maxspeed IS NOT NULL")
    way_segments = explode_segments(ways, "id")
    route_segments = reproject_segments_to_wgs84(explode_segments(lines))
    way_cells = union_all(
        explode_segment_cells(way_segments, size).selectExpr("id", _cell_key_sql(level))
        for level, size in enumerate(GRID_CELL_SIZES_DEG)
    )
    scales = listed(
        f"{level}, {int(size / GRID_CELL_SIZES_DEG[0])}"
        for level, size in enumerate(GRID_CELL_SIZES_DEG)
    )
    route_cells = stage(
        explode_segment_cells(route_segments, GRID_CELL_SIZES_DEG[0])
        .select(CELL_COLUMNS)
        .distinct()
        .selectExpr(
            "struct(*) AS cell",
            f"stack({len(GRID_CELL_SIZES_DEG)}, {scales}) AS (grid, scale)",
        )
        .selectExpr(
            "cell",
            "grid",
            *(f"floor(cell.{column} / scale) AS {column}" for column in CELL_COLUMNS),
            _cell_key_sql("grid"),
        )
    )
    occupied_cells = (
        way_cells.join(
            stage_join_side(route_cells.select("mark").distinct()), "mark", "semi"
        )
        .select("mark")
        .distinct()
    )
    finest_cells, metrics = stage_with_metrics(
        route_cells.join(
            stage_join_side(occupied_cells.selectExpr("*", "true AS is_occupied")),
            "mark",
            "left",
        )
        .groupBy("cell")
        .agg(*exprs("min(IF(is_occupied, struct(grid, cx, cy), NULL)) AS found")),
        unbounded="count_if(found IS NULL)",
    )
    if metrics.unbounded:
        return ways
    search_cells = explode_box_cells(
        finest_cells.select("found.*").toDF("grid", "x", "y"),
        1,
        "x - 2",
        "y - 2",
        "x + 2",
        "y + 2",
    )
    candidates = way_cells.join(
        stage_join_side(search_cells.selectExpr(_cell_key_sql("grid")).distinct()),
        "mark",
        "semi",
    )
    return KeyFilter(candidates.select("id")).pick(ways)


def _cell_key_sql(level: int | str) -> str:
    return f"({level} + 1L) * {1 << 56} + cx * {1 << 24} + cy AS mark"


def _lookup_routes_by_cell(marks: DataFrame, cell_keys: DataFrame) -> DataFrame:
    return KeyFilter(cell_keys).pick(marks).select("relcislo")
