"""Statistics for lidar points ``sheet_id, seq, x, y, z``, where a height of 0 marks a missing value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.grid import CELL_COLUMNS, with_cell
from trackbed.operators.gridding import CELL_M
from trackbed.operators.lines import vertices
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.medians import exact_medians
from trackbed.operators.proximity import join_points_within_radius
from trackbed.runtime import stage, stage_join_side

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

# A point is an outlier if it deviates from its block's median height by more than this, given enough points there.
OUTLIER_M = 10
OUTLIER_BLOCK_M = 25
OUTLIER_BLOCK_POINTS = 5

TRACK_RADIUS_M = 5.0

_HAS_HEIGHT = "z <> 0"


def compute_sheet_stats(points: DataFrame) -> DataFrame:
    """Compute counts, extent, height statistics and density per sheet. Only ``n_rows`` includes duplicate rows."""
    aggs = exprs(
        "sum(count) AS n_rows",
        "count(1) AS n_points",
        "count_if(z = 0) AS n_zero",
        *(f"{agg}({axis}) AS {agg}_{axis}" for axis in "xy" for agg in ("min", "max")),
        "min(nullif(z, 0D)) AS min_z",
        "max(nullif(z, 0D)) AS max_z",
        "avg(nullif(z, 0D)) AS mean_z",
        "try_divide(count(1), (max(x) - min(x)) * (max(y) - min(y))) AS points_per_m2",
    )
    return (
        points.groupBy("sheet_id", "seq", "x", "y", "z")
        .count()
        .groupBy("sheet_id")
        .agg(*aggs)
    )


def compute_height_quantiles(points: DataFrame) -> DataFrame:
    """Compute approximate height percentiles per sheet and across all sheets (null ``sheet_id``)."""
    fractions = listed(double(pct / 100) for pct in PERCENTILES)
    aggs = exprs(
        "count(1) AS n",
        f"approx_percentile(z, array({fractions}), {QUANTILE_ACCURACY}) AS heights",
    )
    valid_points = points.filter(_HAS_HEIGHT)
    return (
        valid_points.groupBy("sheet_id")
        .agg(*aggs)
        .unionByName(valid_points.agg(*aggs), allowMissingColumns=True)
        .selectExpr(
            "sheet_id",
            "n",
            f"inline(arrays_zip(array{PERCENTILES}, heights)) AS (pct, z)",
        )
        .selectExpr("sheet_id", "pct", "n", "z")
    )


def build_coverage_sketches(points: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the cells each sheet covers, on a grid shared by all sheets."""
    aggs = exprs(
        "count(1) AS n_rows",
        f"hll_sketch_agg(xxhash64(cx, cy), {SKETCH_BITS}) AS sketch",
    )
    return with_cell(points.filter(_HAS_HEIGHT), CELL_M).groupBy("sheet_id").agg(*aggs)


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct covered cells per sheet and across all sheets (null ``sheet_id``)."""
    merged_sketches = sketches.rollup("sheet_id").agg(
        *exprs("sum(n_rows) AS n_rows", "hll_union_agg(sketch) AS sketch")
    )
    # A self-union makes the estimate independent of update order, so the same cells always give the same estimate.
    return merged_sketches.selectExpr(
        "sheet_id",
        "n_rows",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_cells",
    )


def find_outliers(points: DataFrame) -> DataFrame:
    """Return points that deviate from their block's median height by more than ``OUTLIER_M``.

    Only blocks whose height range exceeds the threshold can contain outliers. A cheap aggregation finds
    those blocks, so points in all other blocks are never shuffled.
    """
    block_key = ["sheet_id", *CELL_COLUMNS]
    binned_points = with_cell(points.filter(_HAS_HEIGHT), OUTLIER_BLOCK_M).selectExpr(
        *block_key, "seq", "z"
    )
    is_candidate = expr(
        f"count(1) >= {OUTLIER_BLOCK_POINTS} AND max(z) - min(z) > {OUTLIER_M} AS uneven"
    )
    candidate_blocks = stage_join_side(
        binned_points.groupBy(*block_key).agg(is_candidate).filter("uneven")
    )
    candidate_points = stage(
        binned_points.join(candidate_blocks, block_key, "semi").distinct()
    )
    medians = exact_medians(candidate_points, block_key, "z", "median_z").filter(
        f"n >= {OUTLIER_BLOCK_POINTS}"
    )
    return (
        GroupLookup(medians.withColumnRenamed("n", "size"), block_key)
        .join(candidate_points, salt="seq")
        .filter(f"abs(z - median_z) > {OUTLIER_M}")
        .selectExpr("sheet_id", "seq", "z", "median_z")
    )


def compute_track_heights(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count, minimum height and median height of the points around each track vertex.

    Vertices at the same position, such as on shared track, are deduplicated before the spatial join.
    """
    position_key = ["vertex_x", "vertex_y"]
    track_vertices = vertices(lines, "relcislo").selectExpr(
        "relcislo", "idx", "x AS vertex_x", "y AS vertex_y"
    )
    positions = track_vertices.selectExpr(*position_key).distinct()
    nearby_points = join_points_within_radius(
        points.filter(_HAS_HEIGHT),
        ("x", "y"),
        positions,
        ("vertex_x", "vertex_y"),
        TRACK_RADIUS_M,
    )
    heights = stage(
        nearby_points.selectExpr(*position_key, "sheet_id", "seq", "z")
        .distinct()
        .drop("sheet_id", "seq")
    )
    medians = stage_join_side(
        exact_medians(heights, position_key, "z", "median_z", "min(z) AS min_z")
    )
    return track_vertices.join(medians, position_key).selectExpr(
        "relcislo", "idx", "n AS n_points", "min_z", "median_z"
    )
