"""Route elevation: terrain sampling, smoothed profiles and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trackbed.functions.geometry import SEGMENT, distance
from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.lines import make_lines, explode_segments, vertices
from trackbed.operators.reproject import to_krovak, to_laea, to_wgs84
from trackbed.operators.segmentation import find_optimal_sections
from trackbed.operators.sequences import stretches, add_line_sums, apply_bounded_window
from trackbed.operators.tiles import (
    COARSE_CELL_M,
    FootprintIndex,
    sample_all_tiles,
    sample_first_tile,
)
from trackbed.runtime import run_concurrently

# Number of preceding points in a profile's trailing moving average.
FINE_SMOOTHING = 30
COARSE_SMOOTHING = 10

# A surveyed height is implausible if it is below the minimum or exceeds the maximum offset from the terrain.
MIN_TRACK_HEIGHT_M = 50
MAX_HEIGHT_OFFSET_M = 100

# Track this far above or below the terrain runs on an embankment or in a cutting.
EARTHWORK_THRESHOLD_M = 3
# Smaller height differences are floating-point noise from the moving average.
LEVEL_TOLERANCE_M = 1e-6
# Penalty per additional constant-gradient section: the required reduction in squared error, in square metres.
SECTION_COST = 1.0


def sample_fine_terrain(
    lines: DataFrame, tiles: DataFrame, how: str = "left"
) -> DataFrame:
    """Return vertices ``relcislo, idx, x, y, z`` with ``rid`` and ``terrain_z`` from the first covering fine tile."""
    return sample_first_tile(vertices(lines, "relcislo"), tiles, how=how)


def repair_heights(
    points: DataFrame, tiles: DataFrame, swap_axes: bool = False
) -> DataFrame:
    """Add ``repaired_z``, which falls back to the terrain height where ``z`` is implausible.

    Returns one row per point ``lon, lat, z`` and covering coarse tile.
    Set ``swap_axes`` for terrain stored with swapped axes.
    """
    coord_cols = ("easting", "northing")
    is_implausible = f"z < {MIN_TRACK_HEIGHT_M} OR coalesce(abs(z - terrain_z) > {MAX_HEIGHT_OFFSET_M}, false)"
    return sample_all_tiles(
        to_laea(points, target=coord_cols, flip=swap_axes), tiles, coord_cols
    ).selectExpr(
        f"* EXCEPT ({listed(coord_cols)})",
        f"{is_implausible} AS replaced",
        "IF(replaced, terrain_z, z) AS repaired_z",
    )


def build_fine_profile(lines: DataFrame, tiles: DataFrame) -> DataFrame:
    """Build a smoothed terrain profile from the stored vertices covered by a fine tile."""
    return smooth_heights(
        sample_fine_terrain(lines, tiles, "inner"),
        "x",
        "y",
        "terrain_z",
        FINE_SMOOTHING,
    )


def build_resampled_fine_profile(
    resampled_points: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Build a fine profile from resampled points, which stay in degrees and are reprojected only for the lookup."""
    samples = sample_first_tile(
        to_krovak(resampled_points.drop("z")), tiles, how="inner"
    )
    return smooth_heights(samples, "lon", "lat", "terrain_z", FINE_SMOOTHING)


def build_coarse_profile(
    lines: DataFrame, tiles: DataFrame, swap_axes: bool = False
) -> DataFrame:
    """Build a profile of repaired, smoothed heights with one row per stored vertex and covering coarse tile."""
    repaired = repair_heights(to_wgs84(vertices(lines, "relcislo")), tiles, swap_axes)
    return smooth_heights(repaired, "x", "y", "repaired_z", COARSE_SMOOTHING)


def build_resampled_coarse_profile(
    resampled_points: DataFrame, tiles: DataFrame, swap_axes: bool = False
) -> DataFrame:
    """Build a coarse profile from resampled points and their interpolated heights."""
    return smooth_heights(
        repair_heights(resampled_points, tiles, swap_axes),
        "lon",
        "lat",
        "repaired_z",
        COARSE_SMOOTHING,
    )


def smooth_heights(
    samples: DataFrame, x_col: str, y_col: str, height_col: str, preceding: int
) -> DataFrame:
    """Return a profile ``relcislo, sample_no, source_idx, x, y, z``, where z is a trailing average of ``height_col``.

    Null heights count towards the window size but not the average. Samples with a null average are dropped.
    """

    def add_moving_average(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr(
            "*", f"avg(height) OVER ({window} ROWS {preceding} PRECEDING) AS z"
        )

    heights = samples.selectExpr(
        "relcislo",
        "idx",
        "rid",
        f"{x_col} AS x",
        f"{y_col} AS y",
        f"{height_col} AS height",
    )
    numbered = add_line_sums(heights, {"sample_no": "1"}, order="idx, rid")
    return (
        apply_bounded_window(
            numbered, add_moving_average, before=preceding, position="sample_no"
        )
        .filter("z IS NOT NULL")
        .selectExpr(
            "relcislo", "sample_no", "idx AS source_idx", "x", "y", "z", "_block"
        )
    )


def build_profile_lines(profile: DataFrame) -> DataFrame:
    """Build one 3D line per route. ``source_idx`` maps each vertex to its source point."""
    return make_lines(profile, "x", "y", position="sample_no", also=["source_idx"])


def explode_profile_vertices(
    lines: DataFrame, x_col: str = "x", y_col: str = "y"
) -> DataFrame:
    """Explode the output of ``build_profile_lines`` into one row per vertex."""
    exploded = lines.selectExpr(
        "relcislo", "posexplode(arrays_zip(source_idx, geom)) AS (idx, vertex)"
    )
    return exploded.selectExpr(
        "relcislo",
        "idx",
        "vertex.source_idx",
        f"vertex.geom.x AS {x_col}",
        f"vertex.geom.y AS {y_col}",
        "vertex.geom.z",
    )


def routes_newly_covered(
    points: DataFrame, stored: DataFrame, added: DataFrame
) -> DataFrame:
    """Return routes with a vertex covered by an added fine tile but no stored tile. Only their profiles can change."""
    coord_cols = ("x", "y")
    covered_points = FootprintIndex(added).join(points, coord_cols, "semi")
    return (
        FootprintIndex(stored)
        .join(covered_points, coord_cols, "anti")
        .selectExpr("relcislo")
        .distinct()
    )


def fit_grade_sections(
    lines: DataFrame, tiles: DataFrame, section_cost: float = SECTION_COST
) -> DataFrame:
    """Compute each route's vertical alignment as the best piecewise linear fit to its fine profile.

    Positions are metres along the stored line. The fit restarts after each gap in the profile. Consecutive
    vertices at the same position are deduplicated, keeping the first.
    """

    def flag_gaps_and_duplicates(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"NOT lag(idx) OVER ({window}) <=> idx - 1 AS opens",
            f"lag(struct(x, y)) OVER ({window}) <=> struct(x, y) AS repeats",
        )

    segment_lengths = explode_segments(lines, "relcislo").selectExpr(
        "relcislo", "idx + 1 AS idx", f"{distance(*SEGMENT)} AS step_m"
    )
    profile, positions = run_concurrently(
        lines.sparkSession,
        lambda: build_fine_profile(lines, tiles),
        lambda: add_line_sums(segment_lengths, {"along_m": "step_m"}),
    )
    with_positions = profile.selectExpr("relcislo", "source_idx AS idx", *"xyz").join(
        positions, ["relcislo", "idx"], "left"
    )
    deduplicated = apply_bounded_window(
        with_positions, flag_gaps_and_duplicates, before=1
    ).filter("opens OR NOT repeats")
    points = add_line_sums(deduplicated, {"stretch": "int(opens)", "number": "1"})
    points = points.selectExpr(
        "relcislo", "stretch", "number", "idx", "coalesce(along_m, 0) AS x", "z"
    )
    sections = find_optimal_sections(points, ["relcislo", "stretch"], section_cost)
    for endpoint, position_col in (("start", "from_m"), ("end", "to_m")):
        vertex_lookup = points.select("relcislo", "number", "idx", "x", "z")
        sections = sections.join(
            vertex_lookup.toDF(
                "relcislo", endpoint, f"{endpoint}_order", position_col, f"{endpoint}_z"
            ),
            ["relcislo", endpoint],
        )
    permille = f"IF(abs(end_z - start_z) < {double(LEVEL_TOLERANCE_M)}, 0, 1000 * (end_z - start_z) / (to_m - from_m))"
    return sections.selectExpr(
        "relcislo",
        "start_order",
        "end_order",
        "from_m",
        "to_m",
        "start_z",
        "end_z",
        f"{permille} AS permille",
    )


def compute_gradients(profile: DataFrame) -> DataFrame:
    """Compute total ascent, total descent and maximum gradient per route, excluding steps across terrain gaps."""

    def add_lag_columns(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"lag({name}) OVER ({window}) AS last_{name}"
                for name in ("source_idx", *"xyz")
            ),
        )

    horizontal_distance = distance("last_x", "last_y", "x", "y")
    summary_aggs = exprs(
        "min(z) AS min_z",
        "max(z) AS max_z",
        "count(run) AS n_steps",
        "coalesce(sum(run), 0D) AS measured_m",
        "sum(greatest(rise, 0D)) AS ascent_m",
        "abs(sum(least(rise, 0D))) AS descent_m",
        "max(1000 * abs(rise) / run) AS max_permille",
    )
    return (
        apply_bounded_window(profile, add_lag_columns, before=1, position="source_idx")
        .selectExpr(
            "relcislo",
            "z",
            f"IF(last_source_idx = source_idx - 1, nullif({horizontal_distance}, 0D), NULL) AS run",
            f"IF(run IS NULL OR abs(z - last_z) < {double(LEVEL_TOLERANCE_M)}, 0D, z - last_z) AS rise",
        )
        .groupBy("relcislo")
        .agg(*summary_aggs)
    )


def find_earthworks(samples: DataFrame) -> DataFrame:
    """Find sections where plausible surveyed heights lie well 'above' or 'below' the fine terrain."""
    offsets = samples.selectExpr(
        "*",
        "abs(z - terrain_z) AS offset_m",
        "IF(z > terrain_z, 'above', 'below') AS kind",
    )
    earthwork_points = offsets.filter(
        f"z >= {MIN_TRACK_HEIGHT_M} AND offset_m > {EARTHWORK_THRESHOLD_M} AND offset_m <= {MAX_HEIGHT_OFFSET_M}"
    )
    earthworks = stretches(
        earthwork_points,
        "kind",
        "sum(step_m) AS length_m",
        "max(offset_m) AS max_offset_m",
    )
    return earthworks.selectExpr(
        "relcislo", "start_order", "end_order", "kind", "length_m", "max_offset_m"
    )


def find_terrain_gaps(samples: DataFrame) -> DataFrame:
    """Find sections with no fine terrain height, including the bounding box of the data to fetch."""
    missing = samples.filter("terrain_z IS NULL").selectExpr(
        "*", "IF(rid IS NULL, 'no_tile', 'nodata') AS reason"
    )
    bounds = [(agg, axis) for agg in ("min", "max") for axis in "xy"]
    gaps = stretches(
        missing, "reason", *(f"{agg}({axis}) AS {agg}_{axis}" for agg, axis in bounds)
    )
    return gaps.selectExpr(
        "relcislo", "start_order", "end_order", "reason", *map("_".join, bounds)
    )


def sample_height_sources(
    lines: DataFrame, fine_tiles: DataFrame, coarse_tiles: DataFrame
) -> DataFrame:
    """Return each vertex's ``survey`` height, if plausible, and ``dmr`` (fine) and ``dtm`` (coarse) terrain heights."""
    coord_cols = ("easting", "northing")
    sampled = to_laea(
        to_wgs84(sample_fine_terrain(lines, fine_tiles)), target=coord_cols
    ).selectExpr(
        "relcislo",
        "idx",
        f"IF(z >= {MIN_TRACK_HEIGHT_M}, z, NULL) AS survey",
        "terrain_z AS dmr",
        *coord_cols,
    )
    return sample_first_tile(
        sampled, coarse_tiles, coord_cols, COARSE_CELL_M
    ).selectExpr("relcislo", "idx", "survey", "dmr", "terrain_z AS dtm")


def compare_height_sources(heights: DataFrame) -> DataFrame:
    """Return difference statistics and the worst vertex per route and source pair from ``sample_height_sources``."""
    pairs = (("survey", "dmr"), ("survey", "dtm"), ("dmr", "dtm"))
    stack_args = listed(
        f"'{left}_{right}', abs({left} - {right})" for left, right in pairs
    )
    summary_aggs = exprs(
        "count(1) AS n",
        "avg(gap) AS mean_abs_m",
        "sqrt(avg(gap * gap)) AS rms_m",
        "max(gap) AS max_abs_m",
        "min(struct(-gap, idx)).idx AS worst_idx",
    )
    differences = heights.selectExpr(
        "relcislo", "idx", f"stack({len(pairs)}, {stack_args}) AS (pair, gap)"
    )
    return (
        differences.filter("gap IS NOT NULL")
        .groupBy("relcislo", "pair")
        .agg(*summary_aggs)
    )


def fit_coarse_to_fine(heights: DataFrame) -> DataFrame:
    """Return the linear regression of fine on coarse heights as one row, with a null fit for constant coarse heights."""
    regression_aggs = {
        "intercept": "regr_intercept(dmr, dtm)",
        "slope": "regr_slope(dmr, dtm)",
        "rmse_m": "sqrt(greatest(var_pop(dmr) - regr_slope(dmr, dtm) * covar_pop(dmr, dtm), 0D))",
    }
    return heights.filter("dmr IS NOT NULL AND dtm IS NOT NULL").selectExpr(
        "count(1) AS n",
        *(
            f"IF(min(dtm) < max(dtm), {agg}, NULL) AS {name}"
            for name, agg in regression_aggs.items()
        ),
    )


def calibrate_heights(
    heights: DataFrame, intercept: float | None, slope: float | None
) -> DataFrame:
    """Return each vertex's fine height, falling back to the regression estimate from its coarse height."""
    return heights.withColumn(
        "model", lit(intercept) + lit(slope) * col("dtm")
    ).selectExpr(
        "relcislo",
        "idx",
        "CASE WHEN dmr IS NOT NULL THEN 'dmr' WHEN model IS NOT NULL THEN 'model' ELSE 'none' END AS source",
        "coalesce(dmr, model) AS z",
    )
