"""Separate bare ground from roofs and trees with a progressive morphological filter (Zhang et al., 2003).

A morphological opening removes features narrower than its window. Both the window and the height threshold above the
opened surface increase with each round, which removes buildings while preserving embankments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackbed.functions.sql import double, exprs, first_violated_rule
from trackbed.kernels.morphology import make_block_opener
from trackbed.operators.grid import CELL_COLUMNS, with_cell
from trackbed.operators.gridding import CELL_M, FILL_BLOCK_CELLS
from trackbed.operators.keys import with_key_flag
from trackbed.operators.lookups import GroupLookup
from trackbed.plans import lidar
from trackbed.runtime import stage, stage_join_side, union_all

# Per round: the window radius in cells, and the height threshold in metres above the opened surface.
OPENING_ROUNDS = ((1, 1.0), (2, 2.0), (4, 4.0))

_SHEET_CELL_KEY = ["sheet_id", *CELL_COLUMNS]
_OPENING_SCHEMA = (
    "sheet_id string, cx bigint, cy bigint, size bigint, levels array<double>"
)


def classify_points(
    points: DataFrame, rounds: Sequence[tuple[int, float]] = OPENING_ROUNDS
) -> DataFrame:
    """Classify each distinct lidar point, setting ``kind`` to 'no_height', 'low_noise', 'object' or 'ground'.

    Low noise is an outlier below its neighbours, which would bias the surface downwards. Object and ground points also
    get ``ground_z``, the height of their cell after the last round. Each sheet is filtered independently.
    """
    noise_keys = stage_join_side(
        lidar.find_outliers(points).filter("z < median_z").select("sheet_id", "seq")
    )
    invalid_kind = first_violated_rule({"no_height": "z = 0", "low_noise": "is_noise"})
    flagged_points = stage(
        with_key_flag(points.distinct(), noise_keys, "is_noise").selectExpr(
            *points.columns, f"{invalid_kind} AS kind"
        )
    )
    valid_points = with_cell(flagged_points.filter("kind IS NULL"), CELL_M)
    cell_minima = valid_points.groupBy(*_SHEET_CELL_KEY).agg(
        *exprs("count(1) AS size", "min(z) AS z")
    )
    surface_lookup = GroupLookup(
        apply_morphological_openings(cell_minima, [radius for radius, _ in rounds]),
        _SHEET_CELL_KEY,
    )
    exceeds_threshold = " OR ".join(
        f"z - levels[{i}] > {double(threshold_m)}"
        for i, (_, threshold_m) in enumerate(rounds)
    )
    classified_points = surface_lookup.join(valid_points, salt="seq").selectExpr(
        *points.columns,
        f"IF({exceeds_threshold}, 'object', 'ground') AS kind",
        "element_at(levels, -1) AS ground_z",
    )
    return union_all(
        [classified_points, flagged_points.filter("kind IS NOT NULL")], fill=True
    )


def apply_morphological_openings(cells: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Apply successive openings to cells ``sheet_id, cx, cy, size, z``; ``levels`` holds the height after each one.

    All rounds share a single shuffle, because each block includes a halo wide enough for their combined windows.
    """
    block_size = FILL_BLOCK_CELLS.of(cells)
    halo = 2 * sum(radii)
    for column in CELL_COLUMNS:
        block_range = f"sequence(floor(({column} - {halo}) / {block_size}), floor(({column} + {halo}) / {block_size}))"
        cells = cells.selectExpr("*", f"explode({block_range}) AS block_{column}")
    is_interior = " AND ".join(
        f"block_{column} = floor({column} / {block_size})" for column in CELL_COLUMNS
    )
    blocks = cells.selectExpr("*", f"{is_interior} AS is_own").groupBy(
        "sheet_id", "block_cx", "block_cy"
    )
    return blocks.applyInArrow(make_block_opener(radii), _OPENING_SCHEMA)
