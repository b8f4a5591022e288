"""Map-match each route to a connected path of ways using a hidden Markov model (Newson and Krumm, 2009).

The nearest way is sometimes a bridge or a siding. Transitions therefore require both ways to share
a nearby vertex, which excludes ways that only cross or run parallel to the route.

Every way within the search radius of a point is a candidate, regardless of track density. Long routes
are split into blocks. Each block first computes the cost between every pair of candidates at its two
ends, and these costs determine the way at each block boundary. The result is the exact minimum-cost
path for the whole route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import distance
from trackbed.functions.sql import double, exprs, listed
from trackbed.kernels.paths import INFINITE_COST, PathSearch, settle_seams
from trackbed.operators.lines import explode_segments
from trackbed.operators.nearest import SegmentIndex
from trackbed.operators.sequences import add_line_sums
from trackbed.runtime import BLOCK_ROWS, stage_join_side, stage_with_metrics

# Search radius for a point's candidate ways, about 20 m.
SEARCH_RADIUS_DEG = 2**-12
# Point-to-way distance that costs one COST_UNIT, about 2 m.
OFFSET_UNIT_DEG = 2e-5
COST_UNIT = 1 << 34
# With these costs, a disconnected way matches only if the route follows it closely for about 100 m.
CHANGE_COST = COST_UNIT
BREAK_COST = 40 * COST_UNIT
UNMAPPED_COST = 8 * COST_UNIT
# Equivalent to 0.1 mm. To break ties, each candidate adds this times its rank by ID, plus a hash-based fraction of it.
TIE_BREAK = 1 << 20

_CANDIDATE_TYPE = (
    "struct<way_id: bigint, cost: bigint, gates: array<bigint>, dist: double>"
)
_BLOCK_KEY_SCHEMA = "relcislo bigint, _block bigint"
_BLOCK_WINDOW = "PARTITION BY relcislo, _block ORDER BY idx"
_PATH_SEARCH = PathSearch(CHANGE_COST, BREAK_COST)


def match_paths(resampled_points: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the ways each route traverses, numbered by ``step_no``, with the range of resampled points on each.

    Every point belongs to one step. ``way_id`` and ``path_no`` are null where the track is missing from OSM.
    Steps with the same ``path_no`` are connected, so a route whose ``path_no`` is always 0 is a single path.
    """
    block_size = BLOCK_ROWS.of(ways)
    runs = _collapse_unambiguous_points(
        _options(resampled_points.drop("z"), ways, block_size), block_size
    )
    runs, metrics = stage_with_metrics(runs, last_block="max(_block)")
    if metrics.last_block:
        runs = _resolve_block_boundaries(runs, block_size)
    matched = (
        runs.groupBy("relcislo", "_block")
        .applyInArrow(
            lambda block: _PATH_SEARCH.choose(block),
            f"{_BLOCK_KEY_SCHEMA}, idx int, n_points bigint, chosen {_CANDIDATE_TYPE}",
        )
        .selectExpr("*", f"lag(chosen) OVER ({_BLOCK_WINDOW}) AS last")
        # Boundary points appear in two adjacent blocks. Keep the row from the block containing the previous point.
        .filter("idx = 0 OR last IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last)",
            "last IS NOT NULL AND last.way_id <=> chosen.way_id AS stays",
            "chosen.way_id IS NOT NULL AND NOT (stays OR arrays_overlap(last.gates, chosen.gates) <=> true) AS breaks",
        )
    )
    step_aggs = exprs(
        "min(idx) AS start_order",
        "int(max(idx + n_points - 1)) AS end_order",
        "sum(chosen.dist) / sum(n_points) AS mean_offset_deg",
    )
    step_keys = exprs(
        "int(steps - 1) AS step_no",
        "IF(chosen.way_id IS NULL, NULL, int(paths - 1)) AS path_no",
    )
    return (
        add_line_sums(matched, {"steps": "int(NOT stays)", "paths": "int(breaks)"})
        .groupBy("relcislo", *step_keys, "chosen.way_id")
        .agg(*step_aggs)
        .join(ways.selectExpr("id AS way_id", "maxspeed"), "way_id", "left")
        .selectExpr(
            "relcislo",
            "step_no",
            "path_no",
            "way_id",
            "start_order",
            "end_order",
            "maxspeed",
            "mean_offset_deg",
        )
    )


def _options(points: DataFrame, ways: DataFrame, block_size: int) -> DataFrame:
    """Collect each point's candidates in ``options``, sorted by way ID with the unmatched candidate first.

    A candidate's ``gates`` are the hashes of its way's vertices within the search radius.
    """
    vertex_hash_aggs = (
        f"collect_set(IF({distance('lon', 'lat', x, y)} <= {double(SEARCH_RADIUS_DEG)}, xxhash64({x}, {y}), NULL))"
        for x, y in (("ax", "ay"), ("bx", "by"))
    )
    candidates = (
        SegmentIndex(explode_segments(ways, "id AS line_id"), reach=SEARCH_RADIUS_DEG)
        .within_reach(points)
        .groupBy("relcislo", "idx", expr("line_id AS way_id"))
        .agg(
            *exprs(
                "min(dist) AS dist", f"array_union({listed(vertex_hash_aggs)}) AS gates"
            )
        )
        .unionByName(
            points.selectExpr("relcislo", "idx", "array() AS gates"),
            allowMissingColumns=True,
        )
    )
    cost = (
        f"coalesce(bigint(way.dist * {double(COST_UNIT / OFFSET_UNIT_DEG)}), {UNMAPPED_COST})"
        f" + {TIE_BREAK}L * rank + pmod(xxhash64(idx, way.way_id), {TIE_BREAK})"
    )
    candidate_expr = f"struct(way.way_id, {cost}, way.gates, way.dist)"
    return (
        candidates.selectExpr(
            "*",
            f"explode(sequence(greatest(idx - 1, 0) div {block_size}, idx div {block_size})) AS _block",
        )
        .repartition("relcislo", "_block")
        .groupBy("relcislo", "_block", "idx")
        .agg(expr("sort_array(collect_list(struct(way_id, dist, gates))) AS ways"))
        .selectExpr(
            "* EXCEPT (ways)",
            f"CAST(transform(ways, (way, rank) -> {candidate_expr}) AS array<{_CANDIDATE_TYPE}>) AS options",
        )
    )


def _collapse_unambiguous_points(points: DataFrame, block_size: int) -> DataFrame:
    """Collapse runs of points where no transition would occur: those with no way or the same single low-cost way."""
    has_unambiguous_way = "size(options) = 2 AND size(get(options, 1).gates) = 0 AND get(options, 1).cost < options[0].cost"
    run_key = f"IF(idx % {block_size} > 0 AND (size(options) = 1 OR {has_unambiguous_way}), options.way_id, NULL) AS plain"
    run_aggs = exprs(
        "min(idx) AS idx",
        "count(1) AS n_points",
        "any_value(options) AS options",
        "array(sum(options[0].cost), sum(get(options, 1).cost)) AS costs",
        "sum(get(options, 1).dist) AS dist",
    )
    merged_candidate = "struct(way.way_id, coalesce(get(costs, i), way.cost), way.gates, IF(i = 1, dist, way.dist))"
    return (
        points.selectExpr("*", run_key)
        .selectExpr(
            "*", f"IF(plain = lag(plain) OVER ({_BLOCK_WINDOW}), 0, 1) AS is_first"
        )
        .selectExpr("*", f"sum(is_first) OVER ({_BLOCK_WINDOW}) AS stretch")
        .groupBy("relcislo", "_block", "stretch")
        .agg(*run_aggs)
        .withColumn(
            "options",
            expr(
                f"CAST(transform(options, (way, i) -> {merged_candidate}) AS array<{_CANDIDATE_TYPE}>)"
            ),
        )
        .select("relcislo", "_block", "idx", "n_points", "options")
    )


def _resolve_block_boundaries(runs: DataFrame, block_size: int) -> DataFrame:
    """Restrict each block boundary point to the candidate on the whole route's minimum-cost path."""
    multi_block_routes = stage_join_side(
        runs.filter(f"_block = 1 AND idx = {block_size}").select("relcislo")
    )
    boundary_choices = (
        runs.join(multi_block_routes, "relcislo", "semi")
        .groupBy("relcislo", "_block")
        .applyInArrow(
            lambda block: _PATH_SEARCH.cross(block),
            f"{_BLOCK_KEY_SCHEMA}, crossings array<array<bigint>>",
        )
        .groupBy("relcislo")
        .applyInArrow(settle_seams, "relcislo bigint, seam bigint, taken bigint")
        .selectExpr(
            "relcislo", f"int(seam * {block_size}) AS idx", "int(taken) AS taken"
        )
    )
    resolved = runs.join(stage_join_side(boundary_choices), ["relcislo", "idx"], "left")
    masked_candidate = f"struct(way.way_id, IF(i <> taken, {INFINITE_COST}, way.cost) AS cost, way.gates, way.dist)"
    options_expr = f"CAST(transform(options, (way, i) -> {masked_candidate}) AS array<{_CANDIDATE_TYPE}>) AS options"
    return resolved.selectExpr("* EXCEPT (options, taken)", options_expr)
