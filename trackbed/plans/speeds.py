"""Match routes to mapped ways and derive their speed limits and tag shares.

Points are matched to the nearest way with a speed limit, single-point spikes are removed, and
the result is grouped into runs of constant speed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.keys import KeyFilter
from trackbed.operators.lines import explode_segments, vertices_with_steps
from trackbed.operators.medians import exact_medians
from trackbed.operators.nearest import SegmentIndex
from trackbed.operators.reproject import to_wgs84
from trackbed.operators.sequences import (
    aggregate_run_ranges,
    add_line_sums,
    apply_bounded_window,
)
from trackbed.plans import routes
from trackbed.runtime import run_concurrently, stage, stage_join_side

Tagger = Callable[[DataFrame], DataFrame]

WAY_TAGS = ("electrified", "voltage", "gauge", "maxspeed", "tracks", "usage")

# A way farther from a vertex than this is probably not the route's own track.
FAR_MATCH_THRESHOLD_DEG = 0.001


def way_index(ways: DataFrame) -> SegmentIndex:
    """Build a reusable spatial index of the ways that have a speed limit."""
    return SegmentIndex(
        explode_segments(
            ways.filter("maxspeed IS NOT NULL"), "id AS line_id", "maxspeed"
        )
    )


def match_nearest_ways(
    points: DataFrame, index: SegmentIndex, staged: bool = False
) -> DataFrame:
    """Add ``way_id, maxspeed, snap_lon, snap_lat, dist`` to route points; nulls if the index is empty."""
    column_mapping = {"line_id": "way_id", "snap_x": "snap_lon", "snap_y": "snap_lat"}
    return index.nearest(points, ["relcislo", "idx"], staged).withColumnsRenamed(
        column_mapping
    )


def despike(matched: DataFrame) -> DataFrame:
    """Replace single-point speed spikes with the previous point's way and speed.

    A point is a spike if its two neighbours share a speed that differs from its own. Detection always
    uses the original values. Adds ``is_spike``, the original ``nearest_way_id``, and ``new_run``,
    which is 1 where the smoothed speed changes.
    """

    def smooth(points: DataFrame, window: str) -> DataFrame:
        return (
            points.selectExpr(
                "*",
                f"lag(way_id) OVER ({window}) AS way_before",
                f"lag(maxspeed) OVER ({window}) AS speed_before",
                f"lead(maxspeed) OVER ({window}) AS speed_after",
            )
            .selectExpr(
                "* EXCEPT (way_id, maxspeed, way_before, speed_before, speed_after)",
                "coalesce(speed_before = speed_after AND speed_before <> maxspeed, false) AS is_spike",
                "way_id AS nearest_way_id",
                "IF(is_spike, way_before, way_id) AS way_id",
                "IF(is_spike, speed_before, maxspeed) AS maxspeed",
            )
            .selectExpr(
                "*", f"IF(maxspeed <> lag(maxspeed) OVER ({window}), 1, 0) AS new_run"
            )
        )

    return apply_bounded_window(matched, smooth, before=2, after=1)


def match_speeds(points: DataFrame, index: SegmentIndex, *kept: str) -> DataFrame:
    """Return ``relcislo, idx, way_id, maxspeed, new_run`` and the ``kept`` columns per point after spike removal."""
    return derive_speeds_from_matches(match_nearest_ways(points, index), *kept)


def derive_speeds_from_matches(matched: DataFrame, *kept: str) -> DataFrame:
    """Return the ``match_speeds`` result for points already matched by ``match_nearest_ways``."""
    selected = matched.selectExpr("relcislo", "idx", "way_id", "maxspeed", *kept)
    return despike(selected).drop("is_spike", "nearest_way_id")


def match_speeds_with_lengths(lines: DataFrame, index: SegmentIndex) -> DataFrame:
    """Apply ``match_speeds`` to the stored vertices, including each one's outgoing segment length ``step_m``."""
    return match_speeds(
        to_wgs84(vertices_with_steps(lines, "relcislo")).drop("x", "y"), index, "step_m"
    )


def aggregate_way_runs(speeds: DataFrame) -> DataFrame:
    """Return each way's position range within each constant-speed run. Ranges in a run may overlap."""
    return aggregate_run_ranges(
        speeds.filter("way_id IS NOT NULL"), "new_run", "way_id", "maxspeed"
    )


def match_way_runs(points: DataFrame, index: SegmentIndex) -> DataFrame:
    """Match route points ``relcislo, idx, lon, lat`` to ways and aggregate them into way runs."""
    return aggregate_way_runs(match_speeds(points, index))


def route_line_ways(
    lines: DataFrame, ways: DataFrame, relcislo: int | None = None
) -> DataFrame:
    """Return the way runs of all stored lines, or those of one route sorted by position."""
    runs = match_way_runs(
        routes.reproject_vertices_to_wgs84(routes.filter_route(lines, relcislo)),
        way_index(ways),
    )
    return runs if relcislo is None else runs.orderBy("start_order")


def even_route_line_ways(
    lines: DataFrame, ways: DataFrame, relcislo: int | None = None
) -> DataFrame:
    """Return the way runs of all resampled lines, or those of one route sorted by position."""
    resampled, index = run_concurrently(
        lines.sparkSession,
        lambda: routes.even_lines(routes.filter_route(lines, relcislo)),
        lambda: way_index(ways),
    )
    runs = match_way_runs(resampled.points().drop("z"), index)
    return runs if relcislo is None else runs.orderBy("start_order")


def compute_electrification_shares(runs: DataFrame, ways: DataFrame) -> DataFrame:
    """Compute the percentage of each route's way runs with each ``electrified`` value.

    Untagged ways form a separate group, reported as 'no' with ``defaulted`` set.
    """
    # Round half up to hundredths of a percent using integer arithmetic.
    basis_points = "(20000 * count + total) div (2 * total)"
    return (
        runs.join(ways.selectExpr("id AS way_id", "electrified"), "way_id")
        .groupBy("relcislo", "electrified")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY relcislo) AS total")
        .selectExpr(
            "relcislo",
            "'electrified' AS tag_name",
            "coalesce(electrified, 'no') AS tag_value",
            "electrified IS NULL AS defaulted",
            f"({basis_points}) / 100D AS tag_portion",
        )
    )


def route_tags(lines: DataFrame, ways: DataFrame) -> DataFrame:
    """Compute the electrification shares of stored lines."""
    return compute_electrification_shares(route_line_ways(lines, ways), ways)


def make_tagger(ways: DataFrame, index: SegmentIndex | None = None) -> Tagger:
    """Return a function that computes ``route_tags`` for each batch of lines, reusing one way ``index``."""
    index = index or way_index(ways)

    def tag_routes(lines: DataFrame) -> DataFrame:
        runs = stage(match_way_runs(routes.reproject_vertices_to_wgs84(lines), index))
        return compute_electrification_shares(
            runs, KeyFilter(runs.selectExpr("way_id AS id")).pick(ways)
        )

    return tag_routes


def retag_affected_routes(
    lines: DataFrame, ways: DataFrame, changed_ways: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the routes that ``changed_ways`` may affect, and their shares recomputed from ``ways``.

    ``changed_ways`` must contain both the old and the new version of each way.
    """
    index = way_index(ways)
    affected_vertices = index.exposed_to(
        routes.reproject_vertices_to_wgs84(lines), explode_segments(changed_ways)
    )
    affected_routes = stage_join_side(
        affected_vertices.selectExpr("relcislo").distinct()
    )
    runs = match_way_runs(
        routes.reproject_vertices_to_wgs84(
            lines.join(affected_routes, "relcislo", "semi")
        ),
        index,
    )
    return affected_routes, compute_electrification_shares(runs, ways)


def find_changed_shares(old_tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Return the shares that differ between two tag tables or appear in only one of them."""
    join_keys = ["relcislo", "tag_value", "defaulted"]
    return (
        old_tags.selectExpr(*join_keys, "tag_portion AS old_portion")
        .join(
            new_tags.selectExpr(*join_keys, "tag_portion AS new_portion"),
            join_keys,
            "full",
        )
        .filter("NOT old_portion <=> new_portion")
    )


def compute_speed_sections(lines: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the contiguous constant-speed sections of each route, with start and end distances in metres."""
    # Integer nanometres sum exactly, so one section's end equals the next one's start.
    steps = match_speeds_with_lengths(lines, way_index(ways)).selectExpr(
        "*", "bigint(rint(step_m * 1e9)) AS step_nm"
    )
    agg_exprs = exprs(
        "min(idx) AS start_order",
        "max(idx) AS end_order",
        "int(count(DISTINCT way_id)) AS n_ways",
        "min(reached_nm - step_nm) / 1e9 AS from_m",
        "max(reached_nm) / 1e9 AS to_m",
    )
    return (
        add_line_sums(
            steps.filter("way_id IS NOT NULL"),
            {"run_no": "new_run", "reached_nm": "step_nm"},
        )
        .groupBy("relcislo", expr("int(run_no) AS section_no"), "maxspeed")
        .agg(*agg_exprs)
    )


def compute_tag_length_shares(lines: DataFrame, ways: DataFrame) -> DataFrame:
    """Compute the length in metres and the percentage of route length per route, way tag and tag value."""
    stack_args = listed(
        f"'{tag}', coalesce(string({tag}), 'unknown')" for tag in WAY_TAGS
    )
    return (
        match_speeds_with_lengths(lines, way_index(ways))
        .filter("step_m > 0")
        .groupBy("relcislo", "way_id")
        .agg(expr("sum(step_m) AS length_m"))
        .join(ways.selectExpr("id AS way_id", *WAY_TAGS), "way_id")
        .selectExpr(
            "relcislo",
            "length_m",
            f"stack({len(WAY_TAGS)}, {stack_args}) AS (tag_name, tag_value)",
        )
        .groupBy("relcislo", "tag_name", "tag_value")
        .agg(expr("sum(length_m) AS length_m"))
        .selectExpr(
            "*",
            "100 * length_m / sum(length_m) OVER (PARTITION BY relcislo, tag_name) AS share_pct",
        )
    )


def compute_match_quality(lines: DataFrame, ways: DataFrame) -> DataFrame:
    """Compute vertex-to-way distance statistics and counts of distant matches and spikes per route."""
    matched = match_nearest_ways(
        routes.reproject_vertices_to_wgs84(lines), way_index(ways)
    ).filter("way_id IS NOT NULL")
    flagged = stage(
        despike(matched).selectExpr("relcislo", "nearest_way_id", "is_spike", "dist")
    )
    metrics = exact_medians(
        flagged,
        ["relcislo"],
        "dist",
        "median_deg",
        "count(DISTINCT nearest_way_id) AS n_ways",
        f"count_if(dist > {double(FAR_MATCH_THRESHOLD_DEG)}) AS n_far",
        "count_if(is_spike) AS n_spikes",
        "max(dist) AS max_deg",
    )
    return metrics.selectExpr(
        "relcislo",
        "n AS n_vertices",
        "n_ways",
        "n_far",
        "n_spikes",
        "median_deg",
        "max_deg",
    )
