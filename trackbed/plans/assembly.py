"""Assemble one surveyed 3D line per route from overlapping, duplicate, parallel and disconnected track axes.

The route's mapped ways provide a linear reference: a measure in metres along its course. Each axis section matched to
the course is an interval of measures, and the line is their minimum-cost cover, so the axes need not be connected.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import SEGMENT, distance, snap_to_segment
from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import double, exprs, is_finite, first_violated_rule, listed
from trackbed.kernels import covers
from trackbed.operators.lines import make_lines, explode_segments, vertices
from trackbed.operators.proximity import join_segments_within_radius
from trackbed.operators.reproject import to_krovak
from trackbed.operators.sequences import add_line_sums, apply_bounded_window
from trackbed.plans import osm
from trackbed.plans.profiles import MIN_TRACK_HEIGHT_M
from trackbed.runtime import BLOCK_ROWS, run_concurrently, stage

# Maximum distance at which a vertex is matched to a route's course.
MAX_COURSE_OFFSET_M = 5.0
# Relative and absolute tolerance between the axis length and the course length from one matched vertex to the next.
DETOUR_SHARE, DETOUR_M = 0.1, 20.0

# Cover cost weights. The cost per metre of axis is its mean offset from the course plus a penalty for invalid heights.
FAULTY_HEIGHT_COST = 4.0
JOINT_COST = 100.0
GAP_COST = 20.0

# Consecutive pieces farther apart than this are reported as a gap.
GAP_M = 50.0
# A line that spans less than this fraction of its course is reported as partial.
FULL_COVERAGE_RATIO = 0.9

_CELL_M = 64
_TRACK_KEY = ["path", "record_no"]
_COURSE_TYPE = pa.list_(
    pa.struct({"way": pa.int32(), "from_m": pa.float64(), "backwards": pa.bool_()})
)
_COVER_TYPE = pa.list_(
    pa.struct({"interval": pa.int32(), "from_m": pa.float64(), "to_m": pa.float64()})
)


class RouteAssembly:
    """The track ``pieces`` that make up each catalogued route, and their ``points`` in route order."""

    def __init__(self, tracks: DataFrame, elements: DataFrame, catalogue: DataFrame):
        self.catalogue = catalogue.select("relcislo")
        relations = osm.extract_route_relations(elements).join(
            catalogue, "relcislo", "semi"
        )
        self.guides, axis_vertices = run_concurrently(
            tracks.sparkSession,
            lambda: stage(build_course_segments(relations)),
            lambda: _extract_axis_vertices(tracks),
        )
        self.pieces = stage(
            find_min_cost_cover(match_axes_to_routes(axis_vertices, self.guides))
        )
        self.points = _extract_piece_vertices(self.pieces, axis_vertices)

    def lines(self) -> DataFrame:
        """Return one line per route that has pieces, using the schema of the stored lines."""
        return make_lines(self.points, "x", "y")

    def summary(self) -> DataFrame:
        """Return the assembly status and metrics for each catalogued route.

        The ``status`` is 'whole', 'not_mapped', 'not_surveyed', 'gap' or 'partial'. ``max_joint_m`` is the largest
        distance between consecutive pieces, and ``mean_offset_m`` is the mean distance of the pieces from the course.
        """

        def add_step_columns(df: DataFrame, window: str) -> DataFrame:
            prev_x, prev_y, prev_piece = (
                f"lag({name}) OVER ({window})" for name in ("x", "y", "piece_no")
            )
            return df.selectExpr(
                "*",
                f"{distance(prev_x, prev_y, 'x', 'y')} AS step_m",
                f"{prev_piece} <> piece_no AS is_joint",
            )

        line_aggs = exprs(
            "count(1) AS n_points",
            "sum(step_m) AS length_m",
            "max(IF(is_joint, step_m, 0)) AS max_joint_m",
        )
        coverage_aggs = exprs(
            "count(1) AS n_pieces",
            "sum(to_m - from_m) AS covered_m",
            "max(to_m) - min(from_m) AS spanned_m",
            "sum(offset_m * (to_m - from_m)) / sum(to_m - from_m) AS mean_offset_m",
        )
        status_rules = {
            "not_mapped": "mapped_m IS NULL",
            "not_surveyed": "length_m IS NULL",
            "gap": f"max_joint_m > {double(GAP_M)}",
            "partial": f"spanned_m < {double(FULL_COVERAGE_RATIO)} * mapped_m",
        }
        mapped_lengths = self.guides.groupBy("relcislo").agg(
            expr("max(greatest(am, bm)) AS mapped_m")
        )
        return (
            self.catalogue.join(mapped_lengths, "relcislo", "left")
            .join(
                self.pieces.groupBy("relcislo").agg(*coverage_aggs), "relcislo", "left"
            )
            .join(
                apply_bounded_window(self.points, add_step_columns, before=1)
                .groupBy("relcislo")
                .agg(*line_aggs),
                "relcislo",
                "left",
            )
            .selectExpr(
                "relcislo",
                f"coalesce({first_violated_rule(status_rules)}, 'whole') AS status",
                *(
                    f"coalesce({name}, 0) AS {name}"
                    for name in (
                        "n_pieces",
                        "n_points",
                        "mapped_m",
                        "covered_m",
                        "length_m",
                    )
                ),
                "max_joint_m",
                "mean_offset_m",
            )
        )


def build_course_segments(relations: DataFrame) -> DataFrame:
    """Return the segments of each route's main course on the national grid, with endpoint measures ``am, bm``."""
    way_key = ["relcislo", "way"]
    lonlat_segments = explode_segments(
        relations.selectExpr(
            "relcislo", f"posexplode({osm.MEMBER_LINES}) AS (way, geom)"
        ),
        *way_key,
    )
    projected = to_krovak(
        to_krovak(lonlat_segments, ("ax", "ay"), ("ax", "ay")),
        ("bx", "by"),
        ("bx", "by"),
    )
    projected = projected.selectExpr("*", f"{distance(*SEGMENT)} AS step_m").filter(
        is_finite("step_m")
    )
    measured_segments = add_line_sums(
        projected, {"reached_m": "step_m"}, {"length": "step_m"}, keys=way_key
    )
    endpoint_aggs = (
        f"{'min_by' if name[0] == 'a' else 'max_by'}({name}, idx) AS {name}"
        for name in SEGMENT
    )
    course_ways = (
        measured_segments.groupBy(*way_key)
        .agg(*exprs(*endpoint_aggs, "max(length) AS length"))
        .groupBy("relcislo")
        .agg(
            expr(
                f"sort_array(collect_list(struct(way, {listed(SEGMENT)}, length))) AS ways"
            )
        )
        .withColumn("course", apply_arrow_udf(covers.main_course, _COURSE_TYPE, "ways"))
        .selectExpr(
            "relcislo",
            "inline(transform(course, s -> struct(ways[s.way].way, s.from_m, s.backwards)))",
        )
    )
    measure_exprs = (
        f"from_m + IF(backwards, length - ({way_offset}), {way_offset}) AS {name}"
        for name, way_offset in (("am", "reached_m - step_m"), ("bm", "reached_m"))
    )
    return measured_segments.join(course_ways, way_key).selectExpr(
        "relcislo", *SEGMENT, *measure_exprs
    )


def match_axes_to_routes(
    axis_vertices: DataFrame, course_segments: DataFrame
) -> DataFrame:
    """Return each axis section that follows a route, with its measure interval ``from_m`` to ``to_m``.

    A section continues past offset or missing mapped ways as long as it rejoins the course at the expected measure.
    ``stops`` lists its matched vertices, sorted by measure.
    """
    nearest_agg = "min(struct(dist, am + least(greatest(along, 0), 1) * (bm - am) AS measure)) AS nearest"
    window = f"PARTITION BY relcislo, {listed(_TRACK_KEY)} ORDER BY idx"
    axis_delta, course_delta = (
        f"abs({name} - lag({name}) OVER ({window}))" for name in ("along_m", "measure")
    )
    within_tolerance = f"abs(by_axis - by_course) <= {double(DETOUR_M)} + {double(DETOUR_SHARE)} * by_axis"
    candidates = join_segments_within_radius(
        axis_vertices, ("x", "y"), course_segments, MAX_COURSE_OFFSET_M, _CELL_M
    ).drop("dist")
    return (
        candidates.selectExpr("*", *snap_to_segment("x", "y"))
        .groupBy("relcislo", *_TRACK_KEY, "idx", "along_m", "z")
        .agg(expr(nearest_agg))
        .selectExpr("* EXCEPT (nearest)", "nearest.*")
        .selectExpr("*", f"{axis_delta} AS by_axis", f"{course_delta} AS by_course")
        .selectExpr(
            "*", f"count_if(NOT ({within_tolerance})) OVER ({window}) AS stretch"
        )
        .groupBy("relcislo", *_TRACK_KEY, "stretch")
        .agg(
            *exprs(
                "min(measure) AS from_m",
                "max(measure) AS to_m",
                "round(avg(dist), 6) AS offset_m",
                f"avg(int(NOT ({is_finite('z')} AND z >= {MIN_TRACK_HEIGHT_M}))) AS faulty",
                "sort_array(collect_list(struct(measure, idx))) AS stops",
            )
        )
        .filter("from_m < to_m")
    )


def find_min_cost_cover(sections: DataFrame) -> DataFrame:
    """Return each route's minimum-cost cover as track vertex ranges ``from_idx, to_idx``, numbered by ``piece_no``.

    Ties between sections of equal cost, such as those of a duplicate axis, go to the first by path and record number.
    """
    sections = stage(sections)
    section_key = ["relcislo", *_TRACK_KEY, "stretch"]
    candidate_struct = f"struct({listed(section_key[1:])}, from_m, to_m, offset_m + {double(FAULTY_HEIGHT_COST)} * faulty AS cost)"
    solve_cover = partial(
        covers.cheapest_cover, joint_cost=JOINT_COST, gap_cost=GAP_COST
    )
    piece_struct = (
        "struct(i AS piece_no, offers[part.interval] AS offer, part.from_m, part.to_m)"
    )
    selected_pieces = (
        sections.groupBy("relcislo")
        .agg(expr(f"sort_array(collect_list({candidate_struct})) AS offers"))
        .withColumn(
            "parts",
            apply_arrow_udf(
                solve_cover,
                _COVER_TYPE,
                "transform(offers, o -> struct(o.from_m, o.to_m, o.cost))",
            ),
        )
        .selectExpr(
            "relcislo", f"inline(transform(parts, (part, i) -> {piece_struct}))"
        )
        .selectExpr("* EXCEPT (offer)", *(f"offer.{name}" for name in section_key[1:]))
    )
    return (
        selected_pieces.join(
            sections.select(*section_key, "offset_m", "stops"), section_key
        )
        .selectExpr(
            "*",
            "filter(stops, stop -> stop.measure BETWEEN from_m AND to_m).idx AS used",
        )
        .filter("size(used) > 0")
        .selectExpr(
            "* EXCEPT (stretch, stops, used)",
            "used[0] AS from_idx",
            "element_at(used, -1) AS to_idx",
        )
    )


def _extract_axis_vertices(tracks: DataFrame) -> DataFrame:
    """Return the track vertices with finite ``x, y`` and their distance ``along_m`` from the start of the track."""

    def add_step_length(df: DataFrame, window: str) -> DataFrame:
        prev_x, prev_y = (f"lag({name}) OVER ({window})" for name in "xy")
        return df.selectExpr(
            "*", f"coalesce({distance(prev_x, prev_y, 'x', 'y')}, 0) AS step_m"
        )

    finite_vertices = (
        vertices(tracks, *_TRACK_KEY)
        .drop("m")
        .filter(f"{is_finite('x')} AND {is_finite('y')}")
    )
    with_step_lengths = apply_bounded_window(
        finite_vertices, add_step_length, before=1, keys=_TRACK_KEY
    )
    return add_line_sums(
        with_step_lengths, {"along_m": "step_m"}, keys=_TRACK_KEY
    ).drop("step_m")


def _extract_piece_vertices(pieces: DataFrame, axis_vertices: DataFrame) -> DataFrame:
    """Return the vertices ``relcislo, idx, piece_no, x, y, z`` of all pieces, deduplicating shared joint vertices."""

    def flag_duplicate_joints(df: DataFrame, window: str) -> DataFrame:
        is_duplicate = f"lag(struct(x, y)) OVER ({window}) <=> struct(x, y) AND source_idx = from_idx"
        return df.selectExpr("*", f"{is_duplicate} AS repeats")

    block_size = BLOCK_ROWS.of(axis_vertices)
    vertex_count = "(abs(to_idx - from_idx) + 1)"
    piece_blocks = pieces.selectExpr(
        "*",
        f"sum({vertex_count}) OVER (PARTITION BY relcislo ORDER BY piece_no) - {vertex_count} AS first",
    )
    piece_blocks = piece_blocks.selectExpr(
        "*",
        f"explode(sequence(from_idx div {block_size}, to_idx div {block_size})) AS block",
    )
    points = (
        axis_vertices.selectExpr(
            "* EXCEPT (idx)", "idx AS source_idx", f"idx div {block_size} AS block"
        )
        .join(piece_blocks, [*_TRACK_KEY, "block"])
        .filter(
            "source_idx BETWEEN least(from_idx, to_idx) AND greatest(from_idx, to_idx)"
        )
        .selectExpr("*", "first + abs(source_idx - from_idx) AS idx")
        .select("relcislo", "idx", "piece_no", "source_idx", "from_idx", *"xyz")
    )
    numbered_points = add_line_sums(
        apply_bounded_window(points, flag_duplicate_joints, before=1).filter(
            "NOT repeats"
        ),
        {"number": "1"},
    )
    return numbered_points.selectExpr(
        "relcislo", "number - 1 AS idx", "piece_no", *"xyz"
    )
