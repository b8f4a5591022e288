"""Conflate surveyed track axes, which provide heights, with routes, which provide the course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import SEGMENT, distance
from trackbed.functions.sql import double, exprs, is_finite, first_violated_rule
from trackbed.operators.keys import first_per_key
from trackbed.operators.lines import explode_segments, vertices
from trackbed.operators.merging import merge_pieces
from trackbed.operators.proximity import join_segments_within_radius
from trackbed.operators.reproject import to_krovak
from trackbed.operators.sequences import stretches
from trackbed.plans import osm
from trackbed.runtime import stage

# Maximum distance at which a track vertex is matched to a route's line.
MAX_ROUTE_OFFSET_M = 5.0
# Minimum matched length for part of a track, to exclude tracks that only branch off or cross the route.
MIN_PIECE_LENGTH_M = 30.0
# A merged line shorter than this fraction of the mapped route is reported as partial.
FULL_COVERAGE_RATIO = 0.9

_CELL_M = 64
_TRACK_KEY = ("path", "record_no")


def assign_tracks(tracks: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each track to every stored route that matches at least half of its vertices."""
    points = _extract_finite_vertices(tracks, "size(geom) AS n_points")
    return (
        join_segments_within_radius(
            points,
            ("x", "y"),
            explode_segments(lines, "relcislo").drop("idx"),
            MAX_ROUTE_OFFSET_M,
            _CELL_M,
        )
        .groupBy(*_TRACK_KEY, "relcislo", "n_points")
        .agg(expr("int(count(DISTINCT idx)) AS n_on_route"))
        .filter("2 * n_on_route >= n_points")
    )


def conflate(tracks: DataFrame, elements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return, for each catalogued route, the surveyed track pieces ``geom`` that follow its mapped member ways.

    Pieces are sliced from the tracks unchanged, including heights and measures, so a 'merged' row can be
    delivered like any new survey. The ``status`` is 'partial' if the pieces merge but ``surveyed_m`` is well
    below ``mapped_m``. Any other status is the reason the merge failed, 'not_mapped' or 'not_surveyed'.
    """
    tracks = stage(
        first_per_key(
            tracks.selectExpr(*_TRACK_KEY, "geom"), ["geom"], "path, record_no"
        )
    )
    member_segments = stage(_extract_member_segments(elements, catalogue))
    matched_vertices = (
        join_segments_within_radius(
            _extract_finite_vertices(tracks),
            ("x", "y"),
            member_segments,
            MAX_ROUTE_OFFSET_M,
            _CELL_M,
        )
        .selectExpr("relcislo", *_TRACK_KEY, "idx", "x", "y", "true AS on_route")
        .distinct()
    )
    pieces = (
        stretches(
            matched_vertices,
            "on_route",
            "sum(step_m) AS piece_m",
            keys=["relcislo", *_TRACK_KEY],
        )
        .filter("piece_m > 0")
        .join(tracks, list(_TRACK_KEY))
        .selectExpr(
            "*", "slice(geom, start_order + 1, end_order - start_order + 1) AS piece"
        )
        .filter(f"piece_m >= {double(MIN_PIECE_LENGTH_M)} OR size(piece) = size(geom)")
        .groupBy("relcislo")
        .agg(
            *exprs(
                "sum(piece_m) AS surveyed_m",
                "sort_array(collect_list(struct(path, record_no, start_order, piece))).piece AS geom",
            )
        )
    )
    mapped_lengths = member_segments.groupBy("relcislo").agg(
        expr(f"sum({distance(*SEGMENT)}) AS mapped_m")
    )
    status_rules = {
        "not_mapped": "mapped_m IS NULL",
        "not_surveyed": "status IS NULL",
        "partial": f"status = 'merged' AND surveyed_m < {double(FULL_COVERAGE_RATIO)} * mapped_m",
    }
    return (
        catalogue.join(mapped_lengths, "relcislo", "left")
        .join(merge_pieces(pieces), "relcislo", "left")
        .selectExpr(
            "relcislo",
            f"coalesce({first_violated_rule(status_rules)}, status) AS status",
            "coalesce(mapped_m, 0D) AS mapped_m",
            "coalesce(surveyed_m, 0D) AS surveyed_m",
            "geom",
        )
    )


def _extract_finite_vertices(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        vertices(tracks, *_TRACK_KEY, *extra_columns)
        .drop("z", "m")
        .filter(f"{is_finite('x')} AND {is_finite('y')}")
    )


def _extract_member_segments(elements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the distinct segments of each catalogued route's member ways, projected to the national grid."""
    relations = osm.extract_route_relations(elements).join(
        catalogue, "relcislo", "semi"
    )
    ways = relations.selectExpr("relcislo", f"explode({osm.MEMBER_LINES}) AS geom")
    lonlat_segments = explode_segments(ways, "relcislo").drop("idx").distinct()
    return to_krovak(
        to_krovak(lonlat_segments, ("ax", "ay"), ("ax", "ay")),
        ("bx", "by"),
        ("bx", "by"),
    )
