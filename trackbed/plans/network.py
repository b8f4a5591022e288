"""Inventory and topology analysis of the mapped rail network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.crs import ellipsoid_distance
from trackbed.functions.geometry import SEGMENT, distance, z_order
from trackbed.functions.sql import double, exprs, listed
from trackbed.operators import intersections
from trackbed.operators.biconnected import biconnected_components
from trackbed.operators.graphs import (
    connected_components,
    build_star_edges,
    with_component_sizes,
)
from trackbed.operators.lines import explode_segments, vertices
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.proximity import join_segments_within_radius
from trackbed.operators.sequences import assign_ids
from trackbed.runtime import stage, stage_join_side

# A dangling end within this distance (about 4 m) of another way may have been meant to connect to it.
NEAR_MISS_DEG = 5e-5
# Tracks are parallel if they diverge by less than 1 in 20, a shallower angle than a turnout.
PARALLEL_SINE = 0.05
# Parallel tracks must also be more than about 1 m apart. Any closer, and one is a continuation of the other.
SAME_TRACK_DEG = 1e-5

_CELL_SIZE_DEG = 2**-10
_ROLLUP_COLUMNS = ("usage", "electrified", "voltage")


def compute_inventory(ways: DataFrame) -> DataFrame:
    """Aggregate way counts and track kilometres by usage, electrification and voltage, with subtotals.

    ``depth`` is the number of those columns that a row is grouped by.
    """
    sum_aggs = exprs(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("n_ways", "km", "km_without_speed")
        )
    )
    group_totals = (
        explode_segments(ways, *_ROLLUP_COLUMNS, "maxspeed", keep_empty=True)
        .selectExpr(
            *_ROLLUP_COLUMNS,
            "int(coalesce(idx, 0) = 0) AS n_ways",
            f"{ellipsoid_distance(*SEGMENT)} / 1000 AS km",
            "IF(maxspeed IS NULL, km, 0D) AS km_without_speed",
        )
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(*sum_aggs)
    )
    subtotals = group_totals.groupingSets(
        [_ROLLUP_COLUMNS[:depth] for depth in (1, 2, 3)], *_ROLLUP_COLUMNS
    ).agg(
        *exprs(f"{len(_ROLLUP_COLUMNS)} - bit_count(grouping_id()) AS depth"), *sum_aggs
    )
    grand_total = group_totals.agg(*sum_aggs).selectExpr("0 AS depth", "*")
    return subtotals.selectExpr("depth", "* EXCEPT (depth)").unionByName(
        grand_total, allowMissingColumns=True
    )


def components(ways: DataFrame) -> DataFrame:
    """Return the connected component of each way. Ways are connected if they share a vertex."""
    return with_component_sizes(_find_way_components(ways)).selectExpr(
        "node AS way_id", "component AS component_id", "size AS component_ways"
    )


def find_near_miss_ends(ways: DataFrame) -> DataFrame:
    """Return dangling ends that undershoot or overshoot another way, along with that way and the gap size.

    Buffer stops beside a parallel track are excluded, as are stubs whose last segment branches off
    the nearby way. ``separates`` is true if the two ways are in different connected components.
    """
    segment_length = distance(*SEGMENT)
    end_segment_length = distance("back.x", "back.y", "lon", "lat")
    sine = f"try_divide(abs((lon - back.x) * (by - ay) - (lat - back.y) * (bx - ax)), {end_segment_length} * {segment_length})"
    lateral_offset = f"try_divide(abs((lon - ax) * (by - ay) - (lat - ay) * (bx - ax)), {segment_length})"
    is_parallel = f"{sine} < {double(PARALLEL_SINE)} AND {lateral_offset} > {double(SAME_TRACK_DEG)}"
    segments = (
        explode_segments(ways, "id AS near_way_id")
        .drop("idx")
        .filter("ax <> bx OR ay <> by")
    )
    near_misses = (
        join_segments_within_radius(
            _find_dangling_ends(ways),
            ("lon", "lat"),
            segments,
            NEAR_MISS_DEG,
            _CELL_SIZE_DEG,
        )
        .filter("near_way_id <> way_id")
        .groupBy("way_id", "lon", "lat", "near_way_id")
        .agg(
            expr(f"min(struct(dist, {is_parallel} AS alongside)) AS nearest"),
            expr(
                "bool_or(back.x = ax AND back.y = ay OR back.x = bx AND back.y = by) AS leaves"
            ),
        )
        .filter("NOT (nearest.alongside OR leaves)")
    )
    way_components = _find_way_components(ways)
    return (
        near_misses.join(
            way_components.selectExpr("node AS way_id", "component AS own"), "way_id"
        )
        .join(
            way_components.selectExpr("node AS near_way_id", "component AS other"),
            "near_way_id",
        )
        .groupBy("way_id", "lon", "lat")
        .agg(
            expr(
                "min(struct(own = other AS joined, nearest.dist, near_way_id)) AS worst"
            )
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.near_way_id",
            "worst.dist AS gap_deg",
            "NOT worst.joined AS separates",
        )
    )


def find_segment_intersections(ways: DataFrame) -> DataFrame:
    """Find intersections between way segments, including self-intersections, treating lon/lat as planar."""
    return intersections.find_intersections(
        explode_segments(ways, "id AS line_id"), _CELL_SIZE_DEG
    )


def find_unnoded_crossings(segment_intersections: DataFrame) -> DataFrame:
    """Return crossings, touches and overlaps that have no junction: bridges, unnoded turnouts and duplicate lines."""
    crossings = segment_intersections.select(
        "line_a", "idx_a", "line_b", "idx_b", "kind", "x", "y", "shared"
    )
    return crossings.toDF(
        "way_a", "segment_a", "way_b", "segment_b", "kind", "lon", "lat", "overlap_deg"
    )


def split_ways_at_intersections(
    ways: DataFrame, segment_intersections: DataFrame
) -> DataFrame:
    """Split all ways at the given intersections, keeping their tags. A zero-length way is kept as piece 0."""
    pieces = intersections.split_lines_at_intersections(
        explode_segments(ways, "id AS line_id"), segment_intersections
    ).toDF("id", "piece_no", "piece")
    return ways.join(pieces.hint("merge"), "id", "left").selectExpr(
        "* EXCEPT (geom, piece_no, piece)",
        "coalesce(piece_no, 0) AS piece_no",
        "coalesce(piece, geom) AS geom",
    )


def flag_critical_segments(ways: DataFrame) -> DataFrame:
    """Flag the segments (cut edges) and endpoints (articulation points) whose removal would disconnect the network.

    Nodes are the distinct vertices of all ways, and duplicate segments form a single edge. ``cut_off`` is the number
    of nodes that removing a ``critical`` segment would disconnect. Segments in the same biconnected component (block),
    identified by its minimum ``block_way, block_idx``, provide alternative paths for each other. An endpoint is
    critical if it belongs to more than one block.
    """
    segments = stage(
        explode_segments(ways, "id AS way_id").filter("ax <> bx OR ay <> by")
    )
    endpoints = (
        segments.selectExpr("stack(2, ax, ay, bx, by) AS (x, y)")
        .groupBy("x", "y")
        .agg(expr("count(1) AS size"))
    )
    nodes = stage(
        assign_ids(
            endpoints.selectExpr("*", f"{z_order('x', 'y')} AS place"),
            ["place", "x", "y"],
            "node",
        )
    )
    for end in "ab":
        position_key = [f"{end}x", f"{end}y"]
        node_lookup = GroupLookup(
            nodes.select("x", "y", "size", "node").toDF(*position_key, "size", end),
            position_key,
        )
        segments = node_lookup.join(segments, salt="way_id, idx").drop(
            "size", *node_lookup.keys
        )
    segments = stage(
        segments.selectExpr("*", "least(a, b) AS src", "greatest(a, b) AS dst")
    )
    edges = segments.groupBy("src", "dst").agg(
        *exprs("count(1) AS size", "min(struct(way_id, idx)) AS first")
    )
    edges = stage(assign_ids(edges, ["src", "dst"], "edge"))

    edges = stage(
        edges.join(biconnected_components(edges.select("edge", "src", "dst")), "edge")
    )
    block_lookup = GroupLookup.of(edges, ["block"], "min(first) AS name")
    labelled_edges = block_lookup.join(
        edges.withColumnRenamed("size", "copies"), salt="edge"
    )
    edge_lookup = GroupLookup(
        labelled_edges.selectExpr("src", "dst", "copies AS size", "name", "cut_off"),
        ["src", "dst"],
    )
    enriched = edge_lookup.join(segments, salt="way_id, idx").drop("size")
    node_stats = edges.selectExpr(
        "explode(array(src, dst)) AS node", "size", "block"
    ).groupBy("node")
    node_stats = stage(
        node_stats.agg(
            *exprs("sum(size) AS size", "min(block) < max(block) AS critical")
        )
    )
    for end, flag_column in (("a", "start_critical"), ("b", "end_critical")):
        enriched = (
            GroupLookup(node_stats.toDF(end, "size", flag_column), [end])
            .join(enriched, salt="way_id, idx")
            .drop("size")
        )
    return enriched.selectExpr(
        "way_id",
        "idx",
        "name.way_id AS block_way",
        "name.idx AS block_idx",
        "cut_off > 0 AS critical",
        "cut_off",
        "start_critical",
        "end_critical",
    )


def _find_way_components(ways: DataFrame) -> DataFrame:
    edges = build_star_edges(vertices(ways, "id"), "id", "x", "y").selectExpr(
        "src", "dst", f"{z_order('x', 'y')} AS place"
    )
    return connected_components(ways.selectExpr("id AS node"), edges)


def _find_dangling_ends(ways: DataFrame) -> DataFrame:
    """Return endpoints ``way_id, lon, lat`` that no way visits again, with the adjacent distinct vertex ``back``."""
    endpoint_structs = listed(
        f"struct({line}[0] AS tip, get(filter({line}, p -> p <> element_at(geom, {end_idx})), 0) AS back)"
        for line, end_idx in (("geom", 1), ("reverse(geom)", -1))
    )
    visit_count = (
        "size(filter(geom, (p, i) -> p = tip AND NOT get(geom, i - 1) <=> tip))"
    )
    shared_vertices = (
        vertices(ways, "id")
        .groupBy("x", "y")
        .agg(expr("min(id) < max(id) AS shared"))
        .filter("shared")
    )
    return (
        ways.selectExpr(
            "id AS way_id",
            "geom",
            f"inline(IF(size(geom) > 0, array({endpoint_structs}), NULL))",
        )
        .filter(f"back IS NOT NULL AND {visit_count} = 1")
        .selectExpr("way_id", "tip.*", "back")
        .join(stage_join_side(shared_vertices), ["x", "y"], "anti")
        .withColumnsRenamed({"x": "lon", "y": "lat"})
    )
