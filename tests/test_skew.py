"""Tests that spatial hotspots and skewed groups produce complete results with bounded work."""

from random import Random

import numpy as np
import pytest

from tests.brute.base import components
from tests.brute.geometry import Segments
from tests.compare import assert_same_rows, explain_plan, sorted_rows
from trackbed.operators.graphs import connected_components
from trackbed.operators.nearest import SegmentIndex
from trackbed.operators.proximity import (
    link_lower_id_neighbours,
    join_points_within_radius,
)
from trackbed.operators.tiles import FootprintIndex, sample_first_tile
from trackbed.plans import lidar, routes, stations


def test_nearest_line_matches_brute_force_across_distance_scales(tight):
    rng = Random(3)

    def random_point(centre=(14.0, 50.0), max_exponent=0.5):
        stddev = 10 ** rng.uniform(-5, max_exponent)
        return tuple(value + rng.gauss(0, stddev) for value in centre)

    lines = {
        key: [start := random_point(), random_point(start, -2)] for key in range(250)
    }
    points = [(key, *random_point()) for key in range(600)]
    rows = [(key, 0, *a, *b) for key, (a, b) in lines.items()]
    index = SegmentIndex(
        tight.createDataFrame(rows, ["line_id", "idx", "ax", "ay", "bx", "by"])
    )
    matches = index.nearest(
        tight.createDataFrame(points, ["key", "lon", "lat"]), ["key"]
    )
    reference = Segments(lines)
    expected_rows = [(key, *reference.nearest(lon, lat)) for key, lon, lat in points]
    assert index.has_crowds
    assert_same_rows(
        matches.select("key", "line_id", "snap_x", "snap_y", "dist").toArrow(),
        expected_rows,
    )


def test_nearest_selection_adds_no_shuffle_after_salted_join(tight):
    segments = tight.range(1).selectExpr(
        "id AS line_id",
        "0 AS idx",
        "14D AS ax",
        "50D AS ay",
        "14.01D AS bx",
        "ay AS by",
    )
    points = tight.range(200).selectExpr(
        "id AS key", "14 + id / 1e6 AS lon", "50D AS lat"
    )
    matches = SegmentIndex(segments)._nearest_beside(points, ["key"])
    post_join_plan, _ = explain_plan(matches).split("SortMergeJoin", 1)
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan
    assert sorted_rows(matches, "key", "line_id") == [(key, 0) for key in range(200)]


def test_dense_cluster_is_connected_without_emitting_all_pairs(tight):
    coords = np.random.default_rng(4).normal(0, 0.0004, (1500, 2))
    coords[::3] = coords[0]
    rows = [(key, *point) for key, point in enumerate(coords.tolist())]
    edges = sorted_rows(
        link_lower_id_neighbours(tight.createDataFrame(rows, ["id", "x", "y"]), 0.001)
    )
    adjacency = np.tril(np.hypot(*(coords[:, None] - coords).T) <= 0.001, -1)
    assert len(edges) < adjacency.sum() / 10
    assert dict(edges[::-1]) == {
        key: row.argmax() for key, row in enumerate(adjacency) if row.any()
    }
    assert components(range(1500), edges) == components(
        range(1500), np.argwhere(adjacency).tolist()
    )


@pytest.mark.parametrize("place", ["id", "hash(id)"])
def test_long_chain_forms_one_component_regardless_of_partitioning(tight, place):
    nodes = tight.range(-1, 1001).selectExpr("id AS node")
    edges = tight.range(1000).selectExpr(
        "id AS src", "id + 1 AS dst", f"{place} AS place"
    )
    assert sorted_rows(
        connected_components(nodes, edges).groupBy("component").count()
    ) == [(-1, 1), (0, 1001)]


def test_overlapping_tiles_are_pruned_before_point_join(table, tight):
    rng = Random(5)
    overlapping_tiles = [
        (rid, "S", rng.uniform(0, 9), rng.uniform(0, 9), 5.0, 32, 32, [])
        for rid in range(600)
    ]
    assert (
        FootprintIndex(table("dmr_tiles", overlapping_tiles, tight)).filed.count() < 300
    )


@pytest.fixture
def hot_points(spark):
    """Return points with a third at one location, in a session with broadcasts and AQE skew handling disabled."""
    session = spark.newSession()
    settings = {
        "spark.trackbed.broadcastRows": "0",
        "spark.trackbed.broadcastTerrainCells": "0",
        "spark.trackbed.taskRows": "1000",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id < 20000, 0, id * 5) + 1D AS x", "-1D AS y"
    )


def assert_skewed_rows_are_balanced(df):
    partition_sizes = [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_hot_tile_is_split_across_partitions(table, hot_points):
    tiles = table(
        "dmr_tiles", [(1, "S", 0.0, 0.0, 5.0, 1, 1, [200.0])], hot_points.sparkSession
    )
    sampled = sample_first_tile(hot_points, tiles)
    assert sampled.count() == 60_000
    assert_skewed_rows_are_balanced(sampled.filter("terrain_z IS NOT NULL"))


def test_hot_cell_is_split_across_partitions(hot_points):
    target = hot_points.sparkSession.sql("SELECT 1D AS east, -2D AS north")
    assert_skewed_rows_are_balanced(
        join_points_within_radius(
            hot_points, ("x", "y"), target, ("east", "north"), 2.0
        )
    )


def test_coverage_estimate_ignores_order_and_duplicates(spark):
    point_cloud = spark.range(60_000, numPartitions=1).selectExpr(
        "'S' AS sheet_id", "id * 5D AS x", "0D AS y", "1D AS z"
    )
    baseline, with_duplicates = (
        sorted_rows(
            lidar.estimate_coverage(lidar.build_coverage_sketches(points)),
            "approx_cells",
        )
        for points in (
            point_cloud,
            point_cloud.union(point_cloud.filter("x > 999")).repartition(5),
        )
    )
    assert baseline == with_duplicates and baseline[0][0] == pytest.approx(
        60_000, rel=0.05
    )


def test_station_join_is_an_equi_join_on_pruned_scans(odd):
    lines = routes.filter_route(odd.read("processed_routes_line"), 1)
    plan = explain_plan(
        stations.station_relation(
            routes.reproject_vertices_to_wgs84(lines), odd.read("all_stations")
        )
    )
    assert "EqualTo(relcislo,1)" in plan
    assert not any(name in plan for name in ("Cartesian", "NestedLoop", "Python"))
    assert plan.count("ATAN2") == 3, "the reprojection was copied into a filter"
