"""Tests for grade segmentation, ground classification, contours and meshes on synthetic terrain of known shape."""

from collections import Counter
from itertools import pairwise, product
from math import dist, hypot
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute.base import group_by
from tests.brute.surfaces import optimal_segmentation
from tests.compare import explain_plan, rows_of, sorted_rows
from trackbed import Database
from trackbed.jobs import layers
from trackbed.kernels import delaunay, flips, segmentation
from trackbed.kernels.exact import to_integer_coordinates
from trackbed.operators import triangulation
from trackbed.operators.segmentation import find_optimal_sections
from trackbed.plans.contours import Contours

GRADES = st.lists(
    st.tuples(st.integers(1, 25), st.integers(-3, 3)), min_size=1, max_size=5
)


def session_with_limits(spark, **limits):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(f"spark.trackbed.{name}", str(value))
    return session


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def assert_delaunay(sites, triangles):
    """Assert that the triangles use every site, tile the convex hull and have empty circumcircles."""
    edges = Counter(
        edge for triangle in triangles for edge in pairwise([*triangle, triangle[0]])
    )
    assert set(edges.values()) == {1} and {a for a, _ in edges} == set(sites)
    assert all(
        cross_product(*edge, site) >= 0
        for edge in edges
        if edge[::-1] not in edges
        for site in sites
    )
    for triangle, site in product(triangles, sites):
        sq_dists = [(x - site[0]) ** 2 + (y - site[1]) ** 2 for x, y in triangle]
        assert (
            cross_product(*triangle)
            > 0
            >= sum(
                sq_dists[n] * cross_product(site, triangle[n - 2], triangle[n - 1])
                for n in range(3)
            )
        )


@settings(max_examples=60, deadline=None)
@given(GRADES, st.sampled_from([0, 0.1, 1]))
def test_single_block_segmentation_matches_brute_force(grades, noise):
    z = np.cumsum([0, *(grade / 8 for length, grade in grades for _ in range(length))])
    x = np.arange(len(z), dtype=float)
    z = z + noise * np.random.default_rng(1).standard_normal(len(z))
    ends = segmentation.solve(x, z, 0 * x, 0 * x, len(x), 1.0)["ends"]
    assert list(
        pairwise(segmentation.walk({"entry": 0, "ends": ends}))
    ) == optimal_segmentation(x, z)


@pytest.mark.parametrize("block_rows", [25, 64])
def test_sections_spanning_blocks_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.uniform(5, 15, 150))
    profiles = [
        0.01 * x,
        np.abs(x - 700) / 200,
        3 * np.sin(x / 90) + rng.normal(0, 0.2, 150),
        x[:1],
        x[:26],
    ]
    rows = [
        (key, n, x[n].item(), z.item())
        for key, profile in enumerate(profiles)
        for n, z in enumerate(profile)
    ]
    session = session_with_limits(spark, blockRows=block_rows)
    points = session.createDataFrame(rows, "key int, number bigint, x double, z double")
    expected_rows = [
        (key, *section)
        for key, z in enumerate(profiles)
        for section in optimal_segmentation(x[: len(z)], z)
    ]
    assert sorted_rows(
        find_optimal_sections(points.coalesce(1), ["key"], 1.0)
    ) == expected_rows and expected_rows[0] == (0, 0, 149)


def test_ground_filter_removes_roofs_and_noise_but_keeps_embankment(
    tight, table, tmp_path
):
    def get_class_and_offset(col, row):
        if 6 <= col < 12 and 6 <= row < 12 or (col, row) == (3, 20):
            return "object", 6
        return (
            ("low_noise", -30)
            if (col, row) == (12, 22)
            else ("ground", min(max(7 - abs(col - 32), 0), 4))
        )

    cells = list(product(range(45), range(30)))
    rows = [
        (
            "A",
            n,
            5.0 * col,
            5.0 * row,
            300 + row / 10 + get_class_and_offset(col, row)[1],
        )
        for n, (col, row) in enumerate(cells)
    ]
    database = Database(tight, str(tmp_path))
    points = table("lidar_points", rows + rows[:9], tight)
    expected_classes = [get_class_and_offset(*cell)[0] for cell in cells]
    assert sorted_rows(
        layers.classify_ground(database, points, "one"), "seq", "kind"
    ) == list(enumerate(expected_classes))
    assert sorted_rows(database.read("ground_points")) == [
        row for row in rows if expected_classes[row[1]] == "ground"
    ]


def test_hill_contours_form_ordered_rings_regardless_of_tile_and_block_size(
    spark, table
):
    def elevation_at(col, row):
        return 310.3 - hypot(col - 11.3, row - 12.6) * 0.7

    results = []
    for tile_size, block_size in ((24, 512), (6, 5)):
        cells = list(product(range(tile_size), repeat=2))
        tiles = [
            (
                rid,
                "A",
                5.0 * col - 62,
                62 - 5.0 * row,
                5.0,
                tile_size,
                tile_size,
                [elevation_at(col + c, row + r) for r, c in cells],
            )
            for rid, (col, row) in enumerate(product(range(0, 24, tile_size), repeat=2))
        ]
        contours = Contours(
            table(
                "dmr_tiles",
                tiles,
                session_with_limits(spark, fillBlockCells=block_size, taskRows=30),
            )
        )
        results.append(
            (sorted_rows(contours.summary()), sorted_rows(contours.vertices()))
        )
    for single_tile, multi_tile in zip(*results):
        np.testing.assert_allclose(single_tile, multi_tile, atol=1e-9)

    summary = results[1][0]
    lines = group_by(results[1][1], lambda row: row[:3])
    assert [row[0] for row in summary if row[5]] == [304, 306, 308] and not all(
        row[5] for row in summary
    )
    for *key, n_segments, length, is_closed in (row[:6] for row in summary):
        line = [row[4:] for row in lines[tuple(key)]]
        assert [row[3] for row in lines[tuple(key)]] == list(range(n_segments + 1))
        assert sum(dist(*segment) for segment in pairwise(line)) == pytest.approx(
            length
        ) and is_closed == (line[0] == line[-1])
        assert all(cross_product(*segment, (0, 0)) > 0 for segment in pairwise(line))


@settings(max_examples=100, deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=30)
)
def test_lattice_triangulation_has_empty_circumcircles(sites):
    sites = sorted(sites)
    apex_by_edge = delaunay.triangulate(*zip(*sites))
    if any(cross_product(sites[0], sites[-1], site) for site in sites):
        assert_delaunay(
            sites,
            [
                (sites[a], sites[b], sites[c])
                for (a, b), c in apex_by_edge.items()
                if a < min(b, c)
            ],
        )
    else:
        assert not apex_by_edge


def test_partitioned_sheet_has_same_mesh_and_reproduces_plane(spark, table, tmp_path):
    rng = Random(4)
    random_sites = [
        (rng.randrange(800) / 8, rng.randrange(800) / 8) for _ in range(330)
    ]
    sheets = {
        "lattice": list(product(np.arange(0.0, 80, 5).tolist(), repeat=2)),
        "lake": [
            (900.0, 30.0),
            *(site for site in random_sites if dist(site, (50, 50)) > 25),
        ],
        "line": [(float(n), 2.0 * n) for n in range(40)],
    }
    rows = [
        (name, n, x, y, 300 + x / 7 - y / 3)
        for name, sites in sheets.items()
        for n, (x, y) in enumerate(sites)
    ]
    session = session_with_limits(spark, meshSites=20, taskRows=200)
    database = Database(session, str(tmp_path))
    elevations = rows_of(
        layers.mesh_terrain(
            database, table("lidar_points", rows, session), "one"
        ).toArrow()
    )
    mesh = sorted_rows(database.read("terrain_triangles"))
    assert mesh == sorted_rows(triangulation.triangulate(table("lidar_points", rows)))
    for name in ("lattice", "lake"):
        triangles = [
            [(int(8 * x), int(8 * y)) for x, y, _ in vertices]
            for sheet, *vertices in mesh
            if sheet == name
        ]
        assert_delaunay({(int(8 * x), int(8 * y)) for x, y in sheets[name]}, triangles)

    non_null_counts = Counter(name for name, *_, z in elevations if z is not None)
    assert (
        non_null_counts["lattice"] == 16 * 16
        and non_null_counts["lake"] > 1500
        and not non_null_counts["line"]
    )
    origins = {
        name: (min(x for x, _ in sites), max(y for _, y in sites))
        for name, sites in sheets.items()
    }
    for name, row, col, z in elevations:
        x, y = origins[name][0] + 5 * col, origins[name][1] - 5 * row
        assert z is None or z == pytest.approx(300 + x / 7 - y / 3, 1e-12)


@settings(max_examples=100, deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=40),
    st.sampled_from([1, 0.01]),
)
def test_edge_flipping_matches_insertion_on_ties_and_near_ties(sites, spacing):
    points = np.array(sorted(sites)) * spacing - 835_988.5
    apex_by_edge = delaunay.triangulate(*to_integer_coordinates(*points.T.tolist()))
    mesh = delaunay.triangulate_groups(points, np.zeros(len(points), int))
    assert sorted(mesh.tolist()) == sorted(
        [a, b, c] for (a, b), c in apex_by_edge.items() if a < min(b, c)
    )


def test_mesh_is_unchanged_by_batch_size_or_edge_flip_fallback(monkeypatch):
    x, y, z = np.random.default_rng(5).integers(1, 12, (3, 300)).astype(float)
    points = pa.table(
        {
            "sheet_id": np.repeat([*"ABCD"], [150, 1, 49, 100]),
            "seq": range(300),
            "x": x,
            "y": y,
            "z": z,
        }
    )

    def build_mesh(batch_size):
        return sorted(
            rows_of(
                pa.Table.from_batches(
                    delaunay.mesh_sheets(points.to_batches(batch_size))
                )
            )
        )

    baseline = build_mesh(300)
    latest_z = {
        (sheet, x, y): z for sheet, _, x, y, z in rows_of(points) if sheet != "B"
    }
    assert {(row[0], *row[i : i + 3]) for row in baseline for i in (1, 4, 7)} == {
        (*key, z) for key, z in latest_z.items()
    }
    monkeypatch.setattr(delaunay, "_LOT_POINTS", 20)
    assert build_mesh(7) == build_mesh(300) == baseline
    monkeypatch.setattr(flips, "_TESTS_PER_SITE", 0)
    assert build_mesh(70) == baseline


def test_small_sheets_are_triangulated_with_a_single_shuffle(table):
    square = [(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (4.0, 5.0)]
    rows = [
        (sheet, n, x, y, 300.0) for sheet in "AB" for n, (x, y) in enumerate(square)
    ]
    mesh = triangulation.triangulate(table("lidar_points", rows))
    assert (
        "parquet" in explain_plan(mesh)
        and explain_plan(mesh).count("hashpartitioning") == 1
    )
    assert sorted_rows(mesh.groupBy("sheet_id").count()) == [("A", 4), ("B", 4)]
