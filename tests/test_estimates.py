"""Tests for results with no single correct answer: models, path matching, conflation, curves and dangling endpoints."""

from cmath import exp

import pytest
from pyspark.sql.functions import expr

from tests.brute.base import group_by, mean
from tests.compare import sorted_rows
from tests.formats import response_body, osm_element, osm_member
from tests.odd_tables import MONDAY, point_at, lon_lat_at, with_measures
from trackbed import Database, InputTables
from trackbed.jobs.models import estimate_way_tag
from trackbed.plans import conflation, network, paths, routes, speeds, way_models
from trackbed.sources.osm import read_elements


def make_way(way_id, speed, *coords):
    return (
        way_id,
        None,
        None,
        None,
        speed,
        None,
        None,
        [lon_lat_at(*coord) for coord in coords],
    )


@pytest.mark.parametrize(
    ("target", "power", "other"),
    [(way_models.MAXSPEED, 1, "999"), (way_models.ELECTRIFIED, 2, "'no'")],
)
def test_model_beats_baseline_without_label_leakage(
    spark, data_root, tmp_path, target, power, other
):
    ways_df = InputTables(spark, str(data_root / "sf0.1")).read("osm_ways")
    database = Database(spark, str(tmp_path / "true"), {"osm_ways": ways_df})
    estimates_df = estimate_way_tag(database, target, "one")
    splits = group_by(
        estimates_df.join(ways_df.select("id", "usage"), "id").collect(),
        lambda row: row.split,
    )
    train_by_usage = group_by(splits["train"], lambda row: row.usage)
    mean_by_usage = {
        usage: mean(row.label for row in rows) for usage, rows in train_by_usage.items()
    }
    model_error = mean(
        abs(row.predicted - row.label) ** power for row in splits["test"]
    )
    baseline_error = mean(
        abs(mean_by_usage[row.usage] - row.label) ** power for row in splits["test"]
    )
    assert len(splits["test"]) >= 200 and model_error < 0.8 * baseline_error
    (reported_scores,) = sorted_rows(
        database.read("model_scores"), "n_test", "model_error", "baseline_error"
    )
    assert reported_scores == pytest.approx(
        (len(splits["test"]), model_error, baseline_error)
    )

    corrupted_df = ways_df.withColumn(
        target.tag, expr(f"IF(id % 5 = 0, {other}, {target.tag})")
    )
    rerun_df = estimate_way_tag(
        Database(spark, str(tmp_path / "spoiled"), {"osm_ways": corrupted_df}),
        target,
        "one",
    )
    assert sorted_rows(rerun_df, "id", "predicted") == sorted_rows(
        estimates_df, "id", "predicted"
    )


def test_predictions_are_null_without_training_data(database, table):
    database["osm_ways"].replace(
        table("osm_ways", [make_way(5, 80), make_way(6, None)]), "one"
    )
    estimates_df = estimate_way_tag(database, way_models.MAXSPEED, "one")
    assert sorted_rows(estimates_df) == [
        (5, "test", 80, None),
        (6, "unlabelled", None, None),
    ]


def test_path_matching_ignores_nearer_bridge_and_siding(table, tight):
    main_line = [
        make_way(1, 100, (0, 2), (200, 2)),
        make_way(2, None, (200, 2), (204, 2)),
        make_way(3, 100, (204, 2), (600, 2)),
    ]
    bridge = make_way(4, 160, (70, -0.5), (130, 0.5))
    siding = make_way(5, 20, (204, 2), (220, 0), (330, 0))
    way_after_gap = make_way(6, 60, (700, 2), (800, 2))
    bridge_in_gap = make_way(7, 160, (650, -40), (650, 40))
    ways_df = table(
        "osm_ways", [*main_line, bridge, siding, way_after_gap, bridge_in_gap], tight
    )
    points_df = routes.even_lines(
        table("processed_routes_line", [(1, [point_at(0, 0), point_at(800, 0)])], tight)
    ).points()
    assert {(4,), (5,)} < set(
        sorted_rows(
            speeds.match_nearest_ways(points_df, speeds.way_index(ways_df)), "way_id"
        )
    )
    steps = sorted_rows(
        paths.match_paths(points_df, ways_df), "step_no", "path_no", "way_id"
    )
    assert steps == [(0, 0, 1), (1, 0, 2), (2, 0, 3), (3, None, None), (4, 1, 6)]


def test_path_matching_follows_main_line_through_dense_yard(table, tight):
    yard_ways = [
        make_way(way_id, 20, (150, way_id - 30.5), (250, way_id - 29.5 + way_id % 7))
        for way_id in range(2, 60)
    ]
    ways_df = table(
        "osm_ways", [make_way(1, 100, (0, 0.1), (400, 0.1)), *yard_ways], tight
    )
    points_df = routes.even_lines(
        table("processed_routes_line", [(1, [point_at(0, 0), point_at(395, 0)])], tight)
    ).points()
    assert sorted_rows(
        paths.match_paths(points_df, ways_df), "way_id", "start_order", "end_order"
    ) == [(1, 0, 38)]


def match_paths_with_limits(spark, table, route, ways, cell_rows, block_rows):
    session = spark.newSession()
    session.conf.set("spark.trackbed.cellRows", str(cell_rows))
    session.conf.set("spark.trackbed.blockRows", str(block_rows))
    points_df = routes.even_lines(
        table("processed_routes_line", [(1, route)], session)
    ).points()
    steps_df = paths.match_paths(points_df, table("osm_ways", ways, session))
    return sorted_rows(
        steps_df, "step_no", "path_no", "way_id", "start_order", "end_order"
    )


@pytest.mark.parametrize("cell_rows", [8, 512, 10**6])
def test_path_matching_finds_short_yard_connector_that_is_never_nearest(
    spark, table, cell_rows
):
    main_line = [
        make_way(1, 100, (0, 2), (200, 2)),
        make_way(2, 100, (200, 2), (204, 2)),
        make_way(3, 100, (204, 2), (600, 2)),
    ]
    siding = make_way(4, 20, (80, 0), (330, 0))
    yard_ways = [
        make_way(10 + k, 20, *((120 + 2 * step, 8 + k / 2) for step in range(90)))
        for k in range(22)
    ]
    steps = match_paths_with_limits(
        spark,
        table,
        [point_at(0, 0), point_at(595, 0)],
        [*main_line, siding, *yard_ways],
        cell_rows,
        32_768,
    )
    assert steps == [(0, 0, 1, 0, 18), (1, 0, 2, 19, 19), (2, 0, 3, 20, 58)]


@pytest.mark.parametrize("block_rows", [7, 300, 32_768])
def test_path_matching_selects_connected_parallel_track_across_block_boundaries(
    spark, table, block_rows
):
    """The through track, which is mapped twice, is selected even though a dead end is slightly nearer for 6 km."""
    ways = [
        make_way(1, 20, *((east, 1.0) for east in range(0, 6001, 200))),
        *(
            make_way(way_id, 100, *((east, -1.1) for east in range(0, 6001, 200)))
            for way_id in (2, 3)
        ),
        make_way(4, 100, (6000, -1.1), (6005, -1.1), (6500, 0)),
    ]
    route = [point_at(east, 0) for east in (*range(5, 6400, 100), 6500)]
    assert match_paths_with_limits(spark, table, route, ways, 512, block_rows) == [
        (0, 0, 2, 0, 598),
        (1, 0, 4, 599, 648),
    ]


def test_conflation_extracts_track_matching_osm_route(table):
    west = with_measures(
        [point_at(east, 0, 300.0 + east) for east in range(-100, 201, 20)]
    )
    east = with_measures(
        [point_at(east, 0, 300.0 + east) for east in range(400, 199, -20)]
    )
    branch = with_measures([point_at(200 + 10 * step, 3 * step) for step in range(12)])
    parallel = with_measures([point_at(east, 20) for east in range(0, 400, 20)])
    lines = west, east, east, branch, parallel
    tracks_df = table(
        "map_routes",
        [
            (n, "tracks/a.shp", n, None, None, None, None, line)
            for n, line in enumerate(lines)
        ],
    )
    osm_routes = {
        1: [lon_lat_at(0, 1), lon_lat_at(400, 1)],
        2: [lon_lat_at(0, 900), lon_lat_at(50, 900)],
    }
    osm_routes[4] = [lon_lat_at(0, 21), lon_lat_at(2000, 21)]
    relations = (
        osm_element("relation", route_id, members=[osm_member("way", 1, line)])
        for route_id, line in osm_routes.items()
    )
    elements_df = read_elements(
        table("osm_responses", [(1, MONDAY, "route", 200, response_body(*relations))])
    )
    catalogue_df = table(
        "osm_data_index", [(route_id, None, None) for route_id in (1, 2, 3, 4)]
    )
    results = (
        conflation.conflate(tracks_df, elements_df, catalogue_df)
        .orderBy("relcislo")
        .collect()
    )
    assert [row.status for row in results] == [
        "merged",
        "not_surveyed",
        "not_mapped",
        "partial",
    ]
    assert [list(map(tuple, part)) for part in results[0].geom] == [west[5:], east]
    assert (results[0].surveyed_m, results[0].mapped_m) == pytest.approx(
        (400, 400), abs=0.1
    )


def make_alignment(spacing, *segments):
    """Build a line from ``(length, curvature)`` segments, with a vertex every ``spacing`` metres."""
    vertices, heading = [0j], 0.3
    for length, curvature in segments:
        for _ in range(length // spacing):
            vertices.append(
                vertices[-1] + spacing * exp(1j * (heading + curvature * spacing / 2))
            )
            heading += curvature * spacing
    return [point_at(vertex.real, vertex.imag) for vertex in vertices]


def test_curves_do_not_depend_on_vertex_spacing(table, tight):
    arcs = {
        spacing: make_alignment(spacing, (500, 0), (1000, 1 / 1000), (500, 0))
        for spacing in (10, 25, 50, 100)
    }
    other_lines = {
        1: make_alignment(25, (2000, 0)),
        2: make_alignment(25, (200, 0), (400, -1 / 500), (400, 1 / 800), (200, 0)),
    }
    curves_df = routes.detect_curves(
        table("processed_routes_line", list((arcs | other_lines).items()), tight)
    )
    curves_by_route = group_by(
        curves_df.orderBy("from_m").collect(), lambda row: row.relcislo
    )
    for spacing in arcs:
        (curve,) = curves_by_route[spacing]
        assert curve.direction == "left"
        assert (curve.from_m, curve.length_m, curve.min_radius_m) == pytest.approx(
            (500, 1000, 1000), rel=0.03
        )
    assert 1 not in curves_by_route
    assert [
        (curve.direction, round(curve.min_radius_m)) for curve in curves_by_route[2]
    ] == [("right", 500), ("left", 800)]


def test_near_miss_detection_flags_dangling_endpoints_but_not_buffer_stops(table):
    ways = [
        make_way(1, 100, *((east, 0) for east in range(0, 1001, 100))),
        make_way(2, 60, (150, 200), (150, 1)),  # Undershoots.
        make_way(3, 60, (250, 200), (250, -0.1)),  # Overshoots.
        make_way(
            4, 20, (300, 0), (330, 3), (450, 3)
        ),  # A siding that ends beside the main line.
        make_way(
            5, 20, (500, 0), (520, 2)
        ),  # A stub that barely diverges from the main line.
        make_way(
            6, 20, (600, 0), (690, 10), (750, 10), (830, 1)
        ),  # A loop that misses its second turnout.
        make_way(7, 100, (1002, 0), (1200, 0)),  # Continues the main line after a gap.
        make_way(8, 60, (950, 200), (950, 9)),  # Ends outside the near-miss tolerance.
    ]
    near_misses_df = network.find_near_miss_ends(table("osm_ways", ways))
    expected_rows = [
        (1, 7, True),
        (2, 1, True),
        (3, 1, True),
        (6, 1, False),
        (7, 1, True),
    ]
    assert (
        sorted_rows(near_misses_df, "way_id", "near_way_id", "separates")
        == expected_rows
    )
    assert all(
        0 < row.gap_deg <= network.NEAR_MISS_DEG for row in near_misses_df.collect()
    )
