"""Tests for assembling one line per route from overlapping surveys."""

from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute.base import points
from tests.compare import sorted_rows
from tests.formats import response_body, osm_element, osm_member
from tests.odd_tables import MONDAY, point_at, lon_lat_at, with_measures
from tests.stops import stopped_before
from trackbed import Database
from trackbed.jobs import freshness
from trackbed.jobs.layers import assemble_lines
from trackbed.jobs.route_refresh import LINES_TABLE, backfill_assembled_lines
from trackbed.kernels.covers import cheapest_cover, main_course
from trackbed.sources.osm import read_elements

INTERVALS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(1, 3), st.integers(0, 9)),
    min_size=1,
    max_size=5,
)


def make_way(a, b, length=None):
    return {
        "ax": a.real,
        "ay": a.imag,
        "bx": b.real,
        "by": b.imag,
        "length": length or abs(b - a),
    }


def make_track_axis(start_x, end_x, north=0.0, z=300.0):
    step = 10 if start_x < end_x else -10
    return with_measures(
        [point_at(x, north, z) for x in range(start_x, end_x + step // 10, step)]
    )


@settings(max_examples=200, deadline=None)
@given(INTERVALS)
def test_cheapest_cover_matches_brute_force_minimum(specs):
    intervals = [
        {"from_m": start, "to_m": start + length, "cost": cost}
        for start, length, cost in specs
    ]
    positions = range(
        min(start for start, *_ in specs),
        max(interval["to_m"] for interval in intervals),
    )

    def compute_cost(choices):
        num_joints = sum(index is not None for index, _ in groupby(choices))
        return 3 * num_joints + sum(
            8 if index is None else intervals[index]["cost"] for index in choices
        )

    candidates = [
        [
            None,
            *(
                n
                for n, interval in enumerate(intervals)
                if interval["from_m"] <= pos < interval["to_m"]
            ),
        ]
        for pos in positions
    ]
    parts = cheapest_cover(intervals, joint_cost=3, gap_cost=8)
    selected = [
        next(
            (
                part["interval"]
                for part in parts
                if part["from_m"] <= pos < part["to_m"]
            ),
            None,
        )
        for pos in positions
    ]
    assert all(choice in allowed for choice, allowed in zip(selected, candidates))
    assert compute_cost(selected) == min(map(compute_cost, product(*candidates)))


def test_main_course_skips_sidings_and_duplicates_and_spans_gaps():
    ways = [
        make_way(100, 0),
        make_way(300, 400),
        make_way(100, 100 + 30j),
        make_way(100, 200),
        make_way(200, 100),
        make_way(150 + 4j, 170 + 4j),
    ]
    assert [tuple(step.values()) for step in main_course(ways)] == [
        (0, 0, True),
        (3, 100, False),
        (1, 300, False),
    ]


def test_main_course_traverses_entire_ring():
    path = main_course([make_way(0, 100), make_way(100, 100j), make_way(100j, 0)])
    assert sorted(step["way"] for step in path) == [0, 1, 2]
    assert main_course([make_way(0, 0, 500)]) == [
        {"way": 0, "from_m": 0, "backwards": False}
    ]


def test_assembles_one_line_from_overlapping_and_parallel_axes(tight, table, tmp_path):
    axes = {
        "runs on before the start": make_track_axis(-200, 300),
        "overlaps it, drawn backwards": make_track_axis(605, 205, 0.3),
        "repeats that": make_track_axis(605, 205, 0.3),
        "lies beside all": make_track_axis(0, 1000, 4),
        "has no heights": make_track_axis(600, 1000, z=0.0),
        "misses by a metre": make_track_axis(606, 1006),
        "is drawn beside the map": make_track_axis(0, 1000, 500),
        "stops short": make_track_axis(0, 300, 1000),
        "starts again": make_track_axis(500, 1000, 1000),
        "is a part": make_track_axis(0, 300, 1500),
    }
    osm_routes = {
        1: [[(0, 0), (400, 0)], [(1000, 0), (500, 0)], [(400, 0), (420, 30)]],
        2: [[(0, 500), (300, 500), (350, 520), (650, 520), (700, 500), (1000, 500)]],
        **{
            route_id: [[(0, north), (1000, north)]]
            for route_id, north in ((3, 1000), (4, 1500), (5, 2000))
        },
    }
    relations = (
        osm_element(
            "relation",
            route_id,
            members=[
                osm_member("way", 1, [lon_lat_at(*coord) for coord in line])
                for line in lines
            ],
        )
        for route_id, lines in osm_routes.items()
    )
    tracks_df = table(
        "map_routes",
        [(0, name, 1, None, None, None, None, line) for name, line in axes.items()],
        tight,
    )
    elements_df = read_elements(
        table(
            "osm_responses",
            [(1, MONDAY, "route", 200, response_body(*relations))],
            tight,
        )
    )
    catalogue_df = table(
        "osm_data_index", [(route_id, None, None) for route_id in range(1, 7)], tight
    )
    database = Database(tight, str(tmp_path), {"osm_data_index": catalogue_df})
    report = (
        assemble_lines(database, tracks_df, elements_df, "one")
        .orderBy("relcislo")
        .collect()
    )

    assert [row.status for row in report] == [
        "whole",
        "whole",
        "gap",
        "partial",
        "not_surveyed",
        "not_mapped",
    ]
    assert report[2].max_joint_m == pytest.approx(200)
    selected_pieces = sorted_rows(
        database.read("assembled_pieces").filter("relcislo = 1"), "piece_no", "path"
    )
    assert [path for _, path in selected_pieces] == [
        list(axes)[index] for index in (0, 1, 5)
    ]
    lines = {
        row["relcislo"]: points(row["geom"])
        for row in database.read("assembled_lines").toArrow().to_pylist()
    }
    assert (lines[1][0], lines[1][-1]) == (point_at(0, 0), point_at(996, 0))
    assert all(
        0 < curr[0] - prev[0] <= 15 and curr[2] == 300
        for prev, curr in pairwise(lines[1])
    )
    assert lines[2] == [point[:3] for point in axes["is drawn beside the map"]]


def test_backfills_only_missing_lines_with_complete_valid_geometry(spark, database):
    def make_lines_df(elevations):
        geom_expr = "transform(heights, (z, at) -> struct(double(at) AS x, 0D AS y, double(z) AS z)) AS geom"
        df = spark.createDataFrame(
            list(elevations.items()), "relcislo bigint, heights array<int>"
        )
        return df.selectExpr("relcislo", geom_expr)

    metric_exprs = (
        f"0 AS {name}" for name in list(database["assembly_report"].schema.columns)[2:]
    )
    report_df = spark.range(1, 8).selectExpr(
        "id AS relcislo", "IF(id = 5, 'gap', 'whole') AS status", *metric_exprs
    )
    assembled_elevations = {
        **dict.fromkeys(range(1, 6), [400, 401]),
        6: [400, 0],
        7: [400, None],
    }
    database[LINES_TABLE].replace(
        make_lines_df({1: [300, 301], 2: [], 3: None}), "stored"
    )
    database["assembled_lines"].replace(
        make_lines_df(assembled_elevations), "assembled"
    )
    database["assembly_report"].replace(report_df, "assembled")

    with stopped_before(LINES_TABLE):
        backfill_assembled_lines(database, "adopted")
    backfill_assembled_lines(database, "adopted")
    start_elevations_df = database.read(LINES_TABLE).selectExpr(
        "relcislo", "geom[0].z AS z"
    )
    assert sorted_rows(start_elevations_df, "relcislo", "z") == [
        (1, 300),
        (2, 400),
        (3, 400),
        (4, 400),
    ]
    assert sorted_rows(
        freshness.read_changes(database, LINES_TABLE, "adopted"), "relcislo"
    ) == [(2,), (3,), (4,)]
