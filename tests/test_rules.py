"""Tests for the transformation rules against hand-computed examples."""

import pytest

from tests.compare import sorted_rows
from tests.odd_tables import X0, Y0, point_at
from trackbed.functions import crs
from trackbed.functions.sql import alias_exprs
from trackbed.operators.gridding import SheetGrids
from trackbed.operators.reproject import to_krovak, to_laea, to_wgs84
from trackbed.plans import profiles, routes, speeds, stations


def test_krovak_control_point(spark):
    exprs = alias_exprs(
        {"_x": "-568991.00D", "_y": "-1050538.63D", **crs.krovak_to_wgs84()}
    )
    (bessel_arcseconds,) = sorted_rows(
        spark.range(1).selectExpr(*exprs),
        "degrees(_lon) * 3600",
        "degrees(_lat) * 3600",
    )
    assert bessel_arcseconds == pytest.approx(
        (16 * 3600 + 50 * 60 + 59.179, 50 * 3600 + 12 * 60 + 32.442), abs=0.001
    )


@pytest.mark.parametrize("flip", [False, True])
def test_equal_area_control_point(spark, flip):
    (actual,) = sorted_rows(
        to_laea(spark.sql("SELECT 5D AS lon, 50D AS lat"), flip=flip), "x", "y"
    )
    assert actual == pytest.approx(
        (3962799.45, 2999718.85)[:: -1 if flip else 1], abs=0.01
    )


def test_reprojection_round_trip_stays_within_five_centimetres(spark):
    grid_df = spark.range(400).selectExpr(
        "-9e5 + id % 20 * 3e4 AS east", "-13e5 + id div 20 * 2e4 AS north"
    )
    round_trip_df = to_krovak(to_wgs84(grid_df, ("east", "north")))
    assert round_trip_df.selectExpr("max(hypot(x - east, y - north))").first()[0] < 0.05


def test_way_runs(spark):
    cases = [
        ([1, 1, 2, 1, 3, 3], [(1, 0, 3), (3, 4, 5)]),
        ([1, 2, 1, 2, 1], [(1, 0, 1), (1, 3, 4), (2, 2, 2)]),
        ([1, 4, 1], [(1, 0, 2), (4, 1, 1)]),
        ([2, 1, 1, 2], [(1, 1, 2), (2, 0, 0), (2, 3, 3)]),
        ([1, 2, 2, 1], [(1, 0, 0), (1, 3, 3), (2, 1, 2)]),
        ([1, 2, 4], [(1, 0, 1), (4, 2, 2)]),
    ]
    speed_limits = {1: 80, 2: 40, 3: 120, 4: 80}
    rows = [
        (route_id, idx, way, speed_limits[way])
        for route_id, (ways, _) in enumerate(cases)
        for idx, way in enumerate(ways)
    ]
    matched_df = spark.createDataFrame(
        rows, "relcislo bigint, idx int, way_id bigint, maxspeed int"
    )
    runs = sorted_rows(
        speeds.aggregate_way_runs(speeds.despike(matched_df)),
        "relcislo",
        "way_id",
        "start_order",
        "end_order",
    )
    assert runs == [
        (route_id, *run)
        for route_id, (_, expected_runs) in enumerate(cases)
        for run in expected_runs
    ]


def test_shares_round_half_up_and_apply_default_after_grouping(spark):
    runs = spark.sql(
        "SELECT relcislo, explode(array_repeat(way, n)) AS way_id"
        " FROM VALUES (1, 1, 1), (1, 2, 31), (2, 1, 201), (2, 2, 19799) AS counts(relcislo, way, n)"
    )
    ways = spark.sql(
        "FROM VALUES (1, NULL), (2, 'no') AS ways(id, electrified) SELECT *"
    )
    shares = sorted_rows(
        speeds.compute_electrification_shares(runs, ways).drop("tag_name")
    )
    assert shares == [
        (1, "no", False, 96.88),
        (1, "no", True, 3.13),
        (2, "no", False, 99.0),
        (2, "no", True, 1.01),
    ]


def test_resampling_skips_start_point_and_reports_short_routes(table):
    rows = [
        (1, [point_at(0, 0, 0.0), point_at(35, 0, 35.0)]),
        (2, [point_at(0, 0), point_at(19, 0)]),
        (3, None),
    ]
    lines = table("processed_routes_line", rows)
    resampled = routes.even_lines(lines)
    assert sorted_rows(resampled.points(), "relcislo", "idx", "round(z, 1)") == [
        (1, 0, 10),
        (1, 1, 20),
        (1, 2, 30),
    ]
    assert sorted_rows(
        routes.too_short(lines, resampled), "relcislo", "round(length_m)"
    ) == [(2, 19), (3, 0)]


def test_stations_snap_to_vertices_and_break_ties_by_lowest_index(spark, table):
    rows = [(1, 0, 0.0, 0.0), (1, 1, 0.001, 0.0), (2, 0, 0.0, 1.0), (2, 1, 0.01, 1.0)]
    vertices_df = spark.createDataFrame(
        rows, "relcislo bigint, idx int, lon double, lat double"
    )
    stations_df = table(
        "all_stations",
        [(7, None, (0.0005, 0.0)), (8, None, (0.005, 1.0)), (9, None, (0.0, -0.001))],
    )
    assert sorted_rows(stations.station_relation(vertices_df, stations_df)) == [
        (1, 7, 0, 0, 0),
        (1, 9, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("west_to_east", "removed"), [((1, 2, 3), [(2,), (3,)]), ((1, 3, 2), [(3,)])]
)
def test_deduplication_also_matches_against_removed_stations(
    table, west_to_east, removed
):
    stations_df = table(
        "all_stations",
        [
            (station_id, None, (14 + 0.0008 * idx, 50.0))
            for idx, station_id in enumerate(west_to_east)
        ],
    )
    assert sorted_rows(stations.find_duplicate_ids(stations_df)) == removed


def test_profile_prefers_first_tile_despite_nodata_and_preserves_index_gaps(table):
    tiles = [
        (3, "A", X0, Y0, 5.0, 3, 1, [200.0, None, 206.0]),
        (7, "B", X0, Y0, 5.0, 3, 1, [9.0] * 3),
    ]
    lines = table(
        "processed_routes_line", [(1, [point_at(east, -1) for east in (1, 99, 6, 11)])]
    )
    profile = profiles.build_fine_profile(lines, table("dmr_tiles", tiles))
    assert sorted_rows(profile, "source_idx", "z") == [(0, 200), (2, 200), (3, 203)]


@pytest.mark.parametrize("flip", [False, True])
def test_implausible_heights_are_replaced_with_terrain_heights(spark, table, flip):
    x, y = (3962799.45, 2999718.85)[:: -1 if flip else 1]
    tiles = table("dtm_tiles", [(1, "EU", x - 15, y + 15, 30.0, 1, 1, [140.0])])
    rows = [(5.0, 50.0, z) for z in (49.0, 50.0, 240.0, 241.0)] + [
        (6.0, 50.0, z) for z in (0.0, 300.0)
    ]
    repaired_df = profiles.repair_heights(
        spark.createDataFrame(rows, "lon double, lat double, z double"), tiles, flip
    )
    assert dict(sorted_rows(repaired_df, "z", "repaired_z")) == {
        49: 140,
        50: 50,
        240: 240,
        241: 140,
        0: None,
        300: 300,
    }


def test_gridding_keeps_last_point_per_cell_and_treats_zero_as_nodata(table):
    point_cloud = [
        (0.0, 0.0, 200.0),
        (1.0, 1.0, 210.0),
        (10.0, 0.0, 220.0),
        (5.0, 0.0, 0.0),
    ]
    cells = SheetGrids(
        table(
            "lidar_points",
            [("S", seq, *point) for seq, point in enumerate(point_cloud)],
        )
    ).cells()
    assert set(sorted_rows(cells, "x0", "y0", "width", "height")) == {(-2.5, 3.5, 3, 1)}
    assert sorted_rows(cells, "grid_col", "z") == [(0, 210), (1, None), (2, 220)]
