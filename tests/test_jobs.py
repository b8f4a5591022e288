"""Tests for job outputs, quarantined records, recovery from interruptions, and idempotent reruns."""

from collections import Counter
from functools import partial
from pathlib import Path
from statistics import linear_regression, pstdev

import pytest

from tests.brute.base import points
from tests.brute.terrain import cut_into_tiles
from tests.compare import assert_same_rows, sorted_rows
from tests.formats import response_body, osm_element, osm_member
from tests.odd_tables import MONDAY, point_at, lon_lat_at, with_measures
from tests.stops import success_marker_mtimes, stopped_before, keys_written_by_step
from trackbed.jobs import (
    build,
    downloads,
    freshness,
    models,
    osm_import,
    route_refresh,
    shapefile_import,
    snapshots,
    terrain_load,
    update,
)
from trackbed.plans import speeds

LINES_TABLE = "processed_routes_line"


def quarantine_reasons(database, table_name, key_expr):
    return dict(sorted_rows(database.read(table_name), key_expr, "reason"))


def test_interrupted_build_resumes_without_rewrites_or_duplicates(
    database, odd, expected
):
    sources = map(odd.read, ("source_files", "osm_responses", "border_rings"))
    run_build = partial(build.build_database, database, *sources, "first")
    completed_writes = {}
    for name in ("osm_rails", "processed_routes_tags", "even_station_relation"):
        with stopped_before(name):
            run_build()
        assert completed_writes.items() < success_marker_mtimes(database).items()
        completed_writes = success_marker_mtimes(database)
    run_build()
    assert len(success_marker_mtimes(database).items() - completed_writes.items()) == 1
    assert_same_rows(build.table_sizes(database).toArrow(), expected.database_build())
    assert (
        freshness.is_current(database, "route_marks")
        and not database.read("route_marks").isEmpty()
    )

    assert set(
        quarantine_reasons(database, "quarantined_responses", "response_id").values()
    ) == {
        "http_error",
        "no_body",
        "malformed_json",
        "no_elements",
    }
    assert quarantine_reasons(database, "quarantined_routes", "element_id") == {
        **dict.fromkeys((43, 44, 46), "bad_ref"),
        49: "missing_name",
        50: "name_too_long",
    }
    assert quarantine_reasons(database, "quarantined_ways", "element_id") == {
        **dict.fromkeys((604, 605), "abroad"),
        **dict.fromkeys((607, 608), "too_short"),
        None: "missing_id",
        801: "tag_too_long",
    }
    assert quarantine_reasons(database, "quarantined_archives", "path") == {
        "sheets/CUT.zip": "broken_archive",
        "sheets/EMPTY.zip": "broken_archive",
        "sheets/OTHER.zip": "missing_entry",
        "sheets/PART.zip": "cut_short",
    }
    assert quarantine_reasons(
        database, "quarantined_tracks", "concat_ws('#', path, record_no)"
    ) == {
        **dict.fromkeys(
            ("tracks/a.shp#5", "tracks/a.shp#6", "tracks/a.shp#7"), "not_one_line"
        ),
        **dict.fromkeys(("tracks/cut.shp", "tracks/short.shp"), "cut_short"),
        "tracks/a.shp#8": "attribute_too_long",
        "tracks/alone.shp": "missing_dbf",
    }
    loaded_route_ids = sorted_rows(
        database.read("route_records").filter("status = 'loaded'"), "relcislo"
    )
    for name in ("processed_routes", LINES_TABLE, "processed_routes_tags"):
        assert (
            sorted_rows(database.read(name).select("relcislo").distinct())
            == loaded_route_ids
        )


def test_integrity_check_reports_each_violation(database, table):
    database[LINES_TABLE].append(table(LINES_TABLE, [(1, None), (1, None)]), "one")
    with pytest.raises(
        build.IntegrityError,
        match=f"{LINES_TABLE} names an unknown route; {LINES_TABLE} repeats a key",
    ):
        build.check_integrity(database)


def test_map_import_is_idempotent_for_routes_and_ways(database, odd, expected):
    database.copy_from(odd, "osm_data_index", "osm_ways")
    for run_id in ("first", "second"):
        osm_import.import_map(
            database,
            odd.read("osm_responses"),
            odd.read("border_rings"),
            run_id,
            ["routes", "ways"],
        )
    assert set(
        sorted_rows(
            osm_import.import_report(database, "second"), "rows_added", "rows_removed"
        )
    ) == {(0, 0)}
    assert not database["all_stations"].exists()
    stored_geometries = {
        way["id"]: way["geom"]
        for way in database["osm_ways"].rows_of("first").toArrow().to_pylist()
    }
    assert stored_geometries == {
        way["id"]: way["geom"] for way in expected.added_ways()
    }
    assert (
        database.read("quarantined_ways").count()
        == database["quarantined_ways"].rows_of("first").count()
    )


def test_way_upsert_is_idempotent(database, odd):
    database.copy_from(odd, "osm_ways")
    for run_id in ("first", "second"):
        osm_import.upsert_ways(
            database, odd.read("osm_responses"), odd.read("border_rings"), run_id
        )
    assert keys_written_by_step(database["osm_ways"], "second").isEmpty()


def test_way_change_retags_distant_routes_but_skips_routes_matched_to_other_ways(table):
    def make_way_row(way_id, electrified, north):
        return (
            way_id,
            electrified,
            None,
            None,
            80,
            None,
            None,
            [lon_lat_at(0, north), lon_lat_at(100, north)],
        )

    lines = table(
        LINES_TABLE,
        [
            (route_id, [point_at(0, north), point_at(100, north)])
            for route_id, north in enumerate((0, 1000, 90_000))
        ],
    )
    new_way = make_way_row(2, "contact_line", 1001)
    affected, shares = speeds.retag_affected_routes(
        lines,
        table("osm_ways", [make_way_row(1, "no", 1), new_way]),
        table("osm_ways", [new_way]),
    )
    assert sorted_rows(affected) == [(1,), (2,)]
    assert sorted_rows(shares, "relcislo", "tag_value") == [
        (1, "contact_line"),
        (2, "contact_line"),
    ]


def test_weekly_imports_resume_after_last_completed_week(database, odd, expected):
    database["weekly_stations"].replace(
        odd.read("all_stations").selectExpr("*", "NULL AS added_week"), "start"
    )
    run_import = partial(
        osm_import.import_stations_weekly,
        database,
        odd.read("osm_responses"),
        odd.read("border_rings"),
        "w",
    )
    with stopped_before("weekly_stations", "w.2024-03-18"):
        run_import()
    completed_writes = success_marker_mtimes(database)
    run_import()
    weeks = sorted(
        folder.name[-10:]
        for folder, _ in success_marker_mtimes(database).items()
        - completed_writes.items()
    )
    assert weeks == ["2024-03-18", "2024-03-25", "2024-04-01"]
    stations = database.read("weekly_stations").selectExpr(
        "id", "name", "geom.*", "added_week"
    )
    assert_same_rows(stations.toArrow(), expected.osm_stations_weekly_imports())


def test_interrupted_line_refresh_resumes_and_writes_merged_lines(
    database, odd, expected
):
    database.copy_from(odd, LINES_TABLE, "osm_data_index")
    run_refresh = partial(
        route_refresh.refresh_lines, database, odd.read("route_deliveries")
    )
    with stopped_before("applied_deliveries"):
        run_refresh("first")
    run_refresh("first")
    run_refresh("second")
    assert keys_written_by_step(database[LINES_TABLE], "second").isEmpty()
    lines = [
        (row["relcislo"], points(row["geom"]))
        for row in database.read(LINES_TABLE).toArrow().to_pylist()
    ]
    assert sorted(lines) == sorted(
        (route_id, line) for route_id, (_, line) in expected.refreshed().items()
    )
    reasons = set(
        quarantine_reasons(database, "quarantined_deliveries", "delivery_id").values()
    )
    assert reasons == {"null_key", "unknown_route", "bad_geometry", "branch", "gap"}


def test_older_delivery_does_not_overwrite_newer_delivery(database, odd, table):
    database.copy_from(odd, "osm_data_index")
    for delivery_id, east in ((2, 20.0), (1, 10.0)):
        delivery = table(
            "route_deliveries",
            [
                (
                    delivery_id,
                    5,
                    MONDAY,
                    [with_measures([point_at(0, 0), point_at(east, 0)])],
                )
            ],
        )
        route_refresh.refresh_lines(database, delivery, f"run{delivery_id}")
    assert sorted_rows(database.read(LINES_TABLE), "geom[1].x - geom[0].x") == [(20.0,)]


def test_every_delivery_is_either_valid_or_invalid(database, odd, expected):
    database.copy_from(odd, "osm_data_index")
    route_refresh.validate_deliveries(database, odd.read("route_deliveries"), "one")
    valid, invalid = (
        sorted_rows(database.read(f"{kind}_deliveries"), "delivery_id")
        for kind in ("valid", "invalid")
    )
    assert sorted(valid + invalid) == sorted(
        (row["delivery_id"],) for row in expected.deliveries()
    )
    assert set(invalid) == {row[:1] for row in expected.delivery_validation()}


def test_only_repaired_lines_are_written(database, odd, expected):
    route_refresh.repair_deliveries(database, odd.read("route_deliveries"), "one")
    repaired = sorted(
        (row[0], row[5])
        for row in expected.route_lines_snap_merge()
        if row[2:4] == ("gap", "merged")
    )
    assert (
        repaired
        and sorted_rows(database.read("rescued_lines"), "delivery_id", "size(geom)")
        == repaired
    )


def test_track_import_preserves_geometry_and_is_idempotent(database, odd, expected):
    for run_id in ("first", "second"):
        shapefile_import.import_tracks(database, odd.read("source_files"), run_id)
    stored_geometries = [
        points(row["geom"])
        for row in database.read("map_routes").orderBy("gid").toArrow().to_pylist()
    ]
    assert stored_geometries == [line for *_, line in expected.tracks()]


def test_archive_append_is_idempotent(database, odd, expected):
    database.copy_from(odd, "dmr_tiles")
    for run_id in ("first", "second"):
        terrain_load.append_archives(database, odd.read("source_files"), run_id)
    assert database["dmr_tiles"].rows_of("second").isEmpty()
    assert database.read("dmr_tiles").count() == len(
        expected.table("dmr_tiles") + expected.archive_tiles()
    )


def test_terrain_build_supports_large_tiles(database, odd, expected):
    terrain_load.build_terrain(database, odd.read("lidar_points"), "one", tile_size=128)
    stored_tiles = database.read("dmr_tiles").orderBy("rid").toArrow().to_pylist()
    for tile, expected_tile in zip(
        stored_tiles, cut_into_tiles(expected.filled(), 128), strict=True
    ):
        assert tile == {
            name: pytest.approx(expected_tile[name], abs=1e-9) for name in tile
        }
    with pytest.raises(ValueError, match="at most 32 cells"):
        terrain_load.check_tiles(database.read("dmr_tiles"), 5.0, 32)


def test_profile_refresh_rewrites_only_newly_covered_routes(database, odd, expected):
    database.copy_from(odd, LINES_TABLE, "dmr_tiles")
    snapshots.snapshot_fine_profiles(database, "start")
    for run_id in ("first", "second"):
        terrain_load.append_terrain(database, odd.read("lidar_points"), run_id)
        snapshots.refresh_fine_profiles(database, run_id)
    refreshed = sorted(
        {row[:1] for row in expected.route_profiles_refresh() if row[-1]}
    )
    assert (
        refreshed
        and sorted_rows(keys_written_by_step(database["route_lines_dmr"], "first"))
        == refreshed
    )
    assert keys_written_by_step(database["route_lines_dmr"], "second").isEmpty()


def test_manifest_text_preserves_duplicates_and_is_reused_only_when_complete(
    database, odd, expected
):
    with stopped_before("manifest_addresses"):
        downloads.build_manifest(database, odd.read("sheet_feeds"), "one")
    downloads.build_manifest(database, odd.read("sheet_feeds"), "one")
    reused_manifest = downloads.build_manifest(
        database, odd.read("sheet_feeds").limit(0), "one"
    )
    assert_same_rows(reused_manifest.toArrow(), expected.sheet_manifest_build())
    text = "".join(
        file.read_text()
        for file in Path(database["manifest_addresses"].path).glob("*/*.txt")
    )
    assert Counter(text.splitlines()) == {
        row[1]: row[4] for row in expected.sheet_manifest_build()
    }
    assert quarantine_reasons(database, "quarantined_feeds", "url") == {
        **dict.fromkeys(("r4", "cut"), "malformed_xml"),
        "none": "no_body",
        "gone": "absent",
    }


def test_interrupted_update_resumes_and_skips_unaffected_routes(
    database, odd, expected, table
):
    distant_rows = {
        LINES_TABLE: (29, [point_at(90_000, 0), point_at(90_300, 0)]),
        "osm_ways": (
            -77,
            "no",
            None,
            None,
            60,
            None,
            None,
            [lon_lat_at(90_000, 0), lon_lat_at(90_300, 0)],
        ),
    }
    database.copy_from(
        odd, "osm_data_index", LINES_TABLE, "osm_ways", "all_stations", "dmr_tiles"
    )
    for name, row in distant_rows.items():
        database[name].append(table(name, [row]), "far")
    initial_tables = {
        name: database.read(name).toArrow().to_pylist() for name in distant_rows
    }
    update.derive_tables(database, "start")
    inputs = map(
        odd.read, ("osm_responses", "border_rings", "source_files", "route_deliveries")
    )
    run_update = partial(update.update_database, database, *inputs, "one")
    with stopped_before("even_station_relation"):
        run_update()
    completed_writes = success_marker_mtimes(database)
    run_update()
    assert len(success_marker_mtimes(database).items() - completed_writes.items()) == 1
    assert all(
        keys_written_by_step(database[name], "one").filter("relcislo = 29").isEmpty()
        for name in update.DERIVED_TABLES
    )
    assert_same_rows(
        update.update_report(database, "one").toArrow(),
        expected.having(**initial_tables).database_update(),
    )


def test_strict_import_fails_on_non_integer_tag_without_writing_ways(database, odd):
    with pytest.raises(ValueError, match="not an integer"):
        osm_import.import_map(
            database,
            *map(odd.read, ("osm_responses", "border_rings")),
            "one",
            ["ways"],
            strict=True,
        )
    assert not database["osm_ways"].exists()


def test_import_filters_by_parent_relation_and_quarantines_invalid_stations(
    database, odd, table
):
    parents = [
        osm_element(
            "relation", parent_id, members=[osm_member("relation", parent_id + 1)]
        )
        for parent_id in (10, 20)
    ]
    routes = [
        osm_element("relation", route_id, members=[], name="A route")
        for route_id in (11, 21)
    ]
    stations = [
        osm_element("node", 1, at=lon_lat_at(0, 0), railway="halt"),
        osm_element("node", 2, railway="halt", name="Nowhere"),
        osm_element("node", 3, at=(100.0, 0.0), railway="halt", name="Far away"),
    ]
    elements_by_request = {"catalogue": parents, "route": routes, "stations": stations}
    rows = [
        (response_id, MONDAY, request, 200, response_body(*elements))
        for response_id, (request, elements) in enumerate(elements_by_request.items())
    ]
    osm_import.import_map(
        database,
        table("osm_responses", rows),
        odd.read("border_rings"),
        "one",
        parent_id=20,
    )
    assert sorted_rows(database.read("osm_data_index"), "relcislo") == [(21,)]
    reasons = quarantine_reasons(database, "quarantined_stations", "element_id")
    assert reasons == {1: "missing_name", 2: "missing_position", 3: "abroad"}


def test_unreadable_rasters_are_quarantined(database, odd):
    terrain_load.import_geotiffs(database, odd.read("source_files"), "one")
    reasons = quarantine_reasons(database, "quarantined_rasters", "path")
    assert reasons == {"dtm/cut.tif": "cut_short", "dtm/empty.tif": "cut_short"}


def test_calibration_writes_regression_coefficients_and_rmse(database, odd, expected):
    database.copy_from(odd, LINES_TABLE, "dmr_tiles", "dtm_tiles")
    models.calibrate_coarse_terrain(database, "one")
    height_pairs = [
        (z["dtm"], z["dmr"])
        for _, _, z in expected.heights()
        if None not in (z["dtm"], z["dmr"])
    ]
    slope, intercept = linear_regression(*zip(*height_pairs))
    rmse = pstdev(fine - slope * coarse for coarse, fine in height_pairs)
    (calibration,) = sorted_rows(
        database.read("dtm_calibration"), "n", "intercept", "slope", "rmse_m"
    )
    assert calibration == pytest.approx((len(height_pairs), intercept, slope, rmse))
