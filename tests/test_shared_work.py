"""Tests that expensive steps run once regardless of how many tables depend on them, using a small synthetic railway."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tests.compare import explain_plan, sorted_rows
from tests.formats import response_body, build_dbf, osm_element, osm_member, build_shp
from tests.odd_tables import MONDAY, point_at, lon_lat_at, with_measures, write_tables
from trackbed.jobs import update
from trackbed.jobs.route_refresh import LINES_TABLE, TAGS_TABLE
from trackbed.operators.nearest import SegmentIndex
from trackbed.operators.tiles import sample_first_tile
from trackbed.plans import routes, speeds
from trackbed.queries import surveys

LINE = 1, [point_at(0, 0), point_at(300, 0)]
WAY = 7, "no", None, None, 60, None, None, [lon_lat_at(0, 0), lon_lat_at(300, 0)]


@contextmanager
def watching(owner, name):
    with patch.object(
        owner, name, autospec=True, side_effect=getattr(owner, name)
    ) as spy:
        yield spy


def test_runs_tag_shares_and_cell_keys_reuse_one_match_per_point(database, table):
    database[LINES_TABLE].append(table(LINES_TABLE, [LINE]), "start")
    database["osm_ways"].append(table("osm_ways", [WAY]), "start")
    with watching(SegmentIndex, "nearest") as nearest_spy:
        update.derive_tables(database, "start")
    assert nearest_spy.call_count == 2
    assert sorted_rows(
        database.read(TAGS_TABLE), "relcislo", "tag_value", "tag_portion"
    ) == [(1, "no", 100)]
    assert sorted_rows(database.read(update.RUNS), "relcislo", "way_id") == [(1, 7)]
    assert set(sorted_rows(database.read("route_marks"), "relcislo")) == {(1,)}


def test_terrain_too_large_to_broadcast_is_joined_directly_from_parquet(tight, table):
    tiles = table(
        "dmr_tiles",
        [(rid, "A", 5.0 * rid, 0.0, 5.0, 1, 1, [300.0 + rid]) for rid in range(4)],
        tight,
    )
    sampled = sample_first_tile(
        tight.range(2, 5).selectExpr("id", "5D * id + 1 AS x", "-1D AS y"), tiles
    )
    assert "parquet" in explain_plan(sampled)
    assert sorted_rows(sampled, "id", "terrain_z") == [(2, 302), (3, 303), (4, None)]


@pytest.fixture
def raw_inputs(tmp_path):
    route = osm_element(
        "relation",
        1,
        members=[osm_member("way", 7, WAY[-1])],
        name="A route",
        ref="100",
    )
    responses = {
        "catalogue": osm_element("relation", 10, members=[osm_member("relation", 1)]),
        "route": route,
        "ways": osm_element("way", 7, WAY[-1], railway="rail", maxspeed="60"),
    }
    files = {
        "routes/a.shp": build_shp([[with_measures(LINE[1])]]),
        "routes/a.dbf": build_dbf({"relcislo": 18}, [[1]]),
    }
    border = [
        lon_lat_at(*corner)
        for corner in ((-900, -900), (2000, -900), (0, 2000), (-900, -900))
    ]
    tables = {
        "osm_responses": [
            (n, MONDAY, request, 200, response_body(element))
            for n, (request, element) in enumerate(responses.items())
        ],
        "source_files": [(path, MONDAY, content) for path, content in files.items()],
        "border_rings": [(1, "outer", border)],
    }
    return write_tables(tmp_path, tables)


def test_build_indexes_ways_once_and_matches_each_point_once(spark, raw_inputs):
    with watching(speeds, "way_index") as index_spy, watching(
        SegmentIndex, "nearest"
    ) as nearest_spy:
        row_counts = dict(
            sorted_rows(
                surveys.database_build(spark, raw_inputs), "table_name", "n_rows"
            )
        )
    assert row_counts[LINES_TABLE] == row_counts[TAGS_TABLE] == 1
    assert (index_spy.call_count, nearest_spy.call_count) == (1, 2)


def test_sql_snapshots_share_one_resampling(spark, raw_inputs):
    with watching(routes, "even_lines") as resample_spy:
        point_counts = dict(
            sorted_rows(
                surveys.database_sql_access(spark, raw_inputs),
                "object_name",
                "n_points",
            )
        )
    assert (
        point_counts["even_processed_routes_line_dtm"]
        == point_counts["get_even_route_line_ways"]
        == 30
    )
    assert resample_spy.call_count == 1


def test_sorted_index_evaluates_points_only_for_pruning_and_matching(spark, table):
    session = spark.newSession()
    scan_count = spark.sparkContext.accumulator(0)
    session.conf.set("spark.trackbed.listedKeys", "0")

    def count_batches(batches):
        for batch in batches:
            scan_count.add(1)
            yield batch

    index = speeds.way_index(table("osm_ways", [WAY], session))
    index.sort()
    points = routes.reproject_vertices_to_wgs84(
        table(LINES_TABLE, [(1, [point_at(0, 0), point_at(300, 5000)])], session)
    )
    matched = speeds.match_nearest_ways(
        points.mapInArrow(count_batches, points.schema), index
    )
    assert sorted_rows(matched, "idx", "way_id") == [(0, 7), (1, 7)]
    assert scan_count.value == 2
