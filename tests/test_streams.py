"""Tests for streams with failures between a batch's writes, late and duplicate input, and batch replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, sorted_rows
from tests.odd_tables import point_at
from tests.stops import success_marker_mtimes, stopped_before
from trackbed.jobs import compaction
from trackbed.plans.terrain import summarise_tiles
from trackbed.streaming import osm, routes, terrain
from trackbed.streaming.runner import replay_table, read_folder_stream


@pytest.fixture
def endure(spark, database, odd, tmp_path):
    """Stream a table in two overlapping batches, later rows first, with an injected failure and a replay."""

    def run(start_stream, table_name, last_table, *static_tables):
        rows = pq.read_table(odd.path(table_name))
        input_dir = tmp_path / "arriving"
        input_dir.mkdir()

        def process_available():
            start_stream(
                database,
                read_folder_stream(spark, str(input_dir), table_name),
                *map(odd.read, static_tables)
            ).awaitTermination()

        split_index = 6 if table_name == "osm_responses" else rows.num_rows // 2
        n_duplicates = 0 if table_name == "osm_responses" else 3
        pq.write_table(rows[split_index:], input_dir / "first.parquet")
        process_available()
        pq.write_table(rows[: split_index + n_duplicates], input_dir / "second.parquet")
        with stopped_before(last_table):
            process_available()
        markers_before = success_marker_mtimes(database)
        process_available()
        (replayed_write,) = (
            success_marker_mtimes(database).items() - markers_before.items()
        )
        assert replayed_write[0].parent == Path(database[last_table].path)

    return run


def test_route_stream(endure, database, odd, expected):
    database.copy_from(odd, "processed_routes_line", "osm_data_index", "osm_ways")
    endure(routes.follow_deliveries, "route_deliveries", "processed_routes_tags")
    tags = database.read("processed_routes_tags").toArrow()
    assert_same_rows(tags, [row[:5] for row in expected.route_tags_refresh()])


def test_way_stream(endure, database, odd, expected):
    database.copy_from(odd, "osm_ways")
    endure(osm.follow_ways, "osm_responses", "way_origins", "border_rings")
    new_ways = expected.stream_ways_import()
    assert sorted_rows(database.read("way_origins"), "id", "response_id") == sorted(
        (row[0], row[-1]) for row in new_ways
    )
    assert database.read("osm_ways").count() == len(expected.ways()) + len(new_ways)


def test_station_stream(endure, database, odd, expected):
    database.copy_from(odd, "all_stations", "processed_routes_line")
    endure(osm.follow_stations, "osm_responses", "station_relation", "border_rings")
    current_stations = (
        database.read("all_stations").selectExpr("id", "name", "geom.*").toArrow()
    )
    assert_same_rows(
        current_stations, [row[:4] for row in expected.osm_stations_import()]
    )
    station_relations = database.read("station_relation").drop("lon", "lat").toArrow()
    assert_same_rows(
        station_relations, [row[:3] for row in expected.stream_station_relation()]
    )


def test_terrain_stream(endure, database, expected):
    endure(terrain.follow_points, "lidar_points", "sheet_tiles")
    assert_same_rows(
        summarise_tiles(database.read("sheet_tiles")).toArrow(),
        expected.stream_terrain_tiles(),
    )


def test_terrain_stream_rewrites_only_affected_sheets(spark, database, table, tmp_path):
    input_dir = str(tmp_path / "arriving")
    for batch in (
        [("A", 0, *point_at(0, 0)), ("B", 0, *point_at(900, 0))],
        [("A", 1, *point_at(-200, 0))],
    ):
        markers_before = success_marker_mtimes(database)
        table("lidar_points", batch).write.parquet(input_dir, mode="append")
        terrain.follow_points(
            database, read_folder_stream(spark, input_dir, "lidar_points")
        ).awaitTermination()
    (latest_write,) = (
        folder
        for folder in success_marker_mtimes(database).keys() - markers_before
        if folder.parent.name == "sheet_tiles"
    )
    assert sorted_rows(spark.read.parquet(str(latest_write)), "sheet_id") == [
        ("A",),
        ("A",),
    ]
    assert sorted_rows(database.read("sheet_tiles"), "sheet_id", "width") == [
        ("A", 9),
        ("A", 32),
        ("B", 1),
    ]


def test_progress_stream(endure, database, expected):
    endure(osm.follow_progress, "osm_responses", "import_progress")
    assert_same_rows(
        database.read("import_progress").toArrow(), expected.stream_import_progress()
    )


def test_stream_compacts_its_output_tables(database, odd, expected, monkeypatch):
    monkeypatch.setattr(compaction, "WRITES_PER_CHECK", 2)
    osm.follow_progress(
        database, replay_table(odd, "osm_responses", in_order=True)
    ).awaitTermination()
    assert [write.kind for write in database["import_progress"].current_writes()] == [
        "snapshot"
    ]
    assert_same_rows(
        database.read("import_progress").toArrow(), expected.stream_import_progress()
    )
