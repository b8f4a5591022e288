"""Tests for the public interfaces: SQL views and functions, single-route queries, and the CLI."""

import re
from itertools import product

import pytest

from tests.brute.base import group_by
from tests.compare import assert_same_rows, explain_plan, sorted_rows
from tests.formats import save
from tests.odd_tables import write_tables
from trackbed import Database, InputTables, cli, views
from trackbed.jobs import snapshots
from trackbed.plans import speeds, terrain
from trackbed.schemas import RAW_TABLES, STORED_TABLES

ROUTE_ID = 0


def filter_route_rows(rows):
    return sorted(row for row in rows if row[0] == ROUTE_ID)


@pytest.fixture(scope="module")
def sql(spark, odd):
    session = spark.newSession()
    views.register_views(InputTables(session, odd.folder))
    return lambda statement: list(map(tuple, session.sql(statement).collect()))


@pytest.mark.parametrize("name", ["route_line_ways", "even_route_line_ways"])
def test_single_route_query_returns_ordered_way_runs(sql, odd, expected, name):
    expected_rows = filter_route_rows(getattr(expected, name)())
    assert sql(f"SELECT * FROM get_{name}({ROUTE_ID})") == expected_rows
    runs = getattr(speeds, name)(
        odd.read("processed_routes_line"), odd.read("osm_ways"), ROUTE_ID
    )
    assert list(map(tuple, runs.collect())) == expected_rows


@pytest.mark.parametrize("name", ["station_relation", "even_station_relation"])
def test_station_views_are_ordered(sql, expected, name):
    expected_rows = sorted(row[:3] for row in getattr(expected, name)())
    assert (
        sql(f"SELECT relcislo, station_id, station_order FROM {name}") == expected_rows
    )


@pytest.mark.parametrize(
    ("view", "query"),
    [
        ("even_processed_routes_line", "even_route_lines"),
        ("processed_routes_line_dmr", "route_lines_dmr"),
        ("even_processed_routes_line_dmr", "even_route_lines_dmr"),
        ("processed_routes_line_dtm", "route_lines_dtm"),
        ("even_processed_routes_line_dtm", "even_route_lines_dtm"),
    ],
)
def test_line_views_have_one_line_per_route(sql, expected, view, query):
    ((heights,),) = sql(f"SELECT geom.z FROM {view} WHERE relcislo = {ROUTE_ID}")
    assert heights == pytest.approx(
        [row[-1] for row in filter_route_rows(getattr(expected, query)())], abs=1e-6
    )


def test_export_writes_short_routes_to_at_most_two_files_and_splits_longest_route(
    tight, odd, expected, tmp_path
):
    database = Database(tight, str(tmp_path))
    database.copy_from(odd, *(name for name in STORED_TABLES if name != "osm_ways"))
    export_df = snapshots.export_route_profiles(database, "one")
    route_df = snapshots.read_exported_route(database, ROUTE_ID)
    assert_same_rows(
        route_df.toArrow(),
        filter_route_rows(expected.having(osm_ways=[]).route_profile_export()),
    )
    assert re.search(
        r"PartitionFilters: .*first_route.*last_route", explain_plan(route_df)
    )
    files_per_route = group_by(
        sorted_rows(export_df, "relcislo", "input_file_name()"), lambda row: row[0]
    ).values()
    assert {len(set(rows)) for rows in files_per_route if len(rows) <= 32} in (
        {1},
        {1, 2},
    )
    assert len(set(max(files_per_route, key=len))) > 5


def test_single_route_query_does_not_filter_later_statements(spark, odd, expected):
    session = spark.newSession()
    runs = views.run_sql(
        InputTables(session, odd.folder),
        f"SELECT * FROM get_route_line_ways({ROUTE_ID})",
    )
    assert list(map(tuple, runs.collect())) == filter_route_rows(
        expected.route_line_ways()
    )
    assert sorted_rows(session.table("route_line_ways")) == sorted(
        expected.route_line_ways()
    )
    assert not session.sql(
        f"SELECT * FROM get_route_line_ways({ROUTE_ID + 1})"
    ).isEmpty()


def test_sql_serves_snapshots_until_their_sources_change(
    spark, database, odd, expected
):
    cli.main(["adopt", "--input", odd.folder, "--database", database.folder], spark)
    cli.main(["snapshot", "--database", database.folder, "--run", "one"], spark)

    def run_sql(statement):
        return views.run_sql(Database(spark.newSession(), database.folder), statement)

    for name in ("route_line_ways", "even_route_line_ways"):
        runs = run_sql(f"SELECT * FROM get_{name}({ROUTE_ID})")
        assert f"EqualTo(relcislo,{ROUTE_ID})" in explain_plan(runs)
        assert list(map(tuple, runs.collect())) == filter_route_rows(
            getattr(expected, name)()
        )
    for view in (
        "processed_routes_tags",
        "station_relation",
        "even_processed_routes_line_dtm",
    ):
        assert not re.search(
            "Join|ExistingRDD", explain_plan(run_sql(f"SELECT * FROM {view}"))
        )

    database["osm_ways"].replace(database.read("osm_ways").limit(0), "two")
    assert run_sql(f"SELECT * FROM get_route_line_ways({ROUTE_ID})").isEmpty()


def test_sql_exposes_imported_raw_tables(spark, database, table):
    database["osm_rails"].replace(table("osm_rails", [(1, 7, 0, None)]), "one")
    counts_query = " UNION ALL ".join(
        f"SELECT '{name}', count(1) FROM {name}" for name in RAW_TABLES
    )
    counts_df = views.run_sql(
        Database(spark.newSession(), database.folder), counts_query
    )
    assert sorted_rows(counts_df) == [
        ("map_routes", 0),
        ("osm_rails", 1),
        ("processed_routes", 0),
    ]


def test_cli_writes_query_result(spark, odd, expected, tmp_path):
    cli.main(
        [
            "query",
            "route_lengths",
            "--input",
            odd.folder,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).toArrow(), expected.route_lengths()
    )


def test_cli_updates_database_and_runs_sql(spark, database, odd, expected, tmp_path):
    def run_cli(*args):
        cli.main(
            [*args, "--input", odd.folder, "--database", database.folder],
            spark.newSession(),
        )

    run_cli("adopt")
    run_cli("apply-deliveries", "--run", "monday")
    run_cli("import-map", "--stage", "routes", "--run", "monday")
    run_cli("check")
    assert_same_rows(
        database.read("processed_routes_tags").toArrow(),
        [row[:5] for row in expected.route_tags_refresh()],
    )
    run_cli("sql", "SELECT * FROM osm_data_index", "--output", str(tmp_path / "out"))
    catalogue = spark.read.parquet(str(tmp_path / "out")).toArrow()
    assert_same_rows(catalogue, [row[:3] for row in expected.osm_routes_import()])


def test_cli_imports_from_download_folder(spark, database, expected, tmp_path):
    folder = save(
        tmp_path / "downloads",
        {row["path"]: row["content"] for row in expected.table("source_files")},
    )
    cli.main(
        [
            "import-coarse-terrain",
            "--database",
            database.folder,
            "--files",
            folder,
            "--run",
            "one",
        ],
        spark,
    )
    tiles = terrain.summarise_stored_tiles(database.read("dtm_tiles"), 128)
    assert_same_rows(tiles.toArrow(), expected.dtm_geotiff_import())


def test_cli_lists_pending_downloads_from_text_manifest(spark, database, tmp_path):
    urls = [
        f"https://files.example/{name}.zip"
        for name in ("here", "empty", "Here", "missing", "missing")
    ]
    (tmp_path / "manifest.txt").write_text(" \r\n".join(["", *urls]))
    folder = save(
        tmp_path / "downloads",
        {"here.zip": b"x", "empty.zip": b"", "unlisted.zip": b"x"},
    )
    cli.main(
        [
            "list-pending",
            str(tmp_path / "manifest.txt"),
            folder,
            "--database",
            database.folder,
            "--run",
            "1",
        ],
        spark,
    )
    assert sorted_rows(database.read("pending_addresses")) == [(urls[2],), (urls[3],)]


def test_cli_builds_mesh_and_contours_from_ground_points(spark, database, tmp_path):
    cells = enumerate(product(range(30), repeat=2))
    slope_points = [
        ("A", seq, 5.0 * x, 5.0 * y, 300.1 + x / 5 + 9 * (x == y == 15))
        for seq, (x, y) in cells
    ]
    folder = write_tables(tmp_path, {"lidar_points": slope_points})
    for job in (
        "classify-ground",
        "mesh-terrain --ground",
        "build-terrain --ground",
        "publish-contours",
        "compact",
    ):
        cli.main(
            [
                *job.split(),
                "--input",
                folder,
                "--database",
                database.folder,
                "--run",
                "one",
            ],
            spark,
        )
    assert database.read("terrain_triangles").count() == 2 * 29 * 29 - 2
    assert sorted_rows(database.read("contours"), "level_m", "n_segments") == [
        (302, 29),
        (304, 29),
    ]
