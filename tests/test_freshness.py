"""Tests for derived table staleness tracking and incremental update cost. The distant routes are synthetic."""

import shutil

import pytest

from tests.brute.base import lines_to_rows
from tests.compare import assert_same_rows, explain_plan, sorted_rows
from tests.formats import response_body, osm_element
from tests.odd_tables import MONDAY, X0, Y0, point_at, lon_lat_at, with_measures
from tests.stops import success_marker_mtimes
from trackbed import Database, views
from trackbed.jobs import compaction, freshness, route_refresh, snapshots, update
from trackbed.jobs.route_refresh import LINES_TABLE, TAGS_TABLE
from trackbed.plans import reach
from trackbed.plans.profiles import explode_profile_vertices

DERIVED_TABLE_NAMES = (*update.DERIVED_TABLES, "station_relation", "route_lines_dmr")


def find_stale_tables(database):
    return {
        name for name in DERIVED_TABLE_NAMES if not freshness.is_current(database, name)
    }


@pytest.fixture(scope="module")
def derived(spark, odd, tmp_path_factory):
    database = Database(spark, str(tmp_path_factory.mktemp("derived")))
    database.copy_from(
        odd, "osm_data_index", LINES_TABLE, "osm_ways", "all_stations", "dmr_tiles"
    )
    update.derive_tables(database, "start")
    snapshots.snapshot_station_places(database, "start")
    snapshots.snapshot_fine_profiles(database, "start")
    return database


@pytest.fixture
def copied(derived, tmp_path):
    """Copy the derived database without preserving file modification times."""
    return Database(
        derived.spark,
        str(
            shutil.copytree(
                derived.folder, tmp_path / "copy", copy_function=shutil.copy
            )
        ),
    )


@pytest.fixture
def nothing_new(odd):
    names = "osm_responses", "source_files", "route_deliveries"
    responses, files, deliveries = (odd.read(name).limit(0) for name in names)
    return responses, odd.read("border_rings"), files, deliveries


def test_copied_database_serves_snapshots(copied):
    assert not find_stale_tables(copied)
    assert "ExistingRDD" not in explain_plan(
        views.run_sql(copied, "SELECT * FROM even_processed_routes_line_dmr")
    )


def test_empty_update_propagates_changes_from_other_jobs(
    copied, odd, expected, nothing_new, monkeypatch
):
    route_refresh.refresh_lines(copied, odd.read("route_deliveries"), "delivered")
    assert find_stale_tables(copied) == set(DERIVED_TABLE_NAMES)
    view_rows = explode_profile_vertices(
        views.run_sql(copied, "SELECT * FROM even_processed_routes_line_dmr")
    ).toArrow()
    update.update_database(copied, *nothing_new, "empty")
    assert not find_stale_tables(copied)

    lines = lines_to_rows(
        {route_id: line for route_id, (_, line) in expected.refreshed().items()}
    )
    reference = expected.having(
        **{
            LINES_TABLE: lines,
            "all_stations": copied.read("all_stations").toArrow().to_pylist(),
        }
    )
    assert_same_rows(view_rows, reference.even_route_lines_dmr())
    assert_same_rows(copied.read(TAGS_TABLE).toArrow(), reference.route_tags())
    for name in DERIVED_TABLE_NAMES[1:]:
        actual_df = (
            explode_profile_vertices(copied.read(name))
            if "dmr" in name
            else copied.read(name)
        )
        assert_same_rows(actual_df.toArrow(), getattr(reference, name)())

    monkeypatch.setattr(compaction, "WRITES_PER_CHECK", 1)
    compaction.compact(copied)
    assert (
        copied[LINES_TABLE].stale_folders()
        and copied[TAGS_TABLE].stale_folders()
        and not find_stale_tables(copied)
    )


def test_stale_table_remains_stale_after_later_write(copied, odd):
    copied["osm_ways"].replace(odd.read("osm_ways").limit(3), "by-hand")
    route_refresh.refresh_lines(copied, odd.read("route_deliveries").limit(0), "later")
    route_refresh.refresh_tags(copied, "later")
    assert find_stale_tables(copied) == {TAGS_TABLE, update.RUNS}


@pytest.fixture
def moved(database, table):
    """Move route 1 after its cell keys are published, republish its tag shares, then electrify its nearest way."""

    def make_way_df(electrified):
        return table(
            "osm_ways",
            [
                (
                    1,
                    electrified,
                    None,
                    None,
                    80,
                    None,
                    None,
                    [lon_lat_at(0, 0), lon_lat_at(90, 0)],
                )
            ],
        )

    def make_lines_df(*route_offsets):
        return table(
            LINES_TABLE,
            [
                (route_id, [point_at(0, north), point_at(50, north)])
                for route_id, north in route_offsets
            ],
        )

    database["osm_ways"].replace(make_way_df("no"), "start")
    database[LINES_TABLE].replace(make_lines_df((1, 90_000), (2, 90_000)), "start")
    freshness.publish(
        database, update.MARKS_TABLE, lambda: database.read(update.MARKS_TABLE), "start"
    )
    freshness.record_changes(database, LINES_TABLE, make_lines_df((1, 0)), "moved")
    database[LINES_TABLE].upsert(make_lines_df((1, 0)), "moved")
    # Route 2 has no cell keys, and its sentinel share reveals whether it gets recomputed.
    shares = [
        (1, "electrified", "no", False, 100.0),
        (2, "electrified", "stored", False, 100.0),
    ]
    columns = "relcislo", "tag_name", "tag_value", "defaulted", "tag_portion"
    freshness.publish(
        database,
        TAGS_TABLE,
        lambda: database.spark.createDataFrame(shares, columns),
        "moved",
    )
    freshness.record_changes(database, "osm_ways", make_way_df("rail"), "wired")
    database["osm_ways"].upsert(make_way_df("rail"), "wired")
    return database


def test_way_change_refreshes_moved_route_with_stale_cell_keys(moved):
    update.refresh_derived(moved, "refresh")
    assert sorted_rows(moved.read(TAGS_TABLE), "relcislo", "tag_value") == [
        (1, "rail"),
        (2, "stored"),
    ]
    assert freshness.is_current(moved, TAGS_TABLE) and freshness.is_current(
        moved, update.MARKS_TABLE
    )


def test_sql_on_stale_snapshot_recomputes_only_affected_routes_without_writing(moved):
    mtimes_before = success_marker_mtimes(moved)
    view_df = views.run_sql(moved, f"SELECT * FROM {TAGS_TABLE}")
    assert view_df.dtypes == moved.read(TAGS_TABLE).dtypes
    assert sorted_rows(view_df, "relcislo", "tag_value") == [(1, "rail"), (2, "stored")]
    assert success_marker_mtimes(moved) == mtimes_before and not freshness.is_current(
        moved, TAGS_TABLE
    )


def test_refresh_preserves_snapshot_axis_order(database, odd):
    database.copy_from(odd, LINES_TABLE)
    freshness.publish(
        database, update.MARKS_TABLE, lambda: database.read(update.MARKS_TABLE), "start"
    )
    snapshots.snapshot_coarse_profiles(database, "start", flip=True)
    database.copy_from(odd, "dtm_tiles")
    update.refresh_derived(database, "refresh")
    refreshed = sorted_rows(database.read("route_lines_dtm"))
    assert database["route_lines_dtm"].has("refresh")
    assert refreshed == sorted_rows(
        snapshots.snapshot_coarse_profiles(database, "flipped", flip=True)
    )
    assert refreshed != sorted_rows(
        snapshots.snapshot_coarse_profiles(database, "plain")
    )


def test_candidate_ways_are_pruned_to_possible_nearest_neighbours(table):
    north_offsets = {1: 0, 2: 3000, 3: 80_000, 4: 1_200_000}
    lines = {
        way_id: [lon_lat_at(-300, north), lon_lat_at(300, north)]
        for way_id, north in north_offsets.items()
    }
    ways = table(
        "osm_ways",
        [
            (way_id, None, None, None, 80, None, None, line)
            for way_id, line in lines.items()
        ],
    )

    def find_candidate_ids(north):
        return sorted_rows(
            reach.find_candidate_ways(
                ways,
                table(LINES_TABLE, [(1, [point_at(0, north), point_at(20, north)])]),
            ),
            "id",
        )

    assert (
        find_candidate_ids(0),
        find_candidate_ids(40_000),
        len(find_candidate_ids(600_000)),
    ) == ([(1,)], [(1,), (2,), (3,)], 4)


def test_small_update_bytes_read_scale_sublinearly_with_route_count(
    spark, odd, table, tmp_path
):
    session, bytes_per_update = spark.newSession(), []
    # Vectored reads bypass the Hadoop FileSystem statistics.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    way = osm_element(
        "way",
        1,
        [lon_lat_at(0, 0), lon_lat_at(90, 0)],
        railway="rail",
        maxspeed="80",
        electrified="rail",
    )
    inputs = (
        table("osm_responses", [(1, MONDAY, "ways", 200, response_body(way))], session),
        odd.read("border_rings"),
        odd.read("source_files").limit(0),
        table(
            "route_deliveries",
            [(1, 1, MONDAY, [with_measures([point_at(0, 0), point_at(50, 0)])])],
            session,
        ),
    )
    vertex_expr = f"struct({X0} + 9e4 + hash(id, n) / 1e6 AS x, {Y0} + hash(n, id) / 1e6 AS y, 1D AS z)"
    distant_route_exprs = (
        "id AS relcislo",
        f"transform(sequence(1, 20), n -> {vertex_expr}) AS geom",
        "id AS mark",
    )

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    for num_routes in (3_000, 30_000):
        database = Database(session, str(tmp_path / str(num_routes)))
        database.copy_from(odd, "osm_data_index")
        routes = session.range(1000, 1000 + num_routes, numPartitions=1).selectExpr(
            *distant_route_exprs
        )
        database[LINES_TABLE].replace(routes, "old")
        freshness.publish(database, update.MARKS_TABLE, lambda: routes, "old")
        freshness.publish(
            database, TAGS_TABLE, lambda: database.read(TAGS_TABLE), "old"
        )
        bytes_before = get_bytes_read()
        update.update_database(database, *inputs, "small")
        bytes_per_update.append(get_bytes_read() - bytes_before)
        assert sorted_rows(database.read(TAGS_TABLE), "relcislo", "tag_value") == [
            (1, "rail")
        ]
    assert 0 < bytes_per_update[1] < 1.5 * bytes_per_update[0]
