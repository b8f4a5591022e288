"""Tests for the streaming join of catalogue listings and route fetches, using synthetic responses."""

from datetime import timedelta

import pytest

from tests.compare import assert_same_rows, sorted_rows
from tests.formats import response_body, osm_element, osm_member
from tests.odd_tables import MONDAY
from tests.stops import success_marker_mtimes, stopped_before
from trackbed.streaming.fetches import follow_fetches
from trackbed.streaming.runner import read_folder_stream


def catalogue_response(response_id, day, *route_ids):
    members = [osm_member("relation", route_id) for route_id in route_ids]
    return (
        response_id,
        MONDAY + timedelta(day),
        "catalogue",
        200,
        response_body(osm_element("relation", 1, members=members)),
    )


def route_response(response_id, day, *route_ids):
    return (
        response_id,
        MONDAY + timedelta(day),
        "route",
        200,
        response_body(*(osm_element("relation", route_id) for route_id in route_ids)),
    )


BATCHES = [
    [
        catalogue_response(10, 0, 1, 2, 3, *range(100, 200)),
        route_response(11, 1, 1, 4),
        (12, MONDAY + timedelta(3), "ways", 504, None),
    ],
    [
        route_response(20, 1.5, 2),
        catalogue_response(21, 40, 5, 6),
        route_response(22, 40, 5),
    ],
    # Includes events far behind the watermark, and IDs that reclassify earlier arrivals as late.
    [
        route_response(30, 7, 3),
        catalogue_response(31, 0.5, 4),
        route_response(32, 41, 6),
        route_response(5, 2, 7),
    ],
]


@pytest.fixture
def arrive(spark, database, table, tmp_path):
    def run_stream(rows=None):
        if rows:
            table("osm_responses", rows).write.parquet(
                str(tmp_path / "arriving"), "append"
            )
        query = follow_fetches(
            database,
            read_folder_stream(spark, str(tmp_path / "arriving"), "osm_responses"),
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    return run_stream


def test_stream_evicts_state_and_matches_batch_join_after_restarts_and_late_data(
    arrive, database, table, expected
):
    assert arrive(BATCHES[0]) > 100
    assert arrive(BATCHES[1]) == 3
    alerts = sorted_rows(
        database.read("fetch_alerts").filter("relcislo < 100"), "relcislo", "status"
    )
    assert alerts == [(3, "unanswered"), (4, "unrequested")]

    with stopped_before("route_fetches"):
        arrive(BATCHES[2])
    mtimes_before = success_marker_mtimes(database)
    arrive()
    assert [
        folder.parent.name
        for folder, _ in success_marker_mtimes(database).items() - mtimes_before.items()
    ] == ["route_fetches"]

    responses = table("osm_responses", sum(BATCHES, [])).toArrow().to_pylist()
    expected_rows = expected.having(
        osm_responses=responses, route_responses=[]
    ).stream_route_fetches()
    assert_same_rows(database.read("route_fetches").toArrow(), expected_rows)
    late_ids = sorted_rows(
        database.read("response_arrivals").filter("late"), "response_id"
    )
    assert late_ids == [(10,), (20,), (30,), (31,)]
