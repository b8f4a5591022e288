"""Compare each query with its brute-force reference implementation and, where available, its reference SQL.

Each query runs on the sample tables with default limits, and on the edge-case ("odd") tables with very small limits.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise
from math import floor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.brute import BruteForce
from tests.brute.base import group_by
from tests.compare import assert_same_rows, rows_of
from trackbed.queries.catalog import QUERIES, get_reference_sql

APPROXIMATE_QUERIES = ["lidar_coverage_estimate", "lidar_height_quantiles"]
MODEL_QUERIES = ["way_electrification_model", "way_maxspeed_model"]
HEURISTIC_QUERIES = ["route_conflation", "route_line_assembly", "route_path_matching"]
# These return no rows on the sample dataset, so dedicated tests compare them with brute force on a larger one.
RARE_CASE_QUERIES = ["route_crossing_clearances"]
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name
    not in APPROXIMATE_QUERIES + MODEL_QUERIES + HEURISTIC_QUERIES + RARE_CASE_QUERIES
]

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

pytestmark = pytest.mark.parametrize("dataset", ["odd", "sample"])

brute_force = cache(BruteForce)


@pytest.fixture(scope="module")
def folders(odd, data_root):
    return {"odd": odd.folder, "sample": str(data_root / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, tight, folders):
    """Run the selected queries concurrently and yield their futures. A single query would leave most cores idle."""
    sessions = {"odd": tight, "sample": spark}
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(name, dataset):
        return QUERIES[name](sessions[dataset], folders[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(run_query, *case)
            for case in dict.fromkeys(
                (p["name"], p["dataset"]) for p in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, name, dataset):
    return results[name, dataset].result()


@pytest.fixture
def model(folders, dataset):
    return brute_force(folders[dataset])


def measured_points(model):
    points = [point for point in model.table("lidar_points") if point["z"]]
    return {None: points, **group_by(points, lambda point: point["sheet_id"])}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_schema(name, result):
    columns = (
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema)
    )
    assert ", ".join(columns) == EXPECTED_COLUMNS[name]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force(name, result, model):
    assert result.num_rows
    assert_same_rows(result, getattr(model, name)())


@pytest.mark.parametrize("name", sorted(get_reference_sql()))
def test_matches_reference_sql(name, result, folders, dataset):
    connection = duckdb.connect()
    for path in Path(folders[dataset]).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    rows = connection.sql(get_reference_sql()[name]).fetchall()
    utc_rows = [
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    assert_same_rows(result, utc_rows)


@pytest.mark.parametrize("name", ["lidar_height_quantiles"])
def test_quantile_rank_error_is_within_half_a_percent(result, model):
    points_by_sheet = measured_points(model)
    rows_by_sheet = group_by(rows_of(result), lambda row: row[0])
    assert rows_by_sheet.keys() == points_by_sheet.keys()
    for sheet, rows in rows_by_sheet.items():
        heights = [point["z"] for point in points_by_sheet[sheet]]
        assert sorted(row[1] for row in rows) == [1, 25, 50, 75, 99]
        assert [row[3] for row in sorted(rows)] == sorted(row[3] for row in rows)
        for _, pct, n, z in rows:
            assert n == len(heights) and z in heights
            assert sum(height < z for height in heights) <= (pct / 100 + 0.005) * n + 1
            assert sum(height <= z for height in heights) >= (pct / 100 - 0.005) * n - 1


@pytest.mark.parametrize("name", ["lidar_coverage_estimate"])
def test_coverage_is_within_five_percent(result, model):
    points_by_sheet = measured_points(model)
    assert result.num_rows == len(points_by_sheet)
    for sheet, n_rows, estimate in rows_of(result):
        cells = {
            (floor(point["x"] / 5), floor(point["y"] / 5))
            for point in points_by_sheet[sheet]
        }
        assert n_rows == len(points_by_sheet[sheet])
        assert estimate == pytest.approx(len(cells), rel=0.05, abs=2)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_every_way_has_prediction_within_training_range(result, model):
    rows = rows_of(result)
    assert sorted(row[0] for row in rows) == sorted(model.ways())
    train_labels = [label for _, split, label, _ in rows if split == "train"]
    for way_id, split, label, prediction in rows:
        assert split == (
            "unlabelled" if label is None else "train" if way_id % 5 else "test"
        )
        assert min(train_labels) <= prediction <= max(train_labels)


@pytest.mark.parametrize("name", ["route_path_matching"])
def test_path_steps_cover_every_point_and_consecutive_ways_share_a_vertex(
    result, model
):
    vertices_by_way = {
        way_id: {tuple(point.values()) for point in way["geom"] or []}
        for way_id, way in model.ways().items()
    }
    steps_by_route = group_by(
        result.sort_by("step_no").to_pylist(), lambda row: row["relcislo"]
    )
    assert steps_by_route.keys() == {
        route_id for route_id, line in model.even().items() if line
    }
    for route_id, steps in steps_by_route.items():
        assert [step["step_no"] for step in steps] == list(range(len(steps)))
        covered_indices = [
            idx
            for step in steps
            for idx in range(step["start_order"], step["end_order"] + 1)
        ]
        assert covered_indices == list(range(len(model.even()[route_id])))
        assert all(
            (step["way_id"] is None) == (step["path_no"] is None) for step in steps
        )
        for prev_step, step in pairwise(
            step for step in steps if step["way_id"] is not None
        ):
            assert step["path_no"] - prev_step["path_no"] in (0, 1)
            if step["path_no"] == prev_step["path_no"]:
                assert step["start_order"] == prev_step["end_order"] + 1
                assert (
                    vertices_by_way[step["way_id"]]
                    & vertices_by_way[prev_step["way_id"]]
                )


@pytest.mark.parametrize("name", ["route_conflation"])
def test_conflation_accounts_for_every_catalogued_route(result, model):
    rows = result.to_pylist()
    assert sorted(row["relcislo"] for row in rows) == sorted(model.catalogued())
    assert any(row["n_pieces"] for row in rows)
    for row in rows:
        assert (
            (row["n_pieces"] == 0)
            == (row["status"] in ("not_mapped", "not_surveyed"))
            == (row["surveyed_m"] == 0)
        )


@pytest.mark.parametrize("name", ["route_line_assembly"])
def test_most_mapped_routes_assemble_into_lines_matching_mapped_length(
    result, model, dataset
):
    rows = result.to_pylist()
    complete_routes = [row for row in rows if row["status"] == "whole"]
    mapped_routes = [row for row in rows if row["mapped_m"]]
    assert sorted(row["relcislo"] for row in rows) == sorted(model.catalogued())
    assert len(complete_routes) > (
        0.8 * len(mapped_routes) if dataset == "sample" else 0
    )
    assert all(
        row["length_m"] == pytest.approx(row["mapped_m"], rel=0.11)
        for row in complete_routes
    )
