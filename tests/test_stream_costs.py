"""Tests that bytes read per micro-batch barely grow with table size. Stored rows are synthetic and spatially distant."""

import pytest

from tests.formats import response_body, osm_element
from tests.odd_tables import MONDAY, X0, Y0, point_at, lon_lat_at, with_measures
from trackbed import Database
from trackbed.streaming import osm, routes, runner, terrain

FAR_POINT = "struct(15 + rand(1) / 10 AS x, 49 + rand(2) / 10 AS y)"
FAR_VERTEX = (
    f"struct({X0} + 9e4 + rand(3) * 9e3 AS x, {Y0} + rand(4) * 9e3 AS y, 1D AS z)"
)
NULL_TAG_EXPRS = [
    f"NULL AS {tag}"
    for tag in ("electrified", "voltage", "gauge", "maxspeed", "tracks", "usage")
]

HISTORY_EXPRS = {
    "lidar_points": [
        "string(id div 500) AS sheet_id",
        "id AS seq",
        "rand(1) AS x",
        "rand(2) AS y",
        "1 AS z",
    ],
    "osm_ways": ["id", *NULL_TAG_EXPRS, f"array({FAR_POINT}, {FAR_POINT}) AS geom"],
    "all_stations": [
        "id",
        "md5(string(id)) AS name",
        "struct(20 + rand(1) * 9 AS x, 40 + rand(2) * 9 AS y) AS geom",
    ],
    "processed_routes_line": [
        "id AS relcislo",
        f"array({FAR_VERTEX}, {FAR_VERTEX}) AS geom",
    ],
    "applied_deliveries": [
        "id AS relcislo",
        "timestamp_seconds(rand(1) * 1e9) AS sent_at",
        "hash(id) AS delivery_id",
    ],
}
WAY = osm_element("way", 1, [lon_lat_at(0, 0), lon_lat_at(9, 0)], railway="rail")
STOP = osm_element("node", 1, at=lon_lat_at(0, 0), railway="halt", name="New")
RESPONSES = "osm_responses", [
    (1, MONDAY, "ways", 200, response_body(WAY)),
    (2, MONDAY, "stations", 200, response_body(STOP)),
]
DELIVERIES = "route_deliveries", [
    (1, 1, MONDAY, [with_measures([point_at(0, 0), point_at(50, 0)])])
]
POINTS = "lidar_points", [("0", 0, *point_at(0, 0)), ("z", 0, *point_at(900, 0))]


@pytest.mark.parametrize(
    ("follow", "batch", "stored", "others"),
    [
        (terrain.follow_points, POINTS, ["lidar_points"], []),
        (osm.follow_ways, RESPONSES, ["osm_ways"], ["border_rings"]),
        (
            osm.follow_stations,
            RESPONSES,
            ["all_stations", "processed_routes_line"],
            ["border_rings"],
        ),
        (routes.follow_deliveries, DELIVERIES, ["osm_ways", "applied_deliveries"], []),
    ],
)
def test_tenfold_history_less_than_doubles_bytes_read(
    spark, odd, table, tmp_path, monkeypatch, follow, batch, stored, others
):
    session = spark.newSession()
    original_start = runner.start
    batch_bytes = []
    # Vectored reads bypass the Hadoop FileSystem statistics.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def start_instrumented(database, name, stream, apply, every):
        def measure_batch(batch_df, step):
            bytes_before = get_bytes_read()
            apply(batch_df, step)
            batch_bytes.append(get_bytes_read() - bytes_before)

        return original_start(database, name, stream, measure_batch, every)

    monkeypatch.setattr(runner, "start", start_instrumented)
    table(*batch).write.parquet(str(tmp_path / "arriving"))
    for size in (10_000, 100_000):
        database = Database(
            session,
            str(tmp_path / str(size)),
            {"osm_data_index": odd.read("osm_data_index")},
        )
        for name in stored:
            database[name].replace(
                session.range(1000, 1000 + size, numPartitions=1).selectExpr(
                    *HISTORY_EXPRS[name]
                ),
                "old",
            )
        input_stream = runner.read_folder_stream(
            session, str(tmp_path / "arriving"), batch[0]
        )
        follow(database, input_stream, *map(odd.read, others)).awaitTermination()
    small_history_bytes, large_history_bytes = batch_bytes
    assert 0 < large_history_bytes < 2 * small_history_bytes
