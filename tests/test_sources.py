"""Tests for reading on-disk directories, and files too large or malformed for the shared fixture tables."""

import os

import numpy as np
import pytest

from tests import formats
from tests.compare import assert_same_rows, sorted_rows
from tests.formats import save
from tests.odd_tables import MONDAY
from trackbed.kernels.lidar import POINTS_PER_CHUNK
from trackbed.sources.files import filter_files, read_folder
from trackbed.sources.geotiff import read_geotiffs
from trackbed.sources.lidar import read_archives
from trackbed.sources.osm import read_elements, read_response_folder
from trackbed.sources.shapefiles import read_shapefiles


def test_read_folder_matches_source_files_table(spark, expected, tmp_path):
    files = {row["path"]: row["content"] for row in expected.table("source_files")}
    files |= {"tracks/50% of a+b.shp": b"x", "tracks/none [1].shp": b""}
    files_df = read_folder(spark, save(tmp_path / "down loads", files) + "/")
    assert_same_rows(files_df.select("path", "content").toArrow(), list(files.items()))


def test_filter_files_reads_only_matching_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    files_df = read_folder(
        session,
        save(
            tmp_path,
            {"tracks/a.shp": b"small", "sheets/b.zip": b"too large to be read"},
        ),
    )
    assert sorted_rows(filter_files(files_df, "tracks", "shp"), "name", "content") == [
        ("a", b"small")
    ]


def test_reads_responses_from_json_files(spark, tmp_path):
    body = formats.response_body(
        formats.osm_element("node", 5, at=(14.0, 50.0), name="Žďár"),
        ensure_ascii=False,
        indent=1,
    )
    folder = save(
        tmp_path,
        {"stations/17.json": body.encode(), "ways/18.json": body.encode()[:-3]},
    )
    os.utime(tmp_path / "stations/17.json", (0, MONDAY.timestamp()))
    elements = read_elements(read_response_folder(spark, folder))
    actual_rows = sorted_rows(
        elements, "response_id", "request", "unix_seconds(fetched_at)", "tags['name']"
    )
    assert actual_rows == [(17, "stations", MONDAY.timestamp(), "Žďár")]


def test_large_archive_preserves_point_order_across_chunks(table):
    point_cloud = np.random.default_rng(1).uniform(
        0, 900, (2 * POINTS_PER_CHUNK + 7, 3)
    ).round(2) - (7e5, 1e6, 0)
    archive = formats.build_zip({"BIG.las": formats.build_las(point_cloud)})
    points, unreadable = read_archives(
        table("source_files", [("sheets/BIG.zip", MONDAY, archive)])
    )
    actual = points.toArrow().sort_by("seq")
    assert unreadable.isEmpty() and actual["seq"].to_pylist() == list(
        range(len(point_cloud))
    )
    np.testing.assert_allclose(
        np.column_stack([actual[axis] for axis in "xyz"]),
        point_cloud,
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "layout",
    [{"strip_rows": 50}, {"strip_rows": 999}, {"tile_side": 80, "deflate": True}],
)
def test_geotiff_round_trips_across_multiple_windows(table, tight, layout):
    image = np.random.default_rng(2).uniform(200, 900, (300, 270)).astype("f4")
    # The second file's blocks are deliberately invalid DEFLATE data, so decompression fails.
    corrupt_tiff = formats.build_geotiff(
        image, 0, 0, strip_rows=50, deflate=True, compress=lambda block: block[:40]
    )
    files = [
        ("dtm/b.tif", MONDAY, formats.build_geotiff(image, 600, 9000, **layout)),
        ("dtm/a.tif", MONDAY, corrupt_tiff),
    ]
    tiles, unreadable = read_geotiffs(table("source_files", files, tight))
    assert sorted_rows(unreadable) == [("dtm/a.tif", "broken_block")]
    tiles = tiles.orderBy("rid").collect()
    assert [(tile.rid, tile.x0, tile.y0) for tile in tiles[::4]] == [
        (1, 600, 9000),
        (5, 4440, 5160),
        (9, 8280, 1320),
    ]
    grids = [np.reshape(tile.elevations, (tile.height, tile.width)) for tile in tiles]
    np.testing.assert_array_equal(np.block([grids[0:3], grids[3:6], grids[6:9]]), image)


def test_large_shapefile_is_decoded_in_parallel_and_truncated_file_is_rejected(
    table, tight
):
    shp = formats.build_shp([[[(key, 0, 1, 2), (key, 1, 1, 2)]] for key in range(500)])
    dbf = formats.build_dbf({"ID": 5}, [(key,) for key in range(500)], deleted=[4])
    files = {"whole.shp": shp, "whole.dbf": dbf, "cut.shp": shp[:-9], "cut.dbf": dbf}
    files_df = table(
        "source_files",
        [(f"tracks/{name}", MONDAY, content) for name, content in files.items()],
        tight,
    )
    decoded = read_shapefiles(files_df, "tracks").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual_rows = decoded.orderBy("record_no").collect()
    assert (actual_rows[0].path, actual_rows[0].reason) == (
        "tracks/cut.shp",
        "cut_short",
    )
    records = [
        (row.record_no, row.attributes["id"], row.geom[0][0].x)
        for row in actual_rows[1:]
    ]
    assert records == [(key + 1, str(key), key) for key in range(500) if key != 3]
    assert len({row.task for row in actual_rows}) > 5


def test_response_body_cannot_escape_parser_envelope(table):
    # Crafted to look complete to a parser that stops at the first closing brace.
    crafted_body = (
        formats.response_body(formats.osm_element("node", 1)) + '],"seal":"x"} junk'
    )
    assert read_elements(
        table("osm_responses", [(1, MONDAY, "stations", 200, crafted_body)])
    ).isEmpty()
