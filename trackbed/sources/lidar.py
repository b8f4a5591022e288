"""Reader for zipped lidar sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trackbed.kernels.lidar import CHUNKS_SCHEMA, decode_archives
from trackbed.runtime import ensure_parallelism, stage
from trackbed.sources.files import filter_files

FOLDER = "sheets"


def read_archives(
    files: DataFrame, skipping: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the points (``sheet_id, seq, x, y, z``) of all archives, and ``path, reason`` for unreadable archives.

    Sheets whose ``sheet_id`` is in ``skipping`` are excluded before decompression. Large sheets
    are emitted in chunks, which are repartitioned across the cluster.
    """
    archives = filter_files(files, FOLDER, "zip").drop("extension")
    if skipping is not None:
        archives = archives.join(
            skipping.selectExpr("sheet_id AS name").distinct(), "name", "anti"
        )
    decoded = ensure_parallelism(archives).mapInArrow(
        decode_archives, from_arrow_schema(CHUNKS_SCHEMA)
    )
    chunks = stage(decoded.repartition("sheet_id", "first_seq"))
    points = chunks.selectExpr(
        "sheet_id", "first_seq", "posexplode(arrays_zip(x, y, z)) AS (pos, point)"
    )
    return (
        points.selectExpr("sheet_id", "first_seq + pos AS seq", "point.*"),
        chunks.where("reason IS NOT NULL").selectExpr("path", "reason"),
    )
