"""Streaming query that updates terrain tiles from LiDAR points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackbed.database import Database
from trackbed.operators.gridding import SheetGrids
from trackbed.operators.keys import KeyFilter
from trackbed.streaming import runner


def follow_points(
    database: Database, points: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Rebuild ``sheet_tiles`` for only the sheets affected by each batch.

    A single late-arriving point can shift a sheet's entire grid, so raw points are stored in
    ``lidar_points`` rather than aggregated in streaming state.
    """
    points_table = database["lidar_points"]
    tiles_table = database["sheet_tiles"]

    def process_batch(batch_df: DataFrame, step: str) -> None:
        points_table.append(batch_df, step)
        if not tiles_table.has(step):
            sheet_filter = KeyFilter(points_table.rows_of(step).select("sheet_id"))
            tiles_table.upsert(
                SheetGrids(sheet_filter.pick(points_table.read())).tiles(
                    after_rid=None
                ),
                step,
            )

    return runner.start(database, "terrain", points, process_batch, every)
