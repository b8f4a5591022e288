"""Streaming query that updates route lines and electrification shares from route deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackbed.database import Database
from trackbed.jobs import route_refresh
from trackbed.plans import speeds
from trackbed.streaming import runner


def follow_deliveries(
    database: Database, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch's route lines, then their shares, using a snapshot of the ways taken at stream start."""
    ways_df = database.read("osm_ways")
    way_index = speeds.way_index(ways_df)
    tagger = speeds.make_tagger(ways_df, way_index)
    if not database[route_refresh.TAGS_TABLE].exists():
        route_refresh.rebuild_tags(database, "routes-start", tagger)
    # Sort after the full rebuild, which scans the whole index. Only micro-batches benefit from data skipping.
    way_index.sort()

    def process_batch(batch_df: DataFrame, step: str) -> None:
        route_refresh.refresh_lines(database, batch_df, step)
        route_refresh.refresh_tags(database, step, tagger)

    return runner.start(database, "routes", deliveries, process_batch, every)
