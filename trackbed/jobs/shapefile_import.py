"""Load surveyed track centrelines and routes from shapefiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.jobs.freshness import record_changes
from trackbed.jobs.route_refresh import refresh_tags
from trackbed.operators.keys import max_or_zero
from trackbed.operators.sequences import assign_ids
from trackbed.plans import speeds, surveys
from trackbed.runtime import side_by_side, stage

_RECORD_KEY_COLUMNS = ["path", "record_no"]
_ROUTE_TABLES = (
    "processed_routes",
    "processed_routes_line",
    "processed_routes_tags",
    "route_records",
    "quarantined_route_records",
)


def import_tracks(database: Database, files: DataFrame, run: str) -> None:
    """Append track centrelines from shapefiles that aren't loaded yet, assigning IDs in path and record order."""
    if database.finished(run, "map_routes", "quarantined_tracks"):
        return
    existing = database["map_routes"].read(before=run)
    records = stage(
        surveys.parse_track_records(files).join(
            existing.selectExpr("path").distinct(), "path", "anti"
        )
    )
    with side_by_side(database.spark) as start:
        start(
            database["quarantined_tracks"].upsert,
            records.filter("reason IS NOT NULL"),
            run,
        )
        tracks = records.filter("reason IS NULL")
        ids = assign_ids(
            tracks.selectExpr(*_RECORD_KEY_COLUMNS),
            _RECORD_KEY_COLUMNS,
            "gid",
            max_or_zero(existing, "gid"),
        )
        database["map_routes"].append(tracks.join(ids, _RECORD_KEY_COLUMNS), run)


def import_routes(
    database: Database, files: DataFrame, run: str, tagger: speeds.Tagger | None = None
) -> None:
    """Append the line parts, merged line and electrification shares of every valid route.

    Each record's load status is written to ``route_records``. ``tagger`` is called after the lines are written.
    """
    if database.finished(run, *_ROUTE_TABLES):
        return
    lines_table = database["processed_routes_line"]
    records = stage(
        surveys.route_records(
            files, database.read("osm_data_index"), lines_table.read(before=run)
        )
    )
    loaded = records.filter("status = 'loaded'")
    rejected = records.filter("status <> 'loaded'").withColumnRenamed(
        "status", "reason"
    )
    with side_by_side(database.spark) as start:
        start(database["processed_routes"].append, loaded, run)
        start(
            database["route_records"].replace,
            records.filter("record_no IS NOT NULL"),
            run,
        )
        start(database["quarantined_route_records"].upsert, rejected, run)
        record_changes(database, "processed_routes_line", loaded, run)
        lines_table.append(loaded.selectExpr("relcislo", "line AS geom"), run)
        refresh_tags(database, run, tagger)
