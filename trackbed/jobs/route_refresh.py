"""Incrementally refresh route lines and their electrification shares."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.functions.sql import is_finite
from trackbed.jobs import freshness
from trackbed.operators.keys import KeyFilter, select_rows_to_upsert
from trackbed.plans import quality, reach, speeds, surveys
from trackbed.plans.profiles import MIN_TRACK_HEIGHT_M
from trackbed.runtime import side_by_side, stage

LINES_TABLE = "processed_routes_line"
TAGS_TABLE = "processed_routes_tags"
DELIVERY_ORDER = ("sent_at", "delivery_id")


def refresh_lines(database: Database, deliveries: DataFrame, run: str) -> None:
    """Upsert each route's line from its latest valid delivery, unless a newer delivery was already applied."""
    if database.finished(
        run, LINES_TABLE, "applied_deliveries", "quarantined_deliveries"
    ):
        return
    route_filter = KeyFilter(deliveries.select("relcislo"))
    validated = stage(
        surveys.merge_and_validate_deliveries(
            deliveries, route_filter.pick(database.read("osm_data_index"))
        )
    )
    accepted = (
        validated.filter("reason IS NULL")
        .drop("geom")
        .withColumnRenamed("line", "geom")
    )
    applied_table = database["applied_deliveries"]
    with side_by_side(database.spark) as start:
        start(
            database["quarantined_deliveries"].upsert,
            validated.filter("reason IS NOT NULL"),
            run,
        )
        existing = route_filter.pick(applied_table.read(before=run))
        latest = stage(
            select_rows_to_upsert(
                accepted, existing, "relcislo", DELIVERY_ORDER, earliest=False
            )
        )
        freshness.record_changes(database, LINES_TABLE, latest, run)
        database[LINES_TABLE].upsert(latest, run)
        applied_table.upsert(latest, run)


def backfill_assembled_lines(database: Database, run: str) -> None:
    """Backfill missing or empty route lines with assembled lines that are complete and have valid heights.

    An existing surveyed line is never overwritten, and any later delivery replaces a backfilled line.
    """
    if database[LINES_TABLE].has(run):
        return
    complete_routes = database.read("assembly_report").filter("status = 'whole'")
    nonempty_lines = database.read(LINES_TABLE).filter("size(geom) > 0")
    is_valid_line = f"size(geom) > 1 AND forall(geom.z, z -> {is_finite('z')} AND z >= {MIN_TRACK_HEIGHT_M})"
    candidates = (
        database.read("assembled_lines")
        .filter(is_valid_line)
        .join(complete_routes, "relcislo", "semi")
    )
    backfilled = stage(candidates.join(nonempty_lines, "relcislo", "anti"))
    freshness.record_changes(database, LINES_TABLE, backfilled, run)
    database[LINES_TABLE].upsert(backfilled, run)


def rebuild_tags(
    database: Database, run: str, tagger: speeds.Tagger | None = None
) -> None:
    """Recompute the electrification shares of all routes. Indexes the stored ways if no ``tagger`` is given."""
    compute_tags = tagger or partial(speeds.route_tags, ways=database.read("osm_ways"))
    freshness.publish(
        database, TAGS_TABLE, lambda: compute_tags(database.read(LINES_TABLE)), run
    )


def refresh_tags(
    database: Database, run: str, tagger: speeds.Tagger | None = None
) -> None:
    """Replace the electrification shares of only those routes whose line was written by ``run``."""
    if database[TAGS_TABLE].has(run):
        return
    changed_routes = freshness.read_changes(database, LINES_TABLE, run)
    new_shares = database.read(TAGS_TABLE).limit(0)
    if not changed_routes.isEmpty():
        lines = KeyFilter(changed_routes).pick(database.read(LINES_TABLE))
        new_shares = (
            tagger
            or speeds.make_tagger(
                reach.find_candidate_ways(database.read("osm_ways"), lines)
            )
        )(lines)
    freshness.mark_source_step_processed(database, TAGS_TABLE, LINES_TABLE, run)
    database[TAGS_TABLE].upsert(new_shares, run, deleting=changed_routes)


def propagate_way_changes(database: Database, run: str) -> DataFrame:
    """Apply the way changes from ``run`` to the electrification shares, and write and return ``moved_shares``.

    Only routes that a changed way can affect are rematched, including all routes that pass
    far from any way. Of those, only the routes whose shares changed are rewritten.
    """
    if not database[TAGS_TABLE].has(run):
        changed_ways = freshness.read_changes(database, "osm_ways", run)
        affected_routes, new_shares = speeds.retag_affected_routes(
            database.read(LINES_TABLE), database.read("osm_ways"), changed_ways
        )
        new_shares, old_shares = stage(new_shares), database.read(TAGS_TABLE).join(
            affected_routes, "relcislo", "semi"
        )
        changed_routes = database.publish(
            "moved_shares",
            lambda: speeds.find_changed_shares(old_shares, new_shares),
            run,
        ).select("relcislo")
        freshness.mark_source_step_processed(database, TAGS_TABLE, "osm_ways", run)
        database[TAGS_TABLE].upsert(
            new_shares.join(changed_routes, "relcislo", "semi"),
            run,
            deleting=changed_routes.distinct(),
        )
    return database.read("moved_shares")


def validate_deliveries(database: Database, deliveries: DataFrame, run: str) -> None:
    """Split the deduplicated deliveries into ``valid_deliveries`` and ``invalid_deliveries``."""
    if database.finished(run, "valid_deliveries", "invalid_deliveries"):
        return
    validated = stage(
        quality.check_deliveries(deliveries, database.read("osm_data_index"))
    )
    with side_by_side(database.spark) as start:
        start(
            database["valid_deliveries"].replace,
            validated.filter("size(breaches) = 0"),
            run,
        )
        start(
            database["invalid_deliveries"].replace,
            validated.filter("size(breaches) > 0"),
            run,
        )


def repair_deliveries(database: Database, deliveries: DataFrame, run: str) -> DataFrame:
    """Write the lines that merge only after endpoint snapping, and return the merge result of every delivery."""
    merge_results = stage(surveys.snap_and_merge(deliveries))
    database["rescued_lines"].replace(
        merge_results.filter(
            "status_before <> 'merged' AND status_after = 'merged'"
        ).withColumnRenamed("line", "geom"),
        run,
    )
    return merge_results
