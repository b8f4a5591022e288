"""Load routes, ways and stations from saved OSM responses."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackbed.database import Database
from trackbed.functions.sql import exprs, listed
from trackbed.functions.text import utc_week_start
from trackbed.jobs.freshness import record_changes
from trackbed.operators.keys import (
    KeyFilter,
    first_per_key,
    max_or_zero,
    select_rows_to_insert,
)
from trackbed.operators.polygons import PolygonIndex
from trackbed.plans import osm
from trackbed.plans.stations import find_duplicate_ids
from trackbed.runtime import (
    broadcast_if_small,
    side_by_side,
    stage,
    stage_with_metrics,
    union_all,
)
from trackbed.schemas import CHANGE_TABLES
from trackbed.sources.osm import (
    LOAD_ORDER,
    extract_elements,
    explode_responses,
    get_rejected_responses,
)

# Output tables of each stage, with the quarantine table last.
STAGE_TABLES = {
    "routes": ("osm_data_index", "osm_rails", "quarantined_routes"),
    "ways": ("osm_ways", "quarantined_ways"),
    "stations": ("all_stations", "quarantined_stations"),
}


class ParsedResponses:
    """Parses OSM responses once and extracts routes, ways and stations from the result.

    Rejected records are quarantined in background tasks submitted through ``start``.
    """

    def __init__(
        self, database: Database, responses: DataFrame, run: str, start: Callable
    ):
        self._database = database
        self._run = run
        self._start = start
        entries = stage(explode_responses(responses))
        start(
            database["quarantined_responses"].upsert,
            get_rejected_responses(entries),
            run,
        )
        self.elements = extract_elements(entries)

    def routes(self, catalogue: DataFrame, parent_id: int | None) -> DataFrame:
        """Return the valid routes that are not yet in ``catalogue``."""
        return self._accept(
            osm.extract_route_candidates(self.elements, catalogue, parent_id),
            "routes",
            key="relcislo",
        )

    def ways(self, country: PolygonIndex) -> DataFrame:
        """Return all valid rail way records, without deduplication."""
        return self._accept(osm.extract_way_candidates(self.elements, country), "ways")

    def stations(self, country: PolygonIndex) -> DataFrame:
        """Return all valid station, halt and stop records, without deduplication."""
        return self._accept(
            osm.extract_station_candidates(self.elements, country), "stations"
        )

    def _accept(self, candidates: DataFrame, kind: str, key: str = "id") -> DataFrame:
        candidates = stage(candidates)
        rejected = candidates.filter("reason IS NOT NULL").withColumnRenamed(
            key, "element_id"
        )
        self._start(self._database[f"quarantined_{kind}"].upsert, rejected, self._run)
        return candidates.filter("reason IS NULL").drop("reason")


@contextmanager
def take_in(
    database: Database, responses: DataFrame, run: str
) -> Iterator[ParsedResponses]:
    """Yield a ``ParsedResponses`` and wait for its quarantine writes to finish on exit."""
    with side_by_side(database.spark) as start:
        yield ParsedResponses(database, responses, run, start)


def import_map(
    database: Database,
    responses: DataFrame,
    border: DataFrame,
    run: str,
    stages: Sequence[str] = tuple(STAGE_TABLES),
    parent_id: int | None = None,
    strict: bool = False,
    update_ways: bool = False,
) -> None:
    """Run the selected import stages (all by default). They share the parsed responses but write separate tables.

    An invalid integer tag on a way becomes null, or fails the entire way import if ``strict`` is set.
    Existing ways are left unchanged unless ``update_ways`` is set.
    """
    pending = {
        name for name in stages if not database.finished(run, *STAGE_TABLES[name])
    }
    if not pending and database.finished(run, "quarantined_responses"):
        return
    with side_by_side(database.spark) as start_setup:
        country_future = (
            start_setup(PolygonIndex, border) if pending - {"routes"} else None
        )
        with take_in(database, responses, run) as intake, side_by_side(
            database.spark
        ) as start:
            if "routes" in pending:
                start(import_routes, database, intake, run, parent_id)
            if "ways" in pending:
                start(
                    import_ways,
                    database,
                    intake,
                    country_future.result(),
                    run,
                    strict,
                    update_ways,
                )
            if "stations" in pending:
                merge_stations(
                    database,
                    "all_stations",
                    intake.stations(country_future.result()),
                    run,
                )


def import_report(database: Database, run: str) -> DataFrame:
    """Return each imported table's row counts before and after ``run``, and the number of keys added and removed."""
    count_exprs = (
        "count_if(before) AS rows_before",
        "count_if(after AND NOT before) AS rows_added",
        "count_if(before AND NOT after) AS rows_removed",
        "count_if(after) AS rows_after",
    )

    def count_changes(name: str) -> DataFrame:
        table = database[name]
        key_cols = database[name].schema.key
        all_keys = (
            table.read(before=run)
            .selectExpr(*key_cols, "true AS old")
            .union(table.read().selectExpr(*key_cols, "false"))
        )
        key_presence = all_keys.groupBy(*key_cols).agg(
            *exprs("bool_or(old) AS before", "bool_or(NOT old) AS after")
        )
        return key_presence.selectExpr(f"'{name}' AS table_name", *count_exprs)

    return union_all(
        count_changes(name) for tables in STAGE_TABLES.values() for name in tables[:-1]
    )


def import_routes(
    database: Database, intake: ParsedResponses, run: str, parent_id: int | None = None
) -> None:
    """Append new routes to the catalogue before writing their member ways, so that no line is orphaned."""
    catalogue = database["osm_data_index"]
    rails = database["osm_rails"]
    new_routes = intake.routes(catalogue.read(before=run), parent_id)
    catalogue.append(new_routes, run)
    rails.append(
        osm.extract_member_lines(
            new_routes, max_or_zero(rails.read(before=run), "gid")
        ),
        run,
    )


def import_ways(
    database: Database,
    intake: ParsedResponses,
    country: PolygonIndex,
    run: str,
    strict: bool,
    update: bool,
) -> None:
    """Insert the first record of each new way or, with ``update``, upsert each way's latest record if it differs."""
    ways = database["osm_ways"]
    incoming = intake.ways(country)
    existing = ways.read(before=run)
    changed = stage(
        osm.find_changed_ways(incoming, existing)
        if update
        else select_rows_to_insert(incoming, existing, "id", listed(LOAD_ORDER))
    )
    if strict:
        invalid = changed.join(
            osm.find_invalid_integer_tags(intake.elements), list(LOAD_ORDER), "semi"
        )
        count, first_id = invalid.selectExpr("count(1)", "min(id)").first()
        if count:
            raise ValueError(
                f"{count} ways, from id {first_id} on, have a tag that is not an integer."
            )
    versions = (
        [changed, KeyFilter(changed.select("id")).pick(existing)]
        if update
        else [changed]
    )
    record_changes(
        database, "osm_ways", union_all(df.select("id", "geom") for df in versions), run
    )
    (ways.upsert if update else ways.append)(changed, run)


def merge_stations(
    database: Database, name: str, incoming: DataFrame, step: str
) -> None:
    """Insert new stations and delete all duplicates, including those already stored.

    Both happen in one atomic write, so an interrupted job cannot apply the inserts without the deletes.
    """
    existing = database[name].read(before=step).selectExpr("*", "true AS is_stored")
    candidates = existing.unionByName(incoming, allowMissingColumns=True)
    merged = stage(
        first_per_key(candidates, ["id"], listed(["is_stored NULLS LAST", *LOAD_ORDER]))
    )
    duplicate_ids, metrics = stage_with_metrics(find_duplicate_ids(merged))
    added = merged.filter("is_stored IS NULL").join(
        broadcast_if_small(duplicate_ids, metrics.count), "id", "anti"
    )
    if name in CHANGE_TABLES:
        removed = merged.filter("is_stored").join(
            broadcast_if_small(duplicate_ids, metrics.count), "id", "semi"
        )
        record_changes(database, name, added.unionByName(removed), step)
    database[name].upsert(added, step, deleting=duplicate_ids)


def upsert_ways(
    database: Database, responses: DataFrame, border: DataFrame, run: str
) -> None:
    """Upsert, in a single write, each way whose latest fetched record is new or changed."""
    import_map(database, responses, border, run, ["ways"], update_ways=True)


def import_stations_weekly(
    database: Database, responses: DataFrame, border: DataFrame, run: str
) -> None:
    """Merge stations into ``weekly_stations`` incrementally, one week at a time in chronological order.

    Deleted stations are not considered in later merges, so the result differs from a single import of all weeks.
    """
    table = database["weekly_stations"]
    week_expr = f"{utc_week_start('fetched_at')} AS added_week"
    # Safe to collect: one row per calendar week.
    weeks = sorted(
        row.added_week for row in responses.selectExpr(week_expr).distinct().collect()
    )
    pending = [
        week_start for week_start in weeks if not table.has(f"{run}.{week_start}")
    ]
    if not pending and database.finished(
        run, "quarantined_responses", "quarantined_stations"
    ):
        return
    with take_in(database, responses, run) as intake:
        incoming = intake.stations(PolygonIndex(border)).selectExpr("*", week_expr)
        for week_start in pending:
            merge_stations(
                database,
                "weekly_stations",
                incoming.filter(col("added_week") == week_start),
                f"{run}.{week_start}",
            )
