"""Find routes whose derived rows are stale because of unprocessed source changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.jobs import freshness
from trackbed.jobs.derivations import DerivedTableBuilder
from trackbed.jobs.route_refresh import LINES_TABLE
from trackbed.operators.keys import KeyFilter
from trackbed.plans import reach
from trackbed.runtime import (
    broadcast_if_small,
    once,
    stage,
    stage_with_metrics,
    union_all,
)

# Spatial index of the cells where a change can affect each route. It is refreshed like any other derived table.
MARKS_TABLE = "route_marks"

_ROUTE_FINDERS_BY_SOURCE = {
    "osm_ways": reach.near_ways,
    "all_stations": reach.near_stations,
    "dmr_tiles": reach.near_tiles,
}


@dataclass(frozen=True)
class AffectedRoutes:
    """The ``keys`` and ``count`` of affected routes, with a builder scoped to them (None if there are no routes)."""

    keys: DataFrame
    count: int
    derivations: DerivedTableBuilder | None


class AffectedRouteFinder:
    """Finds affected routes using the route cell index as of construction, so the index can be rewritten meanwhile.

    A stale index is still valid for routes unaffected by its own unprocessed changes. Routes affected by those
    changes are included in the result too. Tables with the same unprocessed changes share a cached lookup.
    """

    def __init__(self, database: Database, full_builder: DerivedTableBuilder):
        self._database = database
        self._everything = full_builder
        self._marks = database.read(MARKS_TABLE)
        self._unmarked = freshness.unprocessed_steps(database, MARKS_TABLE)
        self._no_routes = self._marks.select("relcislo").limit(0)
        self._touched_by, self._affected_by = once(self._find_touched), once(
            self._find_affected
        )

    def affected(self, name: str) -> AffectedRoutes | None:
        """Return a table's routes to recompute, or None if its sources, a step's changes or the index are unknown."""
        if (unprocessed := freshness.unprocessed_steps(self._database, name)) is None:
            return None
        steps_by_source = {source: set(steps) for source, steps in unprocessed.items()}
        if unprocessed.keys() - {LINES_TABLE}:
            if self._unmarked is None:
                return None
            for source in self._unmarked.keys() & {LINES_TABLE, *unprocessed}:
                steps_by_source.setdefault(source, set()).update(self._unmarked[source])
        return self._affected_by(
            *sorted(
                (source, *sorted(steps)) for source, steps in steps_by_source.items()
            )
        )

    def current_rows(self, name: str) -> DataFrame:
        """Return a table's refreshed contents without writing them, reusing stored rows that are still valid."""
        stored_df = self._database.read(name)
        options = freshness.get_publish_options(self._database, name)
        if freshness.is_current(self._database, name):
            return stored_df
        if (affected := self.affected(name)) is None:
            return self._everything.of(name, **options)
        if not affected.count:
            return stored_df
        unchanged_df = stored_df.join(
            broadcast_if_small(affected.keys, affected.count), "relcislo", "anti"
        )
        return union_all(
            df.select(stored_df.columns)
            for df in (unchanged_df, affected.derivations.of(name, **options))
        )

    def _find_touched(self, source: str, *steps: str) -> DataFrame | None:
        changes = freshness.read_changes(self._database, source, *steps)
        if changes is None or source == LINES_TABLE:
            return changes
        return (
            self._no_routes
            if changes.isEmpty()
            else stage(_ROUTE_FINDERS_BY_SOURCE[source](self._marks, changes))
        )

    def _find_affected(
        self, *pending_changes: tuple[str, ...]
    ) -> AffectedRoutes | None:
        route_key_dfs = [
            self._touched_by(*source_and_steps) for source_and_steps in pending_changes
        ]
        if any(keys is None for keys in route_key_dfs):
            return None
        if not route_key_dfs:
            return AffectedRoutes(self._no_routes, 0, None)
        keys, metrics = stage_with_metrics(union_all(route_key_dfs).distinct())
        return AffectedRoutes(
            keys,
            metrics.count,
            self._everything.only(KeyFilter(keys)) if metrics.count else None,
        )
