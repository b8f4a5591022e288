"""Incremental database update that propagates source changes to the affected routes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trackbed.database import Database, Table
from trackbed.functions.sql import exprs
from trackbed.jobs import (
    freshness,
    osm_import,
    route_refresh,
    shapefile_import,
    terrain_load,
)
from trackbed.jobs.backlog import MARKS_TABLE, AffectedRouteFinder
from trackbed.jobs.derivations import DerivedTableBuilder
from trackbed.jobs.route_refresh import LINES_TABLE, TAGS_TABLE
from trackbed.operators.keys import KeyFilter
from trackbed.runtime import side_by_side, stage, union_all
from trackbed.schemas import SOURCE_TABLES

RUNS = "even_route_line_ways"
PLACES = "even_station_relation"
HEIGHTS = "even_route_lines_dmr"
DERIVED_TABLES = (TAGS_TABLE, RUNS, PLACES, HEIGHTS)


def derive_tables(database: Database, run: str) -> None:
    """Fully rebuild the derived tables in the update report and the marks table used to find affected routes."""
    builder = DerivedTableBuilder(database)
    with side_by_side(database.spark) as submit:
        for name in (*DERIVED_TABLES, MARKS_TABLE):
            submit(freshness.publish, database, name, partial(builder.of, name), run)


def refresh_derived(database: Database, run: str) -> None:
    """Incrementally refresh every existing derived table, regardless of which jobs changed its sources.

    Only potentially affected routes are read and rewritten. A table falls back to a full rebuild if its lineage
    or the changes made by any step are unknown.
    """
    full_builder = DerivedTableBuilder(database)

    def refresh_table(name: str, finder: AffectedRouteFinder) -> None:
        if database[name].has(run) or freshness.unprocessed_steps(database, name) == {}:
            return
        options = freshness.get_publish_options(database, name)
        if (affected := finder.affected(name)) is None:
            freshness.publish(
                database,
                name,
                partial(full_builder.of, name, **options),
                run,
                **options,
            )
            return
        updates_df = (
            affected.derivations.of(name, **options)
            if affected.count
            else database.read(name).limit(0)
        )
        freshness.mark_current(database, name, run, **options)
        _replace_routes(database[name], updates_df, affected.keys, run)

    finder = AffectedRouteFinder(database, full_builder)
    if finder.affected(MARKS_TABLE) is None:
        refresh_table(MARKS_TABLE, finder)
        finder = AffectedRouteFinder(database, full_builder)
    with side_by_side(database.spark) as submit:
        for name in SOURCE_TABLES:
            if database[name].exists():
                submit(refresh_table, name, finder)


def update_database(
    database: Database,
    responses: DataFrame,
    border: DataFrame,
    files: DataFrame,
    deliveries: DataFrame,
    run: str,
    strict: bool = False,
) -> None:
    """Ingest OSM responses, route shapefiles, deliveries and lidar archives, then refresh the derived tables.

    Stages run in dependency order. With ``strict``, a way tag that isn't an integer fails the run.
    """
    with side_by_side(database.spark) as submit:
        submit(terrain_load.append_archives, database, files, run)
        osm_import.import_map(
            database, responses, border, run, strict=strict, update_ways=True
        )
        shapefile_import.import_routes(database, files, _shapefile_step(run))
        route_refresh.refresh_lines(database, deliveries, run)
    refresh_derived(database, run)


def update_report(database: Database, run: str) -> DataFrame:
    """Report each catalogued route's line source, derived row counts, mean elevation and change flags for ``run``."""

    def diff_snapshots(
        name: str, before: str, kind: str, *ignored_cols: str
    ) -> DataFrame:
        old_df = database[name].read(before=before).drop(*ignored_cols)
        new_df = database.read(name).drop(*ignored_cols)
        union_df = old_df.selectExpr("*", "true AS was").union(
            new_df.selectExpr("*", "false")
        )
        diff_df = union_df.groupBy(*new_df.columns).agg(
            *exprs("count_if(NOT was) AS n", "min(was) = max(was) AS differs")
        )
        return diff_df.groupBy("relcislo").agg(
            *exprs(f"sum(n) AS n_{kind}", f"bool_or(differs) AS {kind}_changed")
        )

    keys_by_source = {
        "delivery": freshness.read_changes(database, LINES_TABLE, run),
        "shapefile": freshness.read_changes(
            database, LINES_TABLE, _shapefile_step(run)
        ),
        "stored": database.read(LINES_TABLE),
    }
    sources_df = union_all(
        keys_df.selectExpr("relcislo", f"{age} AS age", f"'{name}' AS source")
        for age, (name, keys_df) in enumerate(keys_by_source.items())
    )
    mean_z_expr = "try_divide(aggregate(geom.z, 0D, (total, z) -> total + z), size(geom)) AS mean_z"
    report_df = database.read("osm_data_index").select("relcislo")
    for metrics_df in (
        sources_df.groupBy("relcislo").agg(
            *exprs("min_by(source, age) AS line_source")
        ),
        diff_snapshots(TAGS_TABLE, _shapefile_step(run), "tags"),
        diff_snapshots(RUNS, run, "stretches"),
        diff_snapshots(PLACES, run, "stations", "lon", "lat"),
        database.read(HEIGHTS).selectExpr(
            "relcislo", "bigint(size(geom)) AS n_heights", mean_z_expr
        ),
    ):
        report_df = report_df.join(metrics_df, "relcislo", "left")
    kinds = ("tags", "stretches", "stations")
    return report_df.selectExpr(
        "relcislo",
        "line_source",
        *(f"coalesce(n_{kind}, 0) AS n_{kind}" for kind in (*kinds, "heights")),
        "mean_z",
        *(f"coalesce({kind}_changed, false) AS {kind}_changed" for kind in kinds),
    )


def _shapefile_step(run: str) -> str:
    """Return a separate step ID for the shapefile import, because two stages of a run write to the lines table."""
    return f"{run}.shapefiles"


def _replace_routes(
    table: Table, updates_df: DataFrame, affected_df: DataFrame, run: str
) -> None:
    """Replace the affected routes' rows. If the table isn't keyed by route, re-upsert other routes' rows sharing a key."""
    if table.schema.key == ("relcislo",):
        table.upsert(updates_df, run, deleting=affected_df)
        return
    updates_df = stage(updates_df)
    existing_df = table.read()
    key_cols = list(table.schema.key)
    keys_df = stage(
        KeyFilter(affected_df)
        .pick(existing_df)
        .select(key_cols)
        .union(updates_df.select(key_cols))
        .distinct()
    )
    table.upsert(
        KeyFilter(keys_df)
        .pick(existing_df)
        .join(affected_df, "relcislo", "anti")
        .unionByName(updates_df),
        run,
        deleting=keys_df,
    )
