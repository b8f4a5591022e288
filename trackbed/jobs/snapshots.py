"""Materialize elevation profiles, station positions, way runs and the route export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.database import Database
from trackbed.jobs import freshness
from trackbed.jobs.derivations import DerivedTableBuilder
from trackbed.operators.lines import vertices
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.sequences import assign_blocks, add_running_sums
from trackbed.plans import profiles, publishing, routes, stations
from trackbed.runtime import (
    TASK_ROWS,
    run_concurrently,
    side_by_side,
    stage,
    stage_join_side,
)

_LINES_TABLE = "processed_routes_line"
_ROUTE_RANGE_COLUMNS = ("first_route", "last_route")


def snapshot_fine_profiles(
    database: Database, run: str, even: bool = False
) -> DataFrame:
    """Write and return each route's line (resampled if ``even``) draped over the fine terrain."""

    def build_profiles() -> DataFrame:
        lines = database.read(_LINES_TABLE)
        tiles = database.read("dmr_tiles")
        if even:
            return profiles.build_profile_lines(
                profiles.build_resampled_fine_profile(
                    routes.even_lines(lines).points(), tiles
                )
            )
        return profiles.build_profile_lines(profiles.build_fine_profile(lines, tiles))

    return freshness.publish(
        database,
        "even_route_lines_dmr" if even else "route_lines_dmr",
        build_profiles,
        run,
    )


def snapshot_coarse_profiles(
    database: Database,
    run: str,
    even: bool = False,
    flip: bool = False,
    derivations: DerivedTableBuilder | None = None,
) -> DataFrame:
    """Write and return each route's line (resampled if ``even``) with heights repaired from the coarse terrain."""
    derivations = derivations or DerivedTableBuilder(database)
    name = "even_route_lines_dtm" if even else "route_lines_dtm"
    options = {"axes": "flipped"} if flip else {}
    return freshness.publish(
        database, name, partial(derivations.of, name, **options), run, **options
    )


def refresh_fine_profiles(database: Database, run: str) -> None:
    """Recompute profiles only for routes newly covered by the tiles from ``run``, listed in ``redraped_routes``."""
    profiles_table = database["route_lines_dmr"]
    tiles_table = database["dmr_tiles"]
    if not profiles_table.has(run):
        lines = database.read(_LINES_TABLE)
        points = vertices(lines, "relcislo")
        new_tiles = freshness.read_changes(database, "dmr_tiles", run)
        find_covered_routes = partial(
            profiles.routes_newly_covered,
            points,
            tiles_table.read(before=run),
            new_tiles,
        )
        covered_routes = stage_join_side(
            database.publish("redraped_routes", find_covered_routes, run)
        )
        new_profiles = profiles.build_fine_profile(
            lines.join(covered_routes, "relcislo", "semi"), tiles_table.read()
        )
        freshness.mark_source_step_processed(
            database, "route_lines_dmr", "dmr_tiles", run
        )
        profiles_table.upsert(
            profiles.build_profile_lines(new_profiles),
            run,
            deleting=database.read("redraped_routes"),
        )


def snapshot_station_places(database: Database, run: str) -> None:
    """Write each station's position along the original and resampled lines of its routes."""
    if database.finished(run, "station_relation", "even_station_relation"):
        return
    lines = database.read(_LINES_TABLE)
    all_stations = database.read("all_stations")
    points = routes.reproject_vertices_to_wgs84(lines)
    relation, resampled_lines = run_concurrently(
        database.spark,
        lambda: freshness.publish(
            database,
            "station_relation",
            lambda: stations.station_relation(points, all_stations),
            run,
        ),
        lambda: routes.even_lines(lines),
    )
    locate_stations = partial(
        stations.even_station_relation, relation, resampled_lines, all_stations
    )
    freshness.publish(database, "even_station_relation", locate_stations, run)


def snapshot_way_runs(
    database: Database, run: str, derivations: DerivedTableBuilder | None = None
) -> None:
    """Write the way runs of the original and resampled lines, range-partitioned for fast single-route reads."""
    derivations = derivations or DerivedTableBuilder(database)

    def build_partitioned_runs(name: str) -> DataFrame:
        return stage(derivations.of(name)).repartitionByRange("relcislo", "start_order")

    with side_by_side(database.spark) as start:
        for name in ("route_line_ways", "even_route_line_ways"):
            start(
                freshness.publish,
                database,
                name,
                partial(build_partitioned_runs, name),
                run,
            )


def export_route_profiles(database: Database, run: str) -> DataFrame:
    """Write and return every resampled point, enriched with way, station and terrain attributes.

    Each file holds a route range of about one task's worth of rows, in a partition directory named after its first
    and last route. The directory count therefore grows with the data, and only very long routes span several files.
    """

    def build_partitioned_export() -> DataFrame:
        points = publishing.build_route_profiles(
            *map(database.read, (_LINES_TABLE, "osm_ways", "all_stations", "dmr_tiles"))
        )
        points = stage(assign_blocks(points).withColumnRenamed("_block", "part"))
        block_key = ["relcislo", "part"]
        block_sizes = add_running_sums(
            points.groupBy(*block_key).agg(expr("count(1) AS size")),
            block_key,
            {"reached": "size"},
        )
        route_ranges = block_sizes.selectExpr(
            *block_key, "size", f"(reached - size) div {TASK_ROWS.of(points)} AS file"
        ).selectExpr(
            "*",
            *(
                f"{agg}(relcislo) OVER (PARTITION BY file) AS {alias}"
                for agg, alias in zip(("min", "max"), _ROUTE_RANGE_COLUMNS)
            ),
        )
        file_lookup = GroupLookup(
            route_ranges, block_key, last="coalesce(max(file), 0)"
        )
        partitioned = file_lookup.join(points, salt="idx").repartition(
            file_lookup.seen.last + 1, "file"
        )
        return partitioned.sortWithinPartitions(
            *_ROUTE_RANGE_COLUMNS, "relcislo", "idx"
        )

    return database.publish("route_profile_export", build_partitioned_export, run).drop(
        *_ROUTE_RANGE_COLUMNS
    )


def read_exported_route(database: Database, route_id: int) -> DataFrame:
    """Read one route from the export, using partition pruning on the route range."""
    route_literal = f"{route_id:d}L"
    df = database.read("route_profile_export").filter(
        f"first_route <= {route_literal} AND {route_literal} <= last_route"
    )
    return df.filter(f"relcislo = {route_literal}").drop(*_ROUTE_RANGE_COLUMNS)
