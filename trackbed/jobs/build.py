"""Build the full railway database from raw files and saved OSM responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.functions.geometry import collection_size
from trackbed.functions.sql import listed
from trackbed.jobs import (
    freshness,
    osm_import,
    shapefile_import,
    snapshots,
    terrain_load,
)
from trackbed.jobs.backlog import MARKS_TABLE
from trackbed.jobs.derivations import DerivedTableBuilder
from trackbed.jobs.route_refresh import TAGS_TABLE
from trackbed.operators.keys import find_orphans, find_duplicate_keys
from trackbed.runtime import once, side_by_side, union_all

# Output tables of a build, mapped to their unique key columns.
RESULT_TABLE_KEYS = {
    "map_routes": ["gid"],
    "osm_data_index": ["relcislo"],
    "osm_rails": ["gid"],
    "osm_ways": ["id"],
    "all_stations": ["id"],
    "processed_routes_line": ["relcislo"],
    "processed_routes_tags": ["relcislo", "tag_value", "defaulted"],
    "station_relation": ["relcislo", "station_id"],
    "even_station_relation": ["relcislo", "station_id"],
    "dmr_tiles": ["rid"],
    "route_lines_dmr": ["relcislo"],
    "even_route_lines_dmr": ["relcislo"],
}

# MARKS_TABLE is built up front so that even the first change after a build recomputes only nearby routes.
_DERIVED_TABLES = (
    "station_relation",
    "even_station_relation",
    "route_lines_dmr",
    "even_route_lines_dmr",
    MARKS_TABLE,
)


class IntegrityError(Exception):
    """Raised when a table has duplicate keys or references a route missing from the catalogue."""


def build_database(
    database: Database,
    files: DataFrame,
    responses: DataFrame,
    border: DataFrame,
    run: str,
) -> DerivedTableBuilder:
    """Run all build stages in dependency order, with independent stages running concurrently.

    Returns the derived table builder so that later snapshots can reuse its cached results.
    """
    get_builder = once(partial(DerivedTableBuilder, database))

    def get_electrification_shares(lines: DataFrame) -> DataFrame:
        """Derive the shares from the way runs that are written below, avoiding a second nearest-way match."""
        return get_builder().of(TAGS_TABLE).join(lines, "relcislo", "semi")

    with side_by_side(database.spark) as start:
        start(shapefile_import.import_tracks, database, files, run)
        start(terrain_load.append_archives, database, files, run)
        osm_import.import_map(database, responses, border, run)
        shapefile_import.import_routes(database, files, run, get_electrification_shares)
    with side_by_side(database.spark) as start:
        start(snapshots.snapshot_way_runs, database, run, get_builder())
        for name in _DERIVED_TABLES:
            start(
                freshness.publish, database, name, partial(get_builder().of, name), run
            )
    check_integrity(database)
    return get_builder()


def check_integrity(database: Database) -> None:
    """Raise ``IntegrityError`` unless all keys are unique and every route key is in the catalogue."""
    tables = {name: database.read(name) for name in RESULT_TABLE_KEYS}
    keys = union_all(
        tables[name].selectExpr(
            f"'{name} repeats a key' AS breach",
            f"to_json(struct({listed(key_cols)})) AS key",
        )
        for name, key_cols in RESULT_TABLE_KEYS.items()
    )
    route_refs = union_all(
        df.selectExpr(f"'{name} names an unknown route' AS breach", "relcislo")
        for name, df in tables.items()
        if "relcislo" in df.columns
    )
    invalid_dfs = find_duplicate_keys(keys, ["breach", "key"]), find_orphans(
        route_refs, tables["osm_data_index"], "relcislo"
    )
    # Safe to collect: at most two rows per table.
    violations = (
        union_all(df.selectExpr("breach") for df in invalid_dfs).distinct().collect()
    )
    if violations:
        raise IntegrityError("; ".join(sorted(row.breach for row in violations)))


def table_sizes(database: Database) -> DataFrame:
    """Return the row count and line vertex count of each stored output table."""

    def compute_table_size(name: str) -> DataFrame:
        has_lines = database[name].schema.columns.get("geom", "").startswith("array")
        point_count_expr = (
            f"coalesce(sum({collection_size('geom')}), 0)"
            if has_lines
            else "bigint(NULL)"
        )
        return database.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(1) AS n_rows",
            f"{point_count_expr} AS n_points",
        )

    return union_all(map(compute_table_size, RESULT_TABLE_KEYS))
