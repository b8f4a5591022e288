"""SQL interface to the database: temporary views and per-route table functions."""

from __future__ import annotations

import re
import threading
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from trackbed.database import Database, TableSource
from trackbed.jobs.backlog import AffectedRouteFinder
from trackbed.jobs.derivations import DerivedTableBuilder
from trackbed.operators.lines import make_lines
from trackbed.operators.resample import ResampledLines
from trackbed.schemas import RAW_TABLES, STORED_TABLES

# Maps each profile view to the table that may materialize it. Other views have the same name as their table.
_PROFILE_VIEWS = {
    "processed_routes_line_dmr": "route_lines_dmr",
    "even_processed_routes_line_dmr": "even_route_lines_dmr",
    "processed_routes_line_dtm": "route_lines_dtm",
    "even_processed_routes_line_dtm": "even_route_lines_dtm",
}

# Threads share a session's temp views, which must not be replaced between registration and query analysis.
_registration_lock = threading.RLock()


def run_sql(tables: TableSource, statement: str) -> DataFrame:
    """Run a SQL statement, registering the base tables and only the derived views and functions it mentions."""
    with _registration_lock:
        register_views(
            tables,
            {
                token.removeprefix("get_")
                for token in re.findall(r"\w+", statement.lower())
            },
        )
        return tables.spark.sql(statement)


def register_views(tables: TableSource, names: Collection[str] | None = None) -> None:
    """Register temp views over the current stored and derived tables. ``names`` limits the derived views.

    A derived view reads the database's snapshot, and Spark pushes single-route filters down to that scan. Only routes
    that later changes can affect are recomputed, or all routes if there is no snapshot or the changes are unknown.
    """
    for name in (*STORED_TABLES, *filter(tables.offers, RAW_TABLES)):
        tables.read(name).createOrReplaceTempView(name)
    builder = DerivedTableBuilder(tables)
    get_rows = (
        AffectedRouteFinder(tables, builder).current_rows
        if isinstance(tables, Database)
        else builder.of
    )
    if names is None or "even_processed_routes_line" in names:
        register_even_lines_view("even_processed_routes_line", builder.even())
    register_fns = {
        **dict.fromkeys(
            ("station_relation", "even_station_relation"), offer_station_places
        ),
        **dict.fromkeys(("route_line_ways", "even_route_line_ways"), offer_way_runs),
        "processed_routes_tags": _register_shares_view,
        **dict.fromkeys(_PROFILE_VIEWS, _register_lines_view),
    }
    for name, register_fn in register_fns.items():
        if names is None or name in names:
            register_fn(name, get_rows(_PROFILE_VIEWS.get(name, name)))


def summarize_views(tables: TableSource) -> DataFrame:
    """Query the row count, vertex count and mean elevation per route for each table, profile or table function."""

    def build_summary_sql(
        name: str,
        source: str,
        size_expr: str,
        line_expr: str | None = None,
        route_expr: str = "relcislo",
    ) -> str:
        z_sum_expr = (
            f"aggregate({line_expr}.z, 0D, (total, z) -> total + z)"
            if line_expr
            else "double(NULL)"
        )
        return (
            f"SELECT '{name}' AS object_name, {route_expr} AS relcislo, count(1) AS n_rows, sum({size_expr}) AS n_points,"
            f" try_divide(sum({z_sum_expr}), sum({size_expr})) AS mean_z FROM {source} GROUP BY 2"
        )

    queries = [
        build_summary_sql(
            "map_routes", "map_routes", "size(geom)", "geom", route_expr="-1L"
        ),
        build_summary_sql("osm_rails", "osm_rails", "size(geom)"),
        build_summary_sql(
            "processed_routes",
            "processed_routes",
            "size(flatten(geom))",
            "flatten(geom)",
        ),
        build_summary_sql(
            "processed_routes_tags", "processed_routes_tags", "int(NULL)"
        ),
        *(
            build_summary_sql(name, name, "size(geom)", "geom")
            for name in _PROFILE_VIEWS
        ),
    ]
    for name in ("get_route_line_ways", "get_even_route_line_ways"):
        lateral_join = f"(SELECT relcislo AS wanted FROM processed_routes_line), LATERAL {name}(wanted)"
        queries.append(
            build_summary_sql(name, lateral_join, "end_order - start_order + 1")
        )
    return run_sql(tables, " UNION ALL ".join(queries))


def register_even_lines_view(name: str, resampled_lines: ResampledLines) -> None:
    """Register the view ``name`` with one resampled line per route."""
    make_lines(resampled_lines.points(), "lon", "lat").createOrReplaceTempView(name)


def offer_station_places(name: str, places: DataFrame) -> DataFrame:
    """Register the view ``name``, ordered by route and station, and return the unsorted input."""
    places.orderBy("relcislo", "station_id").createOrReplaceTempView(name)
    return places


def offer_way_runs(name: str, runs: DataFrame) -> DataFrame:
    """Register the view ``name`` and a table function ``get_<name>(route)`` that returns a route's runs in order."""
    with _registration_lock:
        runs.createOrReplaceTempView(name)
        runs.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION get_{name}(route BIGINT) RETURNS TABLE"
            f" RETURN SELECT * FROM {name} WHERE relcislo = route ORDER BY start_order"
        )
    return runs


def _register_shares_view(name: str, shares: DataFrame) -> None:
    shares.orderBy("relcislo", desc("tag_portion")).createOrReplaceTempView(name)


def _register_lines_view(name: str, lines: DataFrame) -> None:
    lines.createOrReplaceTempView(name)
