"""Registry of queries by name, with reference SQL for some of them."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from trackbed.queries import (
    osm,
    profiles,
    routes,
    stations,
    streams,
    surveys,
    terrain,
    ways,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (streams, surveys, osm, stations, ways, profiles, terrain, routes)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql() -> dict[str, str]:
    """Map query names to DuckDB statements over the input tables that should return the same rows.

    These are intended for tests on small tables. They favour clarity, using all-pairs joins where that is simplest.
    """
    scripts = (files(__package__) / "sql").iterdir()
    return {script.name.removesuffix(".sql"): script.read_text() for script in scripts}
