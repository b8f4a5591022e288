"""Queries that parse, validate and import saved OpenStreetMap (OSM) responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed.database import Database, Table
from trackbed.functions.geometry import collection_size
from trackbed.jobs import osm_import, route_refresh
from trackbed.operators.keys import with_key_flag
from trackbed.operators.polygons import PolygonIndex
from trackbed.plans import osm, quality, speeds
from trackbed.queries import LINES_TABLE, RUN, SETUP, read, scratch
from trackbed.runtime import side_by_side, stage
from trackbed.sources.osm import read_elements

_OSM_INPUT_TABLES = ("osm_responses", "border_rings")
_N_POINTS = f"{collection_size('geom')} AS n_points"


def osm_elements_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid responses into one typed row per node, way and relation, and quarantine invalid responses."""
    with osm_import.take_in(
        scratch(spark, folder), *read(spark, folder, "osm_responses"), RUN
    ) as ingested:
        return osm.summarise_elements(ingested.elements)


def osm_elements_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes inside the country border and the ways at least partly inside it."""
    responses, border = read(spark, folder, *_OSM_INPUT_TABLES)
    id_cols = (*osm.ELEMENT_KEY, "element_type", "element_id")
    elements = stage(read_elements(responses).selectExpr(*id_cols, "x", "y", "geom"))
    return (
        osm.flag_in_country(elements, PolygonIndex(border))
        .filter("in_country")
        .selectExpr(*id_cols)
    )


def osm_element_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every target table constraint violated by a fetched way, station or route."""
    return quality.find_element_violations(
        read_elements(*read(spark, folder, "osm_responses"))
    )


def osm_route_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each fetched route's member ways form a single line or a ring, or have gaps or branches."""
    (responses,) = read(spark, folder, "osm_responses")
    return osm.check_route_continuity(read_elements(responses))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate element ids and route keys in incoming data that would violate a primary key."""
    responses, deliveries = read(spark, folder, "osm_responses", "route_deliveries")
    return quality.duplicate_keys(read_elements(responses), deliveries)


def orphan_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find route keys referenced by deliveries or the parent relation but missing from the catalogue."""
    responses, deliveries, catalogue = read(
        spark, folder, "osm_responses", "route_deliveries", "osm_data_index"
    )
    return quality.find_orphan_routes(read_elements(responses), deliveries, catalogue)


def osm_import_all(spark: SparkSession, folder: str) -> DataFrame:
    """Import routes, ways and stations into the existing tables, and return change counts per table."""
    database = scratch(
        spark, folder, copy=["osm_data_index", "osm_ways", "all_stations"]
    )
    osm_import.import_map(database, *read(spark, folder, *_OSM_INPUT_TABLES), RUN)
    return osm_import.import_report(database, RUN)


def osm_routes_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after inserting the listed routes that are new and not abandoned."""
    return _with_is_new(
        _run_import_through_stage(spark, folder, "routes")["osm_data_index"]
    )


def osm_rails_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered member lines imported for newly catalogued routes."""
    endpoint_exprs = (
        f"element_at(geom, {index}).{axis} AS {endpoint}_{axis}"
        for endpoint, index in (("start", 1), ("end", -1))
        for axis in "xy"
    )
    return (
        _run_import_through_stage(spark, folder, "routes")
        .read("osm_rails")
        .selectExpr("* EXCEPT (geom)", _N_POINTS, *endpoint_exprs)
    )


def osm_ways_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the way table after inserting new rail ways within the country. Existing ways are not updated."""
    return _with_is_new(
        _run_import_through_stage(spark, folder, "ways")["osm_ways"]
    ).selectExpr(
        "* EXCEPT (geom, is_new)",
        _N_POINTS,
        "get(geom, 0).x AS start_x",
        "get(geom, 0).y AS start_y",
        "is_new",
    )


def osm_stations_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station table after inserting named stops within the country and deduplicating all rows."""
    stations = _with_is_new(
        _run_import_through_stage(spark, folder, "stations")["all_stations"]
    )
    return stations.selectExpr("id", "name", "geom.*", "is_new")


def osm_stations_weekly_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Import responses in weekly batches, and return the remaining stations with the week each was added."""
    stations, responses, border = read(
        spark, folder, "all_stations", *_OSM_INPUT_TABLES
    )
    database = scratch(spark, folder)
    database["weekly_stations"].replace(
        stations.selectExpr("*", "NULL AS added_week"), SETUP
    )
    osm_import.import_stations_weekly(database, responses, border, RUN)
    return database.read("weekly_stations").selectExpr(
        "id", "name", "geom.*", "added_week"
    )


def osm_ways_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest fetched version of each way, and return the way table with the action taken per row."""
    database = scratch(spark, folder, copy=["osm_ways"])
    osm_import.upsert_ways(database, *read(spark, folder, *_OSM_INPUT_TABLES), RUN)
    changed_ids = database.read("changed_ways").select("id").distinct()
    return with_key_flag(
        _with_is_new(database["osm_ways"]), changed_ids, "written"
    ).selectExpr(
        "* EXCEPT (geom, is_new, written)",
        _N_POINTS,
        "CASE WHEN is_new THEN 'inserted' WHEN written THEN 'updated' ELSE 'kept' END AS action",
    )


def route_tags_after_way_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate way updates to the stored electrification shares, and return the shares that changed."""
    database = scratch(spark, folder, copy=["osm_ways"], link=[LINES_TABLE])
    with side_by_side(spark) as submit:
        submit(
            osm_import.upsert_ways,
            database,
            *read(spark, folder, *_OSM_INPUT_TABLES),
            RUN,
        )
        database[route_refresh.TAGS_TABLE].replace(
            speeds.route_tags(*read(spark, folder, LINES_TABLE, "osm_ways")), SETUP
        )
    return route_refresh.propagate_way_changes(database, RUN)


def _run_import_through_stage(spark: SparkSession, folder: str, name: str) -> Database:
    database = scratch(spark, folder, copy=osm_import.STAGE_TABLES[name][:1])
    osm_import.import_map(
        database, *read(spark, folder, *_OSM_INPUT_TABLES), RUN, stages=[name]
    )
    return database


def _with_is_new(table: Table) -> DataFrame:
    existing_keys = table.read(before=RUN).selectExpr(*table.schema.key)
    return with_key_flag(table.read(), existing_keys, "stored").selectExpr(
        "* EXCEPT (stored)", "NOT stored AS is_new"
    )
