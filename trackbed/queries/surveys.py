"""Queries that load, validate, merge and refresh surveyed tracks and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed import views
from trackbed.database import Database
from trackbed.functions.geometry import collection_size, planar_length
from trackbed.jobs import (
    build,
    freshness,
    layers,
    route_refresh,
    shapefile_import,
    snapshots,
    terrain_load,
    update,
)
from trackbed.operators.keys import with_key_flag
from trackbed.plans import conflation, speeds, surveys
from trackbed.queries import LINES_TABLE, RUN, SETUP, read, scratch
from trackbed.runtime import side_by_side, union_all
from trackbed.sources.osm import read_elements


def database_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full database from source files and OSM responses only, and return row counts per table."""
    database = scratch(spark, folder)
    build.build_database(
        database,
        *read(spark, folder, "source_files", "osm_responses", "border_rings"),
        RUN,
    )
    return build.table_sizes(database)


def database_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all incoming data to the base and derived tables, and report the changes per route."""
    database = scratch(
        spark,
        folder,
        copy=["osm_data_index", LINES_TABLE, "osm_ways", "all_stations", "dmr_tiles"],
    )
    update.derive_tables(database, SETUP)
    input_dfs = read(
        spark,
        folder,
        "osm_responses",
        "border_rings",
        "source_files",
        "route_deliveries",
    )
    update.update_database(database, *input_dfs, RUN)
    return update.update_report(database, RUN)


def database_sql_access(spark: SparkSession, folder: str) -> DataFrame:
    """Build a database with all its snapshots, reopen it, and summarise its SQL views per route."""
    files, responses, border = read(
        spark, folder, "source_files", "osm_responses", "border_rings"
    )
    database = scratch(spark, folder)
    with side_by_side(spark) as submit:
        submit(terrain_load.import_geotiffs, database, files, RUN)
        derivations = build.build_database(database, files, responses, border, RUN)
    with side_by_side(spark) as submit:
        submit(
            snapshots.snapshot_coarse_profiles, database, RUN, derivations=derivations
        )
        submit(
            snapshots.snapshot_coarse_profiles,
            database,
            RUN,
            even=True,
            derivations=derivations,
        )
    return views.summarize_views(Database(spark, database.folder))


def track_shapefile_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the surveyed track centrelines, and summarise each stored track."""
    database = scratch(spark, folder)
    shapefile_import.import_tracks(database, *read(spark, folder, "source_files"), RUN)
    return database.read("map_routes").selectExpr(
        "* EXCEPT (geom)",
        "size(geom) AS n_points",
        f"{planar_length('geom')} AS length_m",
        "geom[0].z AS start_z",
        "element_at(geom, -1).m AS end_measure",
    )


def route_shapefile_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import routes with their merged lines and electrification shares, and return each record's outcome."""
    database = scratch(
        spark, folder, copy=[LINES_TABLE], link=["osm_data_index", "osm_ways"]
    )
    shapefile_import.import_routes(database, *read(spark, folder, "source_files"), RUN)
    return database.read("route_records")


def track_route_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Match each surveyed track centreline to the stored routes it follows."""
    files, lines = read(spark, folder, "source_files", LINES_TABLE)
    return conflation.assign_tracks(
        surveys.parse_track_records(files).filter("reason IS NULL"), lines
    )


def route_conflation(spark: SparkSession, folder: str) -> DataFrame:
    """Conflate track centrelines into 3D line parts per catalogued route, write them, and report their coverage."""
    files, responses, catalogue = read(
        spark, folder, "source_files", "osm_responses", "osm_data_index"
    )
    tracks = surveys.parse_track_records(files).filter("reason IS NULL")
    conflated = scratch(spark, folder).publish(
        "conflated_routes",
        lambda: conflation.conflate(tracks, read_elements(responses), catalogue),
        RUN,
    )
    return conflated.selectExpr(
        "relcislo",
        "status",
        f"{collection_size('geom')} AS n_pieces",
        f"{collection_size('flatten(geom)')} AS n_points",
        "mapped_m",
        "surveyed_m",
        "try_divide(100 * surveyed_m, mapped_m) AS surveyed_pct",
    )


def route_line_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Write one 3D line per catalogued route from all overlapping track surveys, and return each route's outcome."""
    tracks = surveys.parse_track_records(
        union_all(read(spark, folder, "source_files", "track_surveys"))
    )
    responses = union_all(read(spark, folder, "osm_responses", "route_responses"))
    elements = read_elements(responses.filter("request = 'route'"))
    database = scratch(spark, folder, link=["osm_data_index"])
    return layers.assemble_lines(
        database, tracks.filter("reason IS NULL"), elements, RUN
    )


def route_survey_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each delivered survey's unchanged, added, moved and removed sections relative to the stored line."""
    return surveys.detect_survey_changes(
        *read(spark, folder, "route_deliveries", LINES_TABLE)
    )


def delivery_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split deliveries into valid and invalid, and return every rule violation."""
    database = scratch(spark, folder, link=["osm_data_index"])
    route_refresh.validate_deliveries(
        database, *read(spark, folder, "route_deliveries"), RUN
    )
    violations = database.read("invalid_deliveries").selectExpr(
        "*", "explode(breaches) AS (rule, n_hits)"
    )
    return violations.selectExpr("delivery_id", "rule", "relcislo", "n_hits")


def route_lines_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each delivery's parts into a single line, and return its vertices or the failure reason."""
    return surveys.extract_merged_vertices(*read(spark, folder, "route_deliveries"))


def route_lines_snap_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Report which deliveries merge after snapping gaps of up to 1 cm, and write the repaired lines."""
    outcomes = route_refresh.repair_deliveries(
        scratch(spark, folder), *read(spark, folder, "route_deliveries"), RUN
    )
    return outcomes.selectExpr(
        "* EXCEPT (line)",
        "IF(line IS NULL, NULL, size(line)) AS n_points",
        f"IF(line IS NULL, NULL, {planar_length('line')}) AS length_m",
    )


def route_lines_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert deliveries into the line table, and summarise each route with the action taken."""
    database = scratch(spark, folder, copy=[LINES_TABLE], link=["osm_data_index"])
    route_refresh.refresh_lines(database, *read(spark, folder, "route_deliveries"), RUN)
    line_summaries = database.read(LINES_TABLE).selectExpr(
        "relcislo",
        f"{collection_size('geom')} AS n_points",
        f"{planar_length('geom')} AS length_m",
        *(f"get(geom, 0).{axis} AS start_{axis}" for axis in "xyz"),
    )
    return (
        with_key_flag(
            line_summaries,
            database[LINES_TABLE].read(before=RUN).selectExpr("relcislo"),
            "stored",
        )
        .join(database.read("applied_deliveries"), "relcislo", "left")
        .selectExpr(
            "relcislo",
            "CASE WHEN delivery_id IS NULL THEN 'kept' WHEN stored THEN 'replaced' ELSE 'inserted' END AS action",
            "delivery_id",
            *line_summaries.columns[1:],
        )
    )


def route_tags_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the electrification shares after applying deliveries; ``refreshed`` flags the recomputed routes."""
    database = scratch(
        spark, folder, copy=[LINES_TABLE], link=["osm_data_index", "osm_ways"]
    )
    lines, ways, deliveries = read(
        spark, folder, LINES_TABLE, "osm_ways", "route_deliveries"
    )
    with side_by_side(spark) as submit:
        submit(route_refresh.refresh_lines, database, deliveries, RUN)
        tagger = speeds.make_tagger(ways)
        database[route_refresh.TAGS_TABLE].replace(tagger(lines), SETUP)
    route_refresh.refresh_tags(database, RUN, tagger)
    return with_key_flag(
        database.read(route_refresh.TAGS_TABLE),
        freshness.read_changes(database, LINES_TABLE, RUN),
        "refreshed",
    )
