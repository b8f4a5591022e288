"""Streaming queries that replay an input table and run until all available data is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackbed.jobs.route_refresh import TAGS_TABLE
from trackbed.plans.terrain import summarise_tiles
from trackbed.queries import LINES_TABLE, read, scratch
from trackbed.runtime import run_concurrently, union_all
from trackbed.sources.tables import InputTables
from trackbed.streaming import fetches, osm, routes, terrain
from trackbed.streaming.runner import replay_table


def stream_route_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries, and return the electrification shares with details of their source lines."""
    database = scratch(
        spark, folder, copy=[LINES_TABLE], link=["osm_data_index", "osm_ways"]
    )
    routes.follow_deliveries(
        database, replay_table(InputTables(spark, folder), "route_deliveries")
    ).awaitTermination()
    return (
        database.read(TAGS_TABLE)
        .join(database.read("applied_deliveries").drop("sent_at"), "relcislo", "left")
        .join(
            database.read(LINES_TABLE).selectExpr("relcislo", "size(geom) AS n_points"),
            "relcislo",
        )
    )


def stream_ways_import(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses, and return the inserted ways with their source response ids."""
    database = scratch(spark, folder, copy=["osm_ways"])
    responses = replay_table(InputTables(spark, folder), "osm_responses")
    osm.follow_ways(
        database, responses, *read(spark, folder, "border_rings")
    ).awaitTermination()
    ways = database.read("osm_ways").selectExpr(
        "* EXCEPT (geom)", "size(geom) AS n_points"
    )
    return ways.join(database.read("way_origins").selectExpr("id", "response_id"), "id")


def stream_station_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses, and return the positions of the current stations along routes."""
    database = scratch(spark, folder, copy=["all_stations"], link=[LINES_TABLE])
    responses = replay_table(InputTables(spark, folder), "osm_responses")
    osm.follow_stations(
        database, responses, *read(spark, folder, "border_rings")
    ).awaitTermination()
    station_names = database.read("all_stations").selectExpr("id AS station_id", "name")
    route_stations = database.read("station_relation").join(station_names, "station_id")
    return route_stations.selectExpr("relcislo", "station_id", "station_order", "name")


def stream_terrain_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all lidar points, and summarise the resulting terrain tiles."""
    database = scratch(spark, folder)
    terrain.follow_points(
        database, replay_table(InputTables(spark, folder), "lidar_points")
    ).awaitTermination()
    return summarise_tiles(database.read("sheet_tiles"))


def stream_import_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses, and count the valid, failed and unparseable ones per day and request."""
    database = scratch(spark, folder)
    osm.follow_progress(
        database, replay_table(InputTables(spark, folder), "osm_responses")
    ).awaitTermination()
    return database.read("import_progress")


def stream_route_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join catalogue listings to fetches of the same route within the following week."""

    def replay_responses(table_name: str) -> DataFrame:
        return replay_table(
            InputTables(spark, folder), table_name, in_order=True
        ).selectExpr("*", f"'{table_name}' AS download")

    database = scratch(spark, folder)
    response_streams = run_concurrently(
        spark,
        partial(replay_responses, "osm_responses"),
        partial(replay_responses, "route_responses"),
    )
    fetches.follow_fetches(database, union_all(response_streams)).awaitTermination()
    return database.read("route_fetches")
