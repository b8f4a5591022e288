"""Denormalised tables that combine geometry, speeds, stations and heights for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.plans import profiles, routes, speeds
from trackbed.plans.stations import even_station_relation, station_relation
from trackbed.runtime import run_concurrently


def build_route_profiles(
    lines: DataFrame, ways: DataFrame, stations: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the position, height, way, speed limit, electrification and station of every resampled point.

    Layers are joined on the point's ``idx``, so missing rows in one layer cannot misalign another.
    """
    spark = lines.sparkSession
    join_keys = ["relcislo", "idx"]
    resampled, way_index, route_stations = run_concurrently(
        spark,
        lambda: routes.even_lines(lines),
        lambda: speeds.way_index(ways),
        lambda: station_relation(routes.reproject_vertices_to_wgs84(lines), stations),
    )
    points = resampled.points().drop("z")
    speed_limits, heights = run_concurrently(
        spark,
        lambda: speeds.match_speeds(points, way_index, "lon", "lat"),
        lambda: profiles.build_resampled_fine_profile(points, tiles).selectExpr(
            "relcislo", "source_idx AS idx", "z"
        ),
    )
    stops = (
        even_station_relation(route_stations, resampled, stations)
        .groupBy("relcislo", expr("station_order AS idx"))
        .agg(expr("min(station_id) AS station_id"))
        .join(
            stations.selectExpr("id AS station_id", "name AS station_name"),
            "station_id",
        )
    )
    return (
        speed_limits.join(
            ways.selectExpr("id AS way_id", "electrified"), "way_id", "left"
        )
        .join(heights.hint("merge"), join_keys, "left")
        .join(stops, join_keys, "left")
        .selectExpr(
            *join_keys,
            "lon",
            "lat",
            "z",
            "way_id",
            "maxspeed",
            "electrified",
            "station_id",
            "station_name",
        )
    )


def summarise_catalogue(
    catalogue: DataFrame, lines: DataFrame, ways: DataFrame, stations: DataFrame
) -> DataFrame:
    """Enrich each catalogued route with its length, end stations, speed limit range and electrified percentage."""
    way_runs, route_stations, lengths = run_concurrently(
        lines.sparkSession,
        lambda: speeds.route_line_ways(lines, ways),
        lambda: station_relation(routes.reproject_vertices_to_wgs84(lines), stations),
        lambda: routes.route_lengths(lines).selectExpr("relcislo", "length_m"),
    )
    station_struct = "struct(station_order, station_id, name)"
    station_summary = (
        route_stations.join(
            stations.selectExpr("id AS station_id", "name"), "station_id"
        )
        .groupBy("relcislo")
        .agg(
            *exprs(
                "count(1) AS n_stations",
                f"min({station_struct}).name AS first_station",
                f"max({station_struct}).name AS last_station",
            )
        )
    )
    speed_limits = way_runs.groupBy("relcislo").agg(
        *exprs("min(maxspeed) AS min_speed", "max(maxspeed) AS max_speed")
    )
    electrified = (
        speeds.compute_electrification_shares(way_runs, ways)
        .groupBy("relcislo")
        .agg(
            expr(
                "round(sum(IF(tag_value = 'no', 0D, tag_portion)), 2) AS electrified_pct"
            )
        )
    )
    for summary in (lengths, station_summary, speed_limits, electrified):
        catalogue = catalogue.join(summary, "relcislo", "left")
    return catalogue.fillna(0, ["n_stations"])
