"""Build layers derived from full tables: assembled lines, noded ways, ground points, meshes and contours."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.operators import triangulation
from trackbed.operators.gridding import SheetGrids
from trackbed.plans import ground, network
from trackbed.plans.assembly import RouteAssembly
from trackbed.plans.contours import Contours
from trackbed.runtime import stage


def assemble_lines(
    database: Database, tracks: DataFrame, elements: DataFrame, run: str
) -> DataFrame:
    """Write the catalogued routes' ``assembled_lines`` and ``assembled_pieces``, and return the assembly report."""
    get_assembly = cache(
        lambda: RouteAssembly(tracks, elements, database.read("osm_data_index"))
    )
    database.publish("assembled_pieces", lambda: get_assembly().pieces, run)
    database.publish("assembled_lines", lambda: get_assembly().lines(), run)
    return database.publish("assembly_report", lambda: get_assembly().summary(), run)


def node_ways(database: Database, run: str) -> DataFrame:
    """Split ways at their intersections into ``way_pieces``, then write and return ``way_crossings``."""
    ways = database.read("osm_ways")
    get_intersections = cache(lambda: stage(network.find_segment_intersections(ways)))
    database.publish(
        "way_pieces",
        lambda: network.split_ways_at_intersections(ways, get_intersections()),
        run,
    )
    return database.publish(
        "way_crossings",
        lambda: network.find_unnoded_crossings(get_intersections()),
        run,
    )


def classify_ground(database: Database, points: DataFrame, run: str) -> DataFrame:
    """Write and return ``point_classes``, and write ``ground_points`` with the LiDAR point schema."""
    classified = database.publish(
        "point_classes", lambda: ground.classify_points(points), run
    )
    database["ground_points"].replace(classified.filter("kind = 'ground'"), run)
    return classified


def mesh_terrain(database: Database, points: DataFrame, run: str) -> DataFrame:
    """Write ``terrain_triangles`` for all sheets, and return the heights interpolated onto the sheet grids."""
    mesh = database.publish(
        "terrain_triangles", lambda: triangulation.triangulate(points), run
    )
    return triangulation.interpolate_grid_heights(mesh, SheetGrids(points).grids)


def publish_contours(database: Database, run: str) -> DataFrame:
    """Write and return the fine terrain's ``contours``, and write their ordered ``contour_vertices``."""
    get_contours = cache(lambda: Contours(database.read("dmr_tiles")))
    database.publish("contour_vertices", lambda: get_contours().vertices(), run)
    return database.publish("contours", lambda: get_contours().summary(), run)
