"""The command line: run a job on a database, or print or save a query."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackbed import views
from trackbed.database import Database
from trackbed.jobs import (
    build,
    compaction,
    downloads,
    layers,
    osm_import,
    route_refresh,
    shapefile_import,
    snapshots,
    terrain_load,
    update,
)
from trackbed.operators.gridding import TILE_CELLS
from trackbed.plans.surveys import parse_track_records
from trackbed.queries.catalog import QUERIES
from trackbed.schemas import STORED_TABLES
from trackbed.session import build_session
from trackbed.sources.feeds import read_manifest
from trackbed.sources.files import list_folder, read_folder
from trackbed.sources.osm import read_elements, read_response_folder
from trackbed.sources.tables import InputTables
from trackbed.streaming.fetches import follow_fetches
from trackbed.streaming.osm import follow_progress, follow_stations, follow_ways
from trackbed.streaming.routes import follow_deliveries
from trackbed.streaming.runner import read_folder_stream
from trackbed.streaming.terrain import follow_points

# Per stream: what starts it, the table whose files it watches, and the tables that it needs besides.
STREAMS = {
    "deliveries": (follow_deliveries, "route_deliveries"),
    "ways": (follow_ways, "osm_responses", "border_rings"),
    "stations": (follow_stations, "osm_responses", "border_rings"),
    "progress": (follow_progress, "osm_responses"),
    "fetches": (follow_fetches, "osm_responses"),
    "points": (follow_points, "lidar_points"),
}


class Jobs:
    """Each public method is a command."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self._spark, self._options = spark, options
        # Different jobs may be given the same run name without taking each other's writes for their own.
        self._run = f"{options.command}.{options.run}"
        self._database = Database(spark, options.database)
        self._inputs = InputTables(spark, options.input)

    def adopt(self) -> None:
        """Start the database from the stored tables in the input folder."""
        self._database.copy_from(self._inputs, *STORED_TABLES)
        route_refresh.rebuild_tags(self._database, self._run)

    def build(self) -> None:
        """Build the whole database from raw files and map responses."""
        build.build_database(self._database, self._files(), *self._map(), self._run)
        build.table_sizes(self._database).show(truncate=False)

    def update(self) -> None:
        """Apply new map responses, route files, deliveries and laser archives, and refresh what they affect."""
        if not all(self._database[name].exists() for name in update.DERIVED_TABLES):
            update.derive_tables(self._database, f"{self._run}.start")
        incoming = *self._map(), self._files(), self._inputs.read("route_deliveries")
        update.update_database(
            self._database, *incoming, self._run, self._options.strict
        )

    def refresh(self) -> None:
        """Bring the derived tables up to date with whatever other jobs have changed."""
        update.refresh_derived(self._database, self._run)

    def compact(self) -> None:
        """Rewrite the tables that many small writes have made slow to read."""
        compaction.compact(self._database)

    def check(self) -> None:
        """Fail unless all keys are unique and all routes are catalogued."""
        build.check_integrity(self._database)

    def import_map(self) -> None:
        """Add new routes, ways and stations from map responses, and update the electrification shares."""
        stages = self._options.stage or tuple(osm_import.STAGE_TABLES)
        parent = self._options.parent
        osm_import.import_map(
            self._database,
            *self._map(),
            self._run,
            stages,
            parent,
            self._options.strict,
        )
        if "ways" in stages:
            route_refresh.propagate_way_changes(self._database, self._run)
        osm_import.import_report(self._database, self._run).show(truncate=False)

    def update_ways(self) -> None:
        """Update ways from their newest copies, then the electrification shares."""
        osm_import.upsert_ways(self._database, *self._map(), self._run)
        route_refresh.propagate_way_changes(self._database, self._run)

    def import_tracks(self) -> None:
        """Add the surveyed track axes in tracks/."""
        shapefile_import.import_tracks(self._database, self._files(), self._run)

    def import_routes(self) -> None:
        """Add the routes in routes/, with their lines and electrification shares."""
        shapefile_import.import_routes(self._database, self._files(), self._run)

    def apply_deliveries(self) -> None:
        """Replace the lines and electrification shares of newly delivered routes."""
        route_refresh.refresh_lines(
            self._database, self._inputs.read("route_deliveries"), self._run
        )
        route_refresh.refresh_tags(self._database, self._run)

    def list_archives(self) -> None:
        """Write the manifest of laser archives from the saved feeds."""
        downloads.build_manifest(
            self._database, self._inputs.read("sheet_feeds"), self._run
        )

    def list_pending(self) -> None:
        """Write the addresses of a text manifest that a download folder has no file for."""
        listed = read_manifest(self._spark, self._options.manifest)
        present = list_folder(self._spark, self._options.downloads)
        downloads.list_pending(self._database, listed, present, self._run, folder="")

    def unpack_archives(self) -> None:
        """Unpack the laser archives in sheets/ into a table of points."""
        terrain_load.unpack_archives(self._database, self._files(), self._run)

    def build_terrain(self) -> None:
        """Replace the fine terrain with tiles of the laser points."""
        terrain_load.build_terrain(
            self._database, self._points(), self._run, self._options.tile_size
        )

    def append_terrain(self) -> None:
        """Add the new archives in sheets/ to the fine terrain, and refresh the profiles that they reach."""
        terrain_load.append_archives(self._database, self._files(), self._run)
        if self._database["route_lines_dmr"].exists():
            snapshots.refresh_fine_profiles(self._database, self._run)

    def import_coarse_terrain(self) -> None:
        """Replace the coarse terrain with the GeoTIFFs in dtm/."""
        terrain_load.import_geotiffs(self._database, self._files(), self._run)

    def snapshot(self) -> None:
        """Recompute the stored station places, way runs, elevation profiles and route export."""
        snapshots.snapshot_station_places(self._database, self._run)
        snapshots.snapshot_way_runs(self._database, self._run)
        for even in (False, True):
            snapshots.snapshot_fine_profiles(self._database, self._run, even)
            snapshots.snapshot_coarse_profiles(
                self._database, self._run, even, self._options.flip
            )
        snapshots.export_route_profiles(self._database, self._run)

    def assemble_lines(self) -> None:
        """Write one 3D line per catalogued route from the track axes in tracks/, guided by the mapped routes."""
        tracks = parse_track_records(self._files()).filter("reason IS NULL")
        report = layers.assemble_lines(
            self._database, tracks, read_elements(self._responses()), self._run
        )
        report.groupBy("status").count().show()

    def adopt_lines(self) -> None:
        """Give the routes without a line their whole assembled one, and its electrification shares."""
        route_refresh.backfill_assembled_lines(self._database, self._run)
        route_refresh.refresh_tags(self._database, self._run)

    def node_ways(self) -> None:
        """Write where ways cross, touch or overlap without a junction, and the ways cut at those places."""
        layers.node_ways(self._database, self._run)

    def classify_ground(self) -> None:
        """Write the class of every laser point, and the ground points."""
        layers.classify_ground(
            self._database, self._inputs.read("lidar_points"), self._run
        )

    def mesh_terrain(self) -> None:
        """Write the Delaunay triangles of the laser sheets."""
        layers.mesh_terrain(self._database, self._points(), self._run)

    def publish_contours(self) -> None:
        """Write the 2 m contour lines of the fine terrain."""
        layers.publish_contours(self._database, self._run)

    def follow(self) -> None:
        """Keep the database current from the Parquet files that arrive in a folder."""
        start, table, *others = STREAMS[self._options.stream]
        arriving = read_folder_stream(self._spark, self._options.folder, table)
        start(
            self._database,
            arriving,
            *map(self._inputs.read, others),
            self._options.every,
        ).awaitTermination()

    def _files(self) -> DataFrame:
        folder = self._options.files
        return (
            read_folder(self._spark, folder)
            if folder
            else self._inputs.read("source_files")
        )

    def _points(self) -> DataFrame:
        return (
            self._database.read("ground_points")
            if self._options.ground
            else self._inputs.read("lidar_points")
        )

    def _responses(self) -> DataFrame:
        folder = self._options.responses
        return (
            read_response_folder(self._spark, folder)
            if folder
            else self._inputs.read("osm_responses")
        )

    def _map(self) -> tuple[DataFrame, DataFrame]:
        return self._responses(), self._inputs.read("border_rings")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in a new session unless one is given."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trackbed").setLevel(logging.INFO)
    spark = spark or build_session()
    if "job" in options:
        options.job(Jobs(spark, options))
        return
    if options.command == "query":
        result = QUERIES[options.name](spark, options.input)
    else:
        tables = (
            Database(spark, options.database)
            if options.database
            else InputTables(spark, options.input)
        )
        result = views.run_sql(tables, options.statement)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trackbed", description="Railway geodata analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(name: str, summary: str) -> ArgumentParser:
        added = commands.add_parser(name, help=summary, description=summary)
        added.add_argument(
            "--input",
            default=".",
            help="folder of the input tables, <name>.parquet each",
        )
        return added

    def job(method: Callable) -> ArgumentParser:
        added = command(method.__name__.replace("_", "-"), method.__doc__)
        added.add_argument(
            "--database", required=True, help="folder of the tables to write"
        )
        added.add_argument(
            "--run",
            default="once",
            required=method not in (Jobs.adopt, Jobs.check, Jobs.compact, Jobs.follow),
            help="name of this run; give the same name again to resume it",
        )
        added.add_argument(
            "--files", help="download folder, in place of the table source_files"
        )
        added.add_argument(
            "--responses",
            help="folder of <request>/<number>.json, in place of osm_responses",
        )
        added.set_defaults(job=method)
        return added

    query = command("query", "Print or save the result of a named query.")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    sql = command(
        "sql", "Print or save the result of a statement over the tables and views."
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--database", help="read this database in place of the input tables"
    )
    for reader in (query, sql):
        reader.add_argument("--output", help="new folder for the result as Parquet")

    jobs = {
        name: job(method)
        for name, method in vars(Jobs).items()
        if not name.startswith("_")
    }
    jobs["import_map"].add_argument(
        "--stage",
        action="append",
        choices=osm_import.STAGE_TABLES,
        help="run only this stage",
    )
    jobs["import_map"].add_argument(
        "--parent", type=int, help="take routes only from this parent relation"
    )
    for name in ("import_map", "update"):
        jobs[name].add_argument(
            "--strict",
            action="store_true",
            help="fail on a way tag that isn't an integer",
        )
    for name in ("build_terrain", "mesh_terrain"):
        jobs[name].add_argument(
            "--ground",
            action="store_true",
            help="use the points that classify-ground wrote",
        )
    jobs["list_pending"].add_argument("manifest")
    jobs["list_pending"].add_argument("downloads")
    jobs["build_terrain"].add_argument("--tile-size", type=int, default=TILE_CELLS)
    jobs["snapshot"].add_argument(
        "--flip", action="store_true", help="the coarse terrain has swapped axes"
    )
    jobs["follow"].add_argument("stream", choices=STREAMS)
    jobs["follow"].add_argument("folder")
    jobs["follow"].add_argument(
        "--every", help="keep running, with a batch every, say, '5 minutes'"
    )
    return parser
