"""Build the URL lists used to download LiDAR archives. This module does not download anything."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.database import Database
from trackbed.plans import manifest
from trackbed.runtime import side_by_side, stage
from trackbed.sources import lidar
from trackbed.sources.feeds import parse_documents

# Repeated URLs are exploded in batches of this size to avoid building one huge array per row.
_BATCH_SIZE = 10_000


def build_manifest(database: Database, documents: DataFrame, run: str) -> DataFrame:
    """Write the manifest as a table and as text, and return the table. Reuses the output of a completed run."""
    if not database.finished(
        run, "sheet_manifest", "manifest_addresses", "quarantined_feeds"
    ):
        parsed = stage(parse_documents(documents))
        with side_by_side(database.spark) as start:
            start(
                database["quarantined_feeds"].replace,
                manifest.find_invalid_documents(parsed),
                run,
            )
            archives = database.publish(
                "sheet_manifest", lambda: manifest.build_archive_manifest(parsed), run
            )
            batches = archives.selectExpr(
                "url",
                f"explode(sequence(times_listed, 1, -{_BATCH_SIZE})) AS left_over",
            )
            urls = batches.selectExpr(
                "url", f"explode(sequence(1, least(left_over, {_BATCH_SIZE})))"
            )
            database["manifest_addresses"].replace(urls, run)
    return database.read("sheet_manifest")


def list_pending(
    database: Database,
    urls: DataFrame,
    files: DataFrame,
    run: str,
    folder: str = lidar.FOLDER,
) -> DataFrame:
    """Write the URLs with no matching file under ``folder`` in ``files`` as text, and return their full rows."""
    pending = stage(manifest.find_pending_downloads(urls, files, folder))
    database["pending_addresses"].replace(pending, run)
    return pending
