"""Build the manifest of lidar archives and find those still to be downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from trackbed.functions.sql import exprs
from trackbed.functions.text import file_name, strip_extension
from trackbed.sources import lidar

_FILE_NAME_EXPRS = (
    f"{file_name('url')} AS filename",
    f"{strip_extension(file_name('url'))} AS sheet_id",
)


def build_archive_manifest(documents: DataFrame) -> DataFrame:
    """Extract the archive URLs of every feed referenced by a registry from the parsed documents.

    Duplicates are counted on both sides before the join, and the counts are multiplied afterwards.
    """
    link_counts = (
        documents.selectExpr("url AS feed_url", "explode(archives) AS url")
        .groupBy("feed_url", "url")
        .count()
    )
    return link_counts.join(_count_feed_references(documents), "feed_url").selectExpr(
        "feed_url", "url", *_FILE_NAME_EXPRS, "mentions * count AS times_listed"
    )


def find_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return ``url, reason`` for empty or malformed documents and for referenced feeds that are missing."""
    missing_feeds = (
        _count_feed_references(documents)
        .selectExpr("feed_url AS url")
        .join(documents, "url", "anti")
    )
    return (
        documents.filter("reason IS NOT NULL")
        .selectExpr("url", "reason")
        .union(missing_feeds.selectExpr("url", "'absent'"))
    )


def find_pending_downloads(
    urls: DataFrame, files: DataFrame, folder: str = lidar.FOLDER
) -> DataFrame:
    """Return one ``url`` per listed file name missing from ``folder``; an empty ``folder`` means the root."""
    return (
        urls.selectExpr("url", *_FILE_NAME_EXPRS)
        .groupBy("filename", "sheet_id")
        .agg(*exprs("min(url) AS url", "count(DISTINCT url) AS n_urls"))
        .join(
            files,
            col("path") == concat(lit(folder and f"{folder}/"), "filename"),
            "anti",
        )
    )


def _count_feed_references(documents: DataFrame) -> DataFrame:
    feed_references = documents.filter("kind = 'registry'").selectExpr(
        "explode(feeds) AS feed_url"
    )
    return feed_references.groupBy("feed_url").agg(expr("count(1) AS mentions"))
