"""Load a download folder as ``path, modified_at, content`` rows, the input schema of all file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed import filesystem


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` of every file under ``folder`` from Spark's file listing, without opening any."""
    return filesystem.input_files(_scan(spark, folder)).selectExpr(
        _relative_path_expr(spark, folder, "uri")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively. Filters on ``path`` are applied before any file is opened.

    Spark's scan skips empty files, so they are added from the file listing.
    """
    path_expr = _relative_path_expr(spark, folder, "_metadata.file_path")
    files = _scan(spark, folder).selectExpr(
        path_expr, "modificationTime AS modified_at", "content"
    )
    empty_files = list_folder(spark, folder).join(files, "path", "anti")
    return files.unionByName(
        empty_files.selectExpr(
            "path", "timestamp_seconds(0) AS modified_at", "X'' AS content"
        )
    )


def filter_files(files: DataFrame, folder: str, *extensions: str) -> DataFrame:
    """Select files matching ``<folder>/<name>.<extension>`` and extract the ``name`` and ``extension`` columns."""
    pattern = rf"r'(?s)\A\Q{folder}/\E(.*)\.({'|'.join(extensions)})\z'"
    return files.filter(
        f"startswith(path, '{folder}/') AND path RLIKE {pattern}"
    ).selectExpr(
        "path",
        f"regexp_extract(path, {pattern}, 1) AS name",
        f"regexp_extract(path, {pattern}, 2) AS extension",
        "content",
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _relative_path_expr(spark: SparkSession, folder: str, uri_column: str) -> str:
    root = filesystem.qualify_path(spark, folder).split(":", 1)[1].strip("/")
    decoded_path_expr = f"url_decode(replace(regexp_replace({uri_column}, '^[^:]+:/*', ''), '+', '%2B'))"
    return f"substring({decoded_path_expr}, {len(root) + 2}) AS path"
