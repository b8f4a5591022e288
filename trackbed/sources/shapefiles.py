"""Reader for shapefiles of 3D polylines with measures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trackbed.functions.sql import exprs, first_violated_rule
from trackbed.kernels import shapefiles as kernels
from trackbed.runtime import (
    Limit,
    broadcast_if_small,
    repartition_by_keys,
    stage_with_metrics,
)
from trackbed.schemas import PIECES
from trackbed.sources.files import filter_files

# Number of records of one shapefile that are decoded together.
RECORDS_PER_PART = Limit("spark.trackbed.shapefileRecords", 1024)

_PARTS_PER_TASK = 16
_RECORDS_SCHEMA = (
    f"path string, record_no int, attributes map<string, string>, geom {PIECES}"
)


def read_shapefiles(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of all shapefiles in ``folder``, keyed by .shp path and 1-based record number.

    Deleted records are skipped without renumbering the rest. A shapefile that cannot be fully read yields
    one row with a ``reason`` and a null ``record_no``. Each file is validated and split into record ranges
    by the task that reads it; matching .shp and .dbf ranges are then decoded in parallel.
    """
    split_files = partial(kernels.cut_files, RECORDS_PER_PART.of(files))
    parts = (
        filter_files(files, folder, "shp", "dbf")
        .drop("path")
        .mapInArrow(split_files, from_arrow_schema(kernels.PARTS_SCHEMA))
    )
    parts, metrics = stage_with_metrics(parts)
    file_sets = _validate_shapefile_sets(
        parts.where("first_record IS NULL"), filter_files(files, folder, "cpg")
    )
    file_sets = file_sets.selectExpr("*", f"concat('{folder}/', name, '.shp') AS path")
    valid_sets = broadcast_if_small(file_sets.where("reason IS NULL"), metrics.count)
    range_keys = ["path", "first_record"]
    records = (
        repartition_by_keys(
            parts.where("first_record IS NOT NULL").join(valid_sets, "name"),
            range_keys,
            metrics.count // _PARTS_PER_TASK,
        )
        .groupBy(*range_keys, "encoding")
        .agg(
            *exprs(
                *(
                    f"{_extension_value_expr(ext, 'content')} AS {ext}"
                    for ext in ("shp", "dbf")
                )
            )
        )
        .mapInArrow(kernels.decode_parts, _RECORDS_SCHEMA)
    )
    return records.unionByName(
        file_sets.where("reason IS NOT NULL").select("path", "reason"),
        allowMissingColumns=True,
    )


def _extension_value_expr(extension: str, value_expr: str) -> str:
    return f"any_value(IF(extension = '{extension}', {value_expr}, NULL), true)"


def _validate_shapefile_sets(summaries: DataFrame, code_pages: DataFrame) -> DataFrame:
    """Return each shapefile set's ``name`` and ``encoding``, with a ``reason`` if it cannot be fully read."""
    encodings = code_pages.selectExpr(
        "name", "extension", "contains(content, binary('1250')) AS is_windows"
    )
    missing_file_expr = first_violated_rule(
        {"missing_shp": "shp IS NULL", "missing_dbf": "dbf IS NULL"}
    )
    count_mismatch_expr = first_violated_rule(
        {"unequal_record_counts": "shp.n_records <> dbf.n_records"}
    )
    summary_exprs = (
        f"{_extension_value_expr(ext, 'struct(n_records, reason)')} AS {ext}"
        for ext in ("shp", "dbf")
    )
    return (
        summaries.unionByName(encodings, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            *exprs(
                *summary_exprs, "IF(bool_or(is_windows), 'cp1250', 'utf-8') AS encoding"
            )
        )
        .selectExpr(
            "name",
            "encoding",
            f"coalesce({missing_file_expr}, shp.reason, dbf.reason, {count_mismatch_expr}) AS reason",
        )
    )
