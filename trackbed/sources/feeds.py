"""Readers for the XML registries and feeds that list lidar archives.

Spark's ``xpath`` does not support namespaces and fails the job on a single malformed document,
so documents are parsed with the standard XML parser instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackbed.functions.python import apply_arrow_udf
from trackbed.kernels.feeds import addresses_in
from trackbed.runtime import ensure_parallelism

_URLS_ARROW_TYPE = pa.struct(
    {"feeds": pa.list_(pa.string()), "archives": pa.list_(pa.string())}
)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Return ``url, kind, feeds, archives`` for each document, with a ``reason`` if it could not be parsed."""
    return (
        ensure_parallelism(documents)
        .withColumn("found", apply_arrow_udf(addresses_in, _URLS_ARROW_TYPE, "body"))
        .selectExpr(
            "url",
            "kind",
            "found.*",
            "CASE WHEN body IS NULL THEN 'no_body' WHEN found IS NULL THEN 'malformed_xml' END AS reason",
        )
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``url`` from each non-blank line of a text manifest."""
    return (
        spark.read.text(path)
        .selectExpr(r"regexp_replace(value, r'^\s+|\s+$', '') AS url")
        .filter("url <> ''")
    )
