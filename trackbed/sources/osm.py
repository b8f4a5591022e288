"""Readers for saved OSM API responses: JSON documents of nodes, ways and relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed.functions.sql import with_pushdown_barrier, first_violated_rule
from trackbed.runtime import ensure_parallelism
from trackbed.sources.files import read_folder

# Sort columns that define the load order of elements.
LOAD_ORDER = ("fetched_at", "response_id", "pos")

_GEOMETRY_TYPE = "array<struct<lon: double, lat: double>>"
_DOCUMENT_SCHEMA = f"""struct<elements: array<struct<
    type: string, id: bigint, lon: double, lat: double, tags: map<string, string>, geometry: {_GEOMETRY_TYPE},
    members: array<struct<type: string, ref: bigint, geometry: {_GEOMETRY_TYPE}>>>>>"""

# Spark's JSON parser stops after the first value and returns partial results on error. Wrap the body
# in an envelope whose last field is only parsed if the body is one complete value with no trailing content.
# That field holds a hash of the body, so a body cannot forge the end of the envelope.
_PARSE_BODY_EXPR = f"""from_json(
    concat('{{"documents":[', body, '],"seal":"', md5(body), '"}}'),
    'documents array<{_DOCUMENT_SCHEMA}>, seal string, corrupt string',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt'))"""

_REJECTION_RULES = {
    "http_error": "NOT http_status <=> 200",
    "no_body": "body IS NULL",
    "malformed_json": "parsed.corrupt IS NOT NULL OR NOT parsed.seal <=> md5(body) OR size(parsed.documents) <> 1",
    "no_elements": "get(parsed.documents, 0).elements IS NULL",
}


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read response bodies saved as ``<request>/<number>.json`` into the ``osm_responses`` schema.

    The file's modification time is used as ``fetched_at``. Files without a numeric name get an
    id hashed from their path.
    """
    file_number_expr = (
        r"try_cast(regexp_extract(path, r'(?:\A|/)([0-9]+)\.json\z', 1) AS bigint)"
    )
    return (
        read_folder(spark, folder)
        .filter("endswith(path, '.json')")
        .selectExpr(
            f"coalesce({file_number_expr}, xxhash64(path)) AS response_id",
            "modified_at AS fetched_at",
            "coalesce(try_element_at(split(path, '/'), -2), '') AS request",
            "200 AS http_status",
            "string(content) AS body",
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``elements`` or its rejection ``reason``. Supports streaming DataFrames."""
    return (
        responses.selectExpr(
            "*",
            with_pushdown_barrier(
                f"IF(http_status = 200, {_PARSE_BODY_EXPR}, NULL) AS parsed"
            ),
        )
        .selectExpr("*", f"{first_violated_rule(_REJECTION_RULES)} AS reason")
        .selectExpr(
            "* EXCEPT (parsed)",
            "IF(reason IS NULL, get(parsed.documents, 0).elements, NULL) AS elements",
        )
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per element and one per rejected response, so both come from a single parse."""
    parsed = parse_responses(ensure_parallelism(responses)).selectExpr(
        "* EXCEPT (body, elements)",
        "IF(reason IS NULL, NULL, body) AS body",
        "elements",
    )
    return parsed.selectExpr(
        "* EXCEPT (elements)", "posexplode_outer(elements) AS (pos, element)"
    )


def extract_elements(exploded: DataFrame) -> DataFrame:
    """Extract nodes, ways and relations from the output of ``explode_responses``, with coordinates as ``x, y``."""
    line_type = "array<struct<x: double, y: double>>"
    return exploded.filter("pos IS NOT NULL").selectExpr(
        *LOAD_ORDER,
        "request",
        "element.type AS element_type",
        "element.id AS element_id",
        "element.lon AS x",
        "element.lat AS y",
        "element.tags AS tags",
        f"CAST(element.geometry AS {line_type}) AS geom",
        f"CAST(element.members AS array<struct<type: string, ref: bigint, geom: {line_type}>>) AS members",
    )


def get_rejected_responses(exploded: DataFrame) -> DataFrame:
    """Return the rejected responses and their ``reason`` from the output of ``explode_responses``."""
    return exploded.filter("reason IS NOT NULL").drop("pos", "element")


def read_elements(responses: DataFrame) -> DataFrame:
    """Return the elements of all valid responses."""
    return extract_elements(explode_responses(responses))
