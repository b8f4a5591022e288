"""Data quality reports on incoming records that violate key, length, type or geometry constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.geometry import collection_size
from trackbed.functions.sql import exprs, is_finite, listed
from trackbed.functions.text import is_invalid_route_number, parse_integer_tag
from trackbed.operators.keys import with_key_flag, find_orphans, find_duplicate_keys
from trackbed.plans import osm
from trackbed.plans.surveys import deduplicate_deliveries
from trackbed.schemas import (
    ROUTE_NAME_CHARS,
    ROUTE_NUMBER_CHARS,
    STATION_NAME_CHARS,
    WAY_TAG_CHARS,
)


def _max_length_rule(tag: str, max_length: int) -> tuple[str, str, str]:
    return tag, "too_long", f"length(tags['{tag}']) > {max_length}"


def _integer_rule(tag: str) -> tuple[str, str, str]:
    value = f"tags['{tag}']"
    return (
        tag,
        "not_integer",
        f"{value} IS NOT NULL AND {parse_integer_tag(value)} IS NULL",
    )


_ID_REQUIRED_RULE = "id", "missing", "element_id IS NULL"
_NAME_REQUIRED_RULE = "name", "missing", "tags['name'] IS NULL"

# Maps each element filter to its (field, rule name, violation condition) tuples.
ELEMENT_RULES = {
    osm.IS_RAIL: [
        _ID_REQUIRED_RULE,
        ("geometry", "too_short", f"{collection_size('geom')} < 2"),
        *(_max_length_rule(tag, WAY_TAG_CHARS) for tag in osm.TEXT_TAGS),
        *map(_integer_rule, osm.INTEGER_TAGS),
    ],
    osm.IS_STOP: [
        _ID_REQUIRED_RULE,
        _NAME_REQUIRED_RULE,
        ("position", "missing", "x IS NULL OR y IS NULL"),
        _max_length_rule("name", STATION_NAME_CHARS),
    ],
    osm.IS_ROUTE: [
        _ID_REQUIRED_RULE,
        _NAME_REQUIRED_RULE,
        _max_length_rule("name", ROUTE_NAME_CHARS),
        ("ref", "bad_ref", is_invalid_route_number("tags['ref']", ROUTE_NUMBER_CHARS)),
    ],
}

# Maps each rule name to a SQL expression that counts its violations in a delivery.
DELIVERY_RULES = {
    "null_key": "int(relcislo IS NULL)",
    "unknown_route": "int(relcislo IS NOT NULL AND NOT known)",
    "no_geometry": f"int({collection_size('geom')} = 0)",
    "short_piece": f"size(filter(geom, piece -> {collection_size('piece')} < 2))",
    "bad_position": f"size(filter(points, p -> NOT ({is_finite('p.x')} AND {is_finite('p.y')})))",
    "no_height": f"size(filter(points, p -> p IS NOT NULL AND NOT {is_finite('p.z')}))",
}


def find_element_violations(elements: DataFrame) -> DataFrame:
    """Return one row per field and violated rule for each fetched way, station or route."""
    checks = (
        f"'{field}', '{rule}', {element_filter} AND ({condition})"
        for element_filter, rules in ELEMENT_RULES.items()
        for field, rule, condition in rules
    )
    rule_count = sum(map(len, ELEMENT_RULES.values()))
    return (
        elements.selectExpr(
            "*", f"stack({rule_count}, {listed(checks)}) AS (field, rule, broken)"
        )
        .filter("broken")
        .selectExpr(*osm.ELEMENT_KEY, "field", "rule", "element_type", "element_id")
    )


def check_deliveries(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add ``breaches``, a map from each violated rule to its violation count."""
    violation_counts = listed(
        f"'{rule}', bigint({count_expr})" for rule, count_expr in DELIVERY_RULES.items()
    )
    return (
        with_key_flag(
            deduplicate_deliveries(deliveries),
            catalogue.selectExpr("relcislo"),
            "known",
        )
        .selectExpr("*", "flatten(array_compact(geom)) AS points")
        .selectExpr(
            *deliveries.columns,
            f"map_filter(map({violation_counts}), (rule, n_hits) -> n_hits > 0) AS breaches",
        )
    )


def duplicate_keys(elements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return duplicate element IDs and delivery route keys with their first and last seen timestamps."""
    fetched = elements.filter("element_type IN ('node', 'way', 'relation')")
    records = fetched.selectExpr(
        "element_type AS source", "element_id AS key_id", "fetched_at AS seen"
    ).union(
        _get_delivery_keys(deliveries).selectExpr("'delivery'", "relcislo", "sent_at")
    )
    keyed_records = records.filter("key_id IS NOT NULL")
    return find_duplicate_keys(
        keyed_records,
        ["source", "key_id"],
        "min(seen) AS first_seen",
        "max(seen) AS last_seen",
    )


def find_orphan_routes(
    elements: DataFrame, deliveries: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return delivered or listed route keys missing from the catalogue, flagging those fetched from OSM."""
    references = (
        _get_delivery_keys(deliveries)
        .selectExpr("relcislo", "'delivery' AS source")
        .union(
            osm.extract_listed_routes(elements).selectExpr("relcislo", "'catalogue'")
        )
        .union(elements.filter(osm.IS_ROUTE).selectExpr("element_id", "'map'"))
    )
    count_aggs = exprs(
        *(
            f"count_if(source = '{source}') AS in_{source}"
            for source in ("delivery", "catalogue", "map")
        )
    )
    return (
        find_orphans(
            references.groupBy("relcislo").agg(*count_aggs), catalogue, "relcislo"
        )
        .selectExpr(
            "*",
            "stack(2, 'delivery', in_delivery, 'catalogue', in_catalogue) AS (source, n)",
        )
        .filter("n > 0")
        .selectExpr("source", "relcislo", "n", "in_map > 0 AS fetched")
    )


def _get_delivery_keys(deliveries: DataFrame) -> DataFrame:
    return deliveries.drop("geom").distinct()
