"""Extract routes, route lines, ways and stations from OSM elements.

Candidate rows retain their load order and have a rejection ``reason`` if they fail validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trackbed.functions.geometry import collection_size
from trackbed.functions.sql import first_violated_rule, listed
from trackbed.functions.text import (
    is_invalid_route_number,
    parse_route_number,
    parse_integer_tag,
)
from trackbed.operators.keys import first_per_key, with_key_flag, with_rejection_reason
from trackbed.operators.merging import count_connections
from trackbed.operators.polygons import PolygonIndex
from trackbed.operators.sequences import assign_ids
from trackbed.runtime import stage_join_side
from trackbed.schemas import (
    ROUTE_NAME_CHARS,
    ROUTE_NUMBER_CHARS,
    STATION_NAME_CHARS,
    WAY_TAG_CHARS,
)
from trackbed.sources.osm import LOAD_ORDER

# Way tags extracted as text and integer columns.
TEXT_TAGS = ("electrified", "gauge", "usage")
INTEGER_TAGS = ("voltage", "maxspeed", "tracks")

# Predicates for the elements loaded into the database.
IS_RAIL = "element_type = 'way' AND tags['railway'] = 'rail'"
IS_STOP = "element_type = 'node' AND tags['railway'] IN ('station', 'halt', 'stop')"
IS_ROUTE = "element_type = 'relation' AND request = 'route'"

ELEMENT_KEY = ("response_id", "pos")

_IS_LINE = "member.type = 'way' AND size(member.geom) > 1"
MEMBER_LINES = f"coalesce(filter(members, member -> {_IS_LINE}).geom, array())"


def summarise_elements(elements: DataFrame) -> DataFrame:
    """Return elements with their railway and name tags, replacing nested collections with their sizes."""
    return elements.selectExpr(
        *ELEMENT_KEY,
        "element_type",
        "element_id",
        "x",
        "y",
        "tags['railway'] AS railway",
        "tags['name'] AS name",
        f"{collection_size('tags')} AS n_tags",
        f"{collection_size('geom')} AS n_points",
        f"{collection_size('members')} AS n_members",
    )


def flag_in_country(elements: DataFrame, country: PolygonIndex) -> DataFrame:
    """Add ``in_country``, true for nodes and ways that intersect the country. Rescans ``elements``."""
    geom_expr = (
        "CASE WHEN element_type = 'way' THEN geom"
        " WHEN element_type = 'node' AND x IS NOT NULL AND y IS NOT NULL THEN array(struct(x, y)) END"
    )
    in_country_keys = country.keys_within(
        elements.selectExpr(*ELEMENT_KEY, f"{geom_expr} AS geom"), ELEMENT_KEY
    )
    return with_key_flag(elements, stage_join_side(in_country_keys), "in_country")


def extract_way_candidates(elements: DataFrame, country: PolygonIndex) -> DataFrame:
    """Return all fetched rail ways, including duplicates, with the ``osm_ways`` columns."""
    rules = {
        "missing_id": "element_id IS NULL",
        "too_short": f"{collection_size('geom')} < 2",
        "tag_too_long": " OR ".join(
            f"length(tags['{tag}']) > {WAY_TAG_CHARS}" for tag in TEXT_TAGS
        ),
        "abroad": "NOT in_country",
    }
    return with_rejection_reason(
        flag_in_country(elements.filter(IS_RAIL), country), rules
    ).selectExpr(
        *LOAD_ORDER,
        "reason",
        "element_id AS id",
        *(f"tags['{tag}'] AS {tag}" for tag in TEXT_TAGS),
        *(f"{parse_integer_tag(f'tags[{tag!r}]')} AS {tag}" for tag in INTEGER_TAGS),
        "geom",
    )


def find_invalid_integer_tags(elements: DataFrame) -> DataFrame:
    """Return elements with an integer tag that cannot be parsed."""
    values = (f"tags['{tag}']" for tag in INTEGER_TAGS)
    return elements.filter(
        " OR ".join(
            f"{value} IS NOT NULL AND {parse_integer_tag(value)} IS NULL"
            for value in values
        )
    )


def extract_station_candidates(elements: DataFrame, country: PolygonIndex) -> DataFrame:
    """Return all fetched stations, halts and stops, including duplicates, with the ``all_stations`` columns."""
    rules = {
        "missing_id": "element_id IS NULL",
        "missing_name": "tags['name'] IS NULL",
        "name_too_long": f"length(tags['name']) > {STATION_NAME_CHARS}",
        "missing_position": "x IS NULL OR y IS NULL",
        "abroad": "NOT in_country",
    }
    return with_rejection_reason(
        flag_in_country(elements.filter(IS_STOP), country), rules
    ).selectExpr(
        *LOAD_ORDER,
        "reason",
        "element_id AS id",
        "tags['name'] AS name",
        "struct(x, y) AS geom",
    )


def extract_listed_routes(
    elements: DataFrame, parent_id: int | None = None
) -> DataFrame:
    """Return one ``relcislo`` per member of the catalogue relation ``parent_id``, or of all parents if None."""
    parents = elements.filter("request = 'catalogue'")
    if parent_id is not None:
        parents = parents.filter(col("element_id") == parent_id)
    return parents.selectExpr("explode(members.ref) AS relcislo")


def extract_route_relations(elements: DataFrame) -> DataFrame:
    """Return deduplicated route relations, keeping the first record in load order."""
    relations = elements.filter(f"{IS_ROUTE} AND element_id IS NOT NULL")
    relations = relations.selectExpr(
        *LOAD_ORDER, "element_id AS relcislo", "tags", "members"
    )
    return first_per_key(relations, ["relcislo"], listed(LOAD_ORDER))


def extract_route_candidates(
    elements: DataFrame, catalogue: DataFrame, parent_id: int | None = None
) -> DataFrame:
    """Return listed, fetched routes with the catalogue columns, excluding abandoned and already catalogued ones."""
    rules = {
        "bad_ref": is_invalid_route_number("tags['ref']", ROUTE_NUMBER_CHARS),
        "missing_name": "nazevtrasy IS NULL",
        "name_too_long": f"length(nazevtrasy) > {ROUTE_NAME_CHARS}",
    }
    new_routes = (
        extract_route_relations(elements)
        .filter("NOT tags['abandoned'] <=> 'yes'")
        .join(extract_listed_routes(elements, parent_id).distinct(), "relcislo", "semi")
        .join(catalogue, "relcislo", "anti")
        .selectExpr(
            "*",
            f"""{parse_route_number("tags['ref']")} AS id""",
            "tags['name'] AS nazevtrasy",
        )
    )
    return with_rejection_reason(new_routes, rules).drop("tags")


def extract_member_lines(routes: DataFrame, after_gid: int = 0) -> DataFrame:
    """Return one line per member way of each route, assigning IDs after ``after_gid`` in load order."""
    lines = (
        routes.selectExpr(
            *LOAD_ORDER, "relcislo", "posexplode(members) AS (member_pos, member)"
        )
        .filter(_IS_LINE)
        .selectExpr("* EXCEPT (member)", "member.geom")
    )
    return assign_ids(lines, [*LOAD_ORDER, "member_pos"], "gid", after_gid)


def find_changed_ways(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest record for each way if it is new or differs from the stored row."""
    latest = first_per_key(
        fetched, ["id"], listed(f"{name} DESC" for name in LOAD_ORDER)
    )
    old, new = (
        f"struct({listed(f'{side}.{name}' for name in stored.columns)})"
        for side in ("old", "new")
    )
    is_unchanged = expr(f"old.id = new.id AND NOT ({old} < {new} OR {old} > {new})")
    return latest.alias("new").join(stored.alias("old"), is_unchanged, "anti")


def check_route_continuity(elements: DataFrame) -> DataFrame:
    """Report the endpoint connectivity of each fetched route's member ways and whether they form a single line."""
    lines = extract_route_relations(elements).selectExpr(
        "relcislo", f"{MEMBER_LINES} AS geom"
    )
    status_rules = {
        "empty": "size(geom) = 0",
        "branch": "n_junctions > 0",
        "gap": "n_pieces > 1",
        "ring": "n_loose_ends = 0",
        "line": "true",
    }
    return count_connections(lines).selectExpr(
        "relcislo",
        "size(geom) AS n_lines",
        "n_loose_ends",
        "n_junctions",
        "n_pieces",
        f"{first_violated_rule(status_rules)} AS status",
    )
