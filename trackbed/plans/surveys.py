"""Ingest surveyed geometry: route deliveries, and routes and track centrelines from shapefiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import collection_size, planar_length
from trackbed.functions.sql import first_violated_rule
from trackbed.functions.text import parse_record_key
from trackbed.operators.keys import first_per_key, with_key_flag
from trackbed.operators.merging import merge_pieces, snap_and_merge_pieces
from trackbed.operators.offsets import compute_bidirectional_offsets
from trackbed.operators.sequences import stretches
from trackbed.runtime import stage
from trackbed.schemas import TRACK_ATTRIBUTE_CHARS
from trackbed.sources.shapefiles import read_shapefiles

TRACK_FOLDER = "tracks"
ROUTE_FOLDER = "routes"
TRACK_ATTRIBUTES = ("id", "popis", "rokzameren", "zkratka")

# Piece endpoints within this distance are snapped together.
SNAP_TOLERANCE_M = 0.01
# A vertex farther than this from another survey of its route is not on the same track.
SAME_TRACK_M = 5


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``delivery_id``, keeping the first row by ``sent_at``."""
    return first_per_key(deliveries, ["delivery_id"], "sent_at")


def extract_merged_vertices(deliveries: DataFrame) -> DataFrame:
    """Return the vertices of each delivery's merged line, or one row with ``idx`` -1 if it has none."""
    return (
        merge_pieces(deduplicate_deliveries(deliveries))
        .selectExpr(
            "delivery_id",
            "relcislo",
            "status",
            "posexplode_outer(line) AS (idx, point)",
        )
        .selectExpr(
            "delivery_id", "coalesce(idx, -1) AS idx", "relcislo", "status", "point.*"
        )
    )


def snap_and_merge(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's merge status before and after endpoint snapping, and the resulting ``line``."""
    merged = snap_and_merge_pieces(deduplicate_deliveries(deliveries), SNAP_TOLERANCE_M)
    return merged.select(
        "delivery_id", "relcislo", "status_before", "status_after", "n_moved", "line"
    )


def detect_survey_changes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each merged delivery with its stored line, splitting both into sections flagged by ``differs``."""
    merged = (
        merge_pieces(deduplicate_deliveries(deliveries))
        .filter("status = 'merged'")
        .drop("geom")
    )
    keys = ["delivery_id", "relcislo"]
    joined = merged.join(lines.filter("size(geom) > 0").hint("merge"), "relcislo")
    sides = joined.selectExpr(
        *keys,
        "inline(array(struct(true AS is_new, line AS geom), struct(false AS is_new, geom)))",
    )
    offsets = compute_bidirectional_offsets(stage(sides), keys, "is_new").selectExpr(
        "*", f"dist > {SAME_TRACK_M} AS differs"
    )
    sections = stretches(
        offsets,
        "differs",
        "sum(step_m) AS length_m",
        "max(dist) AS farthest",
        keys=[*keys, "is_new"],
    )
    return sections.selectExpr(
        "delivery_id",
        "IF(is_new, 'delivered', 'stored') AS side",
        "start_order",
        "end_order",
        "relcislo",
        "differs",
        "length_m",
        "IF(differs, farthest, NULL) AS max_offset_m",
    )


def merge_and_validate_deliveries(
    deliveries: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return deduplicated deliveries with their merged ``line`` or a rejection ``reason``."""
    merged = with_key_flag(
        merge_pieces(deduplicate_deliveries(deliveries)),
        catalogue.selectExpr("relcislo"),
        "known",
    )
    key_violation = first_violated_rule(
        {"null_key": "relcislo IS NULL", "unknown_route": "NOT known"}
    )
    return merged.selectExpr(
        "* EXCEPT (known, status)",
        f"coalesce({key_violation}, nullif(status, 'merged')) AS reason",
    )


def parse_track_records(files: DataFrame) -> DataFrame:
    """Parse track centrelines as single lines with attributes. Rejected records and shapefiles have a ``reason``."""
    too_long = " OR ".join(
        f"length(attributes['{name}']) > {TRACK_ATTRIBUTE_CHARS}"
        for name in TRACK_ATTRIBUTES
    )
    rules = {
        "attribute_too_long": too_long,
        "not_one_line": "size(geom) <> 1 OR size(get(geom, 0)) < 2",
    }
    return read_shapefiles(files, TRACK_FOLDER).selectExpr(
        "path",
        "record_no",
        *(f"attributes['{name}'] AS {name}" for name in TRACK_ATTRIBUTES),
        "get(geom, 0) AS geom",
        f"coalesce(reason, {first_violated_rule(rules)}) AS reason",
    )


def route_records(
    files: DataFrame, catalogue: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return route records with their ``line`` and the ``status`` that sequential inserts would produce.

    Rejected records have no effect, so each key is loaded from its first record that merges, and only
    later records count as duplicates. An unreadable shapefile yields one row with a null ``record_no``.
    """
    key_expr = parse_record_key("attributes['relcislo']")
    records = read_shapefiles(files, ROUTE_FOLDER).selectExpr(
        "* EXCEPT (attributes)", f"{key_expr} AS relcislo"
    )
    merged = stage(merge_pieces(records))
    first_merged = (
        merged.filter("status = 'merged'")
        .groupBy("relcislo")
        .agg(expr("min(struct(path, record_no)) AS first"))
    )
    rules = {
        "no_key": "relcislo IS NULL",
        "unknown_route": "NOT known",
        "duplicate_key": "stored OR first < struct(path, record_no)",
        "loaded": "status = 'merged'",
    }
    flagged = with_key_flag(merged, catalogue.selectExpr("relcislo"), "known")
    return (
        with_key_flag(flagged, lines.selectExpr("relcislo"), "stored")
        .join(first_merged, "relcislo", "left")
        .withColumn(
            "status", expr(f"coalesce(reason, {first_violated_rule(rules)}, status)")
        )
        .selectExpr(
            "path",
            "record_no",
            "relcislo",
            "status",
            "geom",
            "line",
            f"{collection_size('geom')} AS n_pieces",
            "IF(status = 'loaded', size(line), NULL) AS n_points",
            f"IF(status = 'loaded', {planar_length('line')}, NULL) AS length_m",
        )
    )
