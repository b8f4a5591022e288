"""Streaming queries that update ways, stations and import progress from OSM responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackbed.database import Database
from trackbed.functions.sql import exprs
from trackbed.functions.text import utc_date
from trackbed.jobs.osm_import import take_in
from trackbed.operators.keys import KeyFilter, with_key_flag, select_rows_to_upsert
from trackbed.operators.polygons import PolygonIndex
from trackbed.plans import stations
from trackbed.runtime import run_concurrently, side_by_side, stage, stage_sorted
from trackbed.sources.osm import LOAD_ORDER, parse_responses
from trackbed.streaming import runner


def follow_ways(
    database: Database,
    responses: DataFrame,
    border: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ways, keeping the earliest-fetched version of each streamed way even if it arrives late.

    ``way_origins`` tracks the source of each streamed way. Existing ways without an origin are never updated.
    """
    border_index = PolygonIndex(border)
    ways = database["osm_ways"]
    origins = database["way_origins"]

    def process_batch(batch_df: DataFrame, step: str) -> None:
        with take_in(database, batch_df, step) as parsed_batch, side_by_side(
            database.spark
        ) as submit:
            incoming_df = stage(parsed_batch.ways(border_index))
            id_filter = KeyFilter(incoming_df.select("id"))
            existing_df = (
                id_filter.pick(ways.read(before=step))
                .select("id")
                .join(id_filter.pick(origins.read(before=step)), "id", "left")
            )
            upserts_df = stage(
                select_rows_to_upsert(
                    incoming_df, existing_df, "id", LOAD_ORDER, earliest=True
                )
            )
            submit(origins.upsert, upserts_df, step)
            ways.upsert(upserts_df, step)

    return runner.start(database, "ways", responses, process_batch, every)


def follow_stations(
    database: Database,
    responses: DataFrame,
    border: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally deduplicate stations into ``all_stations`` and keep ``station_relation`` in sync.

    ``seen_stations`` retains removed stations because later records can still be duplicates of them.
    A batch only affects stations that match its own by name or proximity, and their duplicate status
    depends only on their own matches. No other stations are read or written.
    """
    seen_table, active_table, relation_table = (
        database[name] for name in ("seen_stations", "all_stations", "station_relation")
    )
    border_index, vertices = run_concurrently(
        database.spark,
        lambda: PolygonIndex(border),
        lambda: stage_sorted(
            stations.index_vertices(database.read("processed_routes_line")), "mark"
        ),
    )

    def initialize_tables(step: str) -> None:
        existing_df = active_table.read(before=step)
        duplicate_ids_df = stage(stations.find_duplicate_ids(existing_df))
        with side_by_side(database.spark) as submit:
            seed_df = existing_df.selectExpr(
                "*", *(f"NULL AS {name}" for name in LOAD_ORDER)
            )
            submit(seen_table.replace, stations.filed(seed_df), step)
            submit(active_table.delete, duplicate_ids_df, step)
            relation_table.replace(
                stations.station_relation(
                    vertices, existing_df.join(duplicate_ids_df, "id", "anti")
                ),
                step,
            )

    def process_batch(batch_df: DataFrame, step: str) -> None:
        with take_in(database, batch_df, step) as parsed_batch, side_by_side(
            database.spark
        ) as submit:
            incoming_df = stage(parsed_batch.stations(border_index))
            existing_df = stage(
                stations.lookup_by_ids(seen_table.read(before=step), incoming_df)
            )
            upserts_df = stage(
                select_rows_to_upsert(
                    incoming_df, existing_df, "id", LOAD_ORDER, earliest=True
                ).select(existing_df.columns)
            )
            seen_table.upsert(stations.filed(upserts_df), step)
            changes_df = stage(
                _get_station_changes(
                    upserts_df.union(existing_df),
                    seen_table.read(),
                    active_table.read(before=step),
                )
            )
            active_upserts_df = changes_df.filter("is_live")
            submit(active_table.upsert, active_upserts_df, step, deleting=changes_df)
            relations_df = stations.station_relation(
                stations.get_nearby_cell_keys(active_upserts_df).pick(vertices),
                active_upserts_df,
            )
            relation_table.upsert(
                relations_df, step, deleting=changes_df.selectExpr("id AS station_id")
            )

    if not database.finished(
        "stations-start", "seen_stations", "all_stations", "station_relation"
    ):
        initialize_tables("stations-start")
    return runner.start(database, "stations", responses, process_batch, every)


def follow_progress(
    database: Database, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count responses per day and request. The aggregation state is small, so no watermark is needed."""
    count_exprs = exprs(
        "count(1) AS n_responses",
        "count_if(reason = 'http_error') AS n_failed",
        "count_if(reason <> 'http_error') AS n_unreadable",
        "sum(IF(reason IS NULL, size(elements), 0)) AS n_elements",
    )
    grouped = parse_responses(responses).groupBy(
        *exprs(f"{utc_date('fetched_at')} AS fetch_date", "request")
    )
    progress_table = database["import_progress"]
    # Staging forces evaluation even for a replayed batch, which Spark needs in order to commit its state.
    return runner.start(
        database,
        "progress",
        grouped.agg(*count_exprs),
        lambda batch_df, step: progress_table.upsert(stage(batch_df), step),
        every,
    )


def _get_station_changes(
    changed_df: DataFrame, seen_df: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Return the upserts and deletes that ``changed_df`` causes in ``active_df``. ``is_live`` is false for deletes."""
    affected_df = stage(stations.find_duplicate_candidates(seen_df, changed_df))
    duplicate_ids_df = stations.find_duplicate_ids(
        stage(stations.find_duplicate_candidates(seen_df, affected_df))
    )
    published_df = (
        KeyFilter(affected_df.select("id"))
        .pick(active_df)
        .selectExpr("id", "struct(name, geom) AS published")
    )
    return (
        with_key_flag(affected_df, duplicate_ids_df, "is_doomed")
        .join(published_df, "id", "left")
        .filter("NOT published <=> IF(is_doomed, NULL, struct(name, geom))")
        .selectExpr(*active_df.columns, "NOT is_doomed AS is_live")
    )
