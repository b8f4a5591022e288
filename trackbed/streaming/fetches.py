"""Stream-stream join of catalogue listings to the fetches of their routes.

A watermarked outer join matches events that arrive on time. It keeps about eight days of listings and fetches
in state, and each one that expires unmatched raises an alert. Events that arrive behind the watermark miss
that join and are matched through the ``route_events`` table, from which a batch reads only its affected routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from trackbed.database import Database
from trackbed.functions.sql import exprs
from trackbed.operators.keys import KeyFilter
from trackbed.operators.lookups import skew_join
from trackbed.operators.sequences import add_running_max
from trackbed.runtime import (
    can_broadcast,
    side_by_side,
    stage,
    stage_with_metrics,
    union_all,
)
from trackbed.sources.osm import parse_responses
from trackbed.streaming import runner

# A fetch matches listings up to this many hours before it.
JOIN_WINDOW_HOURS = 168
# A response is late if an earlier arrival in the same download was fetched more than this many hours after it.
ALLOWED_LATENESS_HOURS = 24
# Sentinel response id for the missing side of an unmatched row.
UNMATCHED_ID = -1

_MICROS_PER_HOUR = 3_600_000_000
_JOIN_WINDOW_CONDITION = f"fetch_at >= listing_at AND fetch_at <= listing_at + INTERVAL {JOIN_WINDOW_HOURS} HOURS"
_ROUTE_IDS_EXPR = """array_distinct(array_compact(CASE request
    WHEN 'catalogue' THEN flatten(array_compact(transform(elements, element -> element.members.ref)))
    WHEN 'route' THEN filter(elements, element -> element.type = 'relation').id END))"""
_PAIR_COLUMNS = ["relcislo", "listing_id", "fetch_id"]
_JOIN_SIDE_FILTERS = {"listing": "request = 'catalogue'", "fetch": "request = 'route'"}


def follow_fetches(
    database: Database, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``route_fetches`` as the full outer join of all listings and fetches received.

    ``responses`` may include a ``download`` column; arrival order, and therefore lateness, is defined per download.
    Response ids must be unique across downloads.
    ``response_arrivals`` records whether each response was late. A row is appended to ``fetch_alerts`` when a
    listing's one-week join window expires without a fetch, or a fetch is found to have no matching listing.
    """
    if "download" not in responses.columns:
        responses = responses.withColumn("download", lit(""))
    pruned_responses = responses.withColumn(
        "body", expr(f"IF({' OR '.join(_JOIN_SIDE_FILTERS.values())}, body, NULL)")
    )
    parsed = parse_responses(pruned_responses)
    arrivals = parsed.selectExpr(
        "download",
        "response_id",
        "fetched_at",
        "request",
        f"{_ROUTE_IDS_EXPR} AS routes",
    )
    results_table = database["route_fetches"]
    events_table = database["route_events"]

    def process_batch(batch: DataFrame, step: str) -> None:
        # Checkpointing evaluates the batch even on a replay, which Spark needs in order to commit the join state.
        batch, metrics = stage_with_metrics(batch, arrivals="count(response_id)")
        if not metrics.count or results_table.has(step):
            return
        if metrics.arrivals:
            _write_arrivals(
                database,
                batch.filter("response_id IS NOT NULL").select(arrivals.columns),
                step,
            )
        joined = batch.filter("response_id IS NULL").select(_PAIR_COLUMNS)
        updates = [joined, events_table.rows_of(step)] if metrics.arrivals else [joined]
        route_filter = KeyFilter(union_all(df.select("relcislo") for df in updates))
        matched_pairs = (
            route_filter.pick(results_table.read())
            .filter("status = 'matched'")
            .select(_PAIR_COLUMNS)
            .union(joined.dropna())
        )
        results = stage(
            _add_unmatched_events(matched_pairs, route_filter.pick(events_table.read()))
        )
        alerts = results.filter("status <> 'matched'").join(
            joined.fillna(UNMATCHED_ID), _PAIR_COLUMNS, "semi"
        )
        database["fetch_alerts"].append(alerts, step)
        results_table.upsert(results, step)

    stream = arrivals.unionByName(
        join_listings_to_fetches(arrivals), allowMissingColumns=True
    )
    return runner.start(
        database, "fetches", stream, process_batch, every, mode="append"
    )


def join_listings_to_fetches(arrivals: DataFrame) -> DataFrame:
    """Return a stream of ``relcislo, listing_id, fetch_id`` matches, plus unmatched rows once their state expires."""
    listings, fetches = (
        arrivals.filter(condition)
        .selectExpr(
            f"explode(routes) AS {side}_route",
            f"response_id AS {side}_id",
            f"fetched_at AS {side}_at",
        )
        .withWatermark(f"{side}_at", f"{ALLOWED_LATENESS_HOURS} hours")
        for side, condition in _JOIN_SIDE_FILTERS.items()
    )
    pairs = listings.join(
        fetches,
        expr(f"listing_route = fetch_route AND {_JOIN_WINDOW_CONDITION}"),
        "full",
    )
    return pairs.selectExpr(
        "coalesce(listing_route, fetch_route) AS relcislo", "listing_id", "fetch_id"
    )


def _write_arrivals(database: Database, arrivals: DataFrame, step: str) -> None:
    """Upsert each response with its ``late`` flag, along with its listing or fetch events.

    Usually the batch's ids are higher than all stored ids, so only each download's latest event time is needed.
    Otherwise, stored responses with higher ids are re-evaluated, since the batch may have made them late.
    """
    arrivals_table = database["response_arrivals"]
    progress_table = database["download_marks"]
    allowed_lateness_us = ALLOWED_LATENESS_HOURS * _MICROS_PER_HOUR
    stored_arrivals = arrivals_table.read(before=step)
    progress = progress_table.read(before=step)
    time_expr = "unix_micros(fetched_at)"
    new_arrivals = arrivals.selectExpr("*", f"{time_expr} AS time")
    # One row per download.
    download_bounds = (
        new_arrivals.groupBy("download")
        .agg(expr("min(response_id) AS first_id"))
        .join(progress, "download", "full")
    )
    dfs = [new_arrivals]
    downloads = download_bounds.filter("last_id IS NOT NULL").collect()
    for name, first_id, last_id, _ in downloads:
        if first_id is not None and first_id <= last_id:
            history = stored_arrivals.filter(col("download") == name).selectExpr(
                "*", f"{time_expr} AS time"
            )
            dfs.append(history.join(arrivals, "response_id", "anti"))
        else:
            dfs.append(
                progress.filter(col("download") == name).selectExpr(
                    "download", "newest AS time"
                )
            )
    combined = union_all(dfs, fill=True).withColumnRenamed("late", "was_late")
    flagged = add_running_max(
        combined, "download", "response_id", "time", "newest"
    ).filter("response_id IS NOT NULL")
    flagged = flagged.selectExpr("*", f"time < newest - {allowed_lateness_us} AS late")
    flagged = stage(
        flagged.filter("NOT late <=> was_late")
        if "was_late" in combined.columns
        else flagged
    )

    # The watermark lags the latest event time of previous batches, so the join has accepted all rows after this bound.
    watermark_bound = max(
        (download.newest - allowed_lateness_us for download in downloads), default=None
    )
    behind_watermark_expr = (
        "false" if watermark_bound is None else f"time <= {watermark_bound}"
    )
    progress_aggregates = exprs("max(last_id) AS last_id", "max(newest) AS newest")
    with side_by_side(database.spark) as submit:
        submit(arrivals_table.upsert, flagged, step)
        combined_progress = progress.union(
            new_arrivals.select("download", "response_id", "time")
        )
        submit(
            progress_table.replace,
            combined_progress.groupBy("download").agg(*progress_aggregates),
            step,
        )
        events = flagged.selectExpr(
            "*", "explode(routes) AS relcislo", f"{behind_watermark_expr} AS straggles"
        )
        database["route_events"].upsert(events, step)


def _add_unmatched_events(matched_pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Build the full outer join result for a set of routes from their ``events`` and known ``matched_pairs``."""
    events, metrics = stage_with_metrics(events)
    listings, fetches = (
        events.filter(condition).selectExpr(
            "relcislo",
            f"response_id AS {side}_id",
            f"fetched_at AS {side}_at",
            f"late AS {side}_late",
            f"straggles AS {side}_straggles",
        )
        for side, condition in _JOIN_SIDE_FILTERS.items()
    )
    missed_pairs = (
        skew_join(
            other_side,
            events_behind_watermark,
            ["relcislo"],
            can_broadcast(events, metrics.count),
            condition=_JOIN_WINDOW_CONDITION,
        ).select(_PAIR_COLUMNS)
        for other_side, events_behind_watermark in (
            (fetches, listings.filter("listing_straggles")),
            (listings, fetches.filter("fetch_straggles")),
        )
    )
    return (
        union_all([matched_pairs, *missed_pairs])
        .distinct()
        .join(listings, ["relcislo", "listing_id"], "right")
        .join(fetches, ["relcislo", "fetch_id"], "full")
        .fillna(UNMATCHED_ID, ["listing_id", "fetch_id"])
        .selectExpr(
            *_PAIR_COLUMNS,
            "CASE WHEN fetch_at IS NULL THEN 'unanswered' WHEN listing_at IS NULL THEN 'unrequested'"
            " ELSE 'matched' END AS status",
            "(unix_micros(fetch_at) - unix_micros(listing_at)) div 1000000 AS wait_s",
            "greatest(listing_late, fetch_late) AS late",
        )
    )
