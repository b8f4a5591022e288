"""Track source table changes (change logs) and which of them each derived table has processed (lineage).

Both are ordinary tables written by jobs. A job that modifies a source table appends the affected rows to ``changed_*``,
tagged with its step. A job that writes a derived table first records each source's latest step in ``<table>_sources``.
No timestamps are used, so a copy of a database is exactly as current as the original. Linked tables have no change
tracking, so tables derived from them are never considered current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit

from trackbed.database import Database
from trackbed.jobs.compaction import COMPACTION_SUFFIX
from trackbed.schemas import CHANGE_TABLES, SOURCE_TABLES

StepsBySource = dict[str, list[str]]


def record_changes(
    database: Database, source: str, changes: DataFrame, step: str
) -> None:
    """Append the old and new versions of the rows changed by ``step`` to the source table's change log."""
    database[CHANGE_TABLES[source]].append(changes.withColumn("step", lit(step)), step)


def read_changes(database: Database, source: str, *steps: str) -> DataFrame | None:
    """Return the changes logged by ``steps``, or None if any step is unlogged and so may have changed any row."""
    if source not in CHANGE_TABLES or not set(steps) <= set(
        _list_write_steps(database, CHANGE_TABLES[source])
    ):
        return None
    return (
        database.read(CHANGE_TABLES[source])
        .filter(col("step").isin(*steps))
        .drop("step")
    )


def unprocessed_steps(database: Database, name: str) -> StepsBySource | None:
    """Return a derived table's unprocessed steps for each source that has any, or None if they are unknown."""
    if not (lineage := _read_lineage(database, name)):
        return None
    unprocessed = {}
    for source in SOURCE_TABLES[name]:
        steps = ["", *_list_write_steps(database, source)]
        if lineage[source] not in steps:
            return None
        if newer_steps := steps[steps.index(lineage[source]) + 1 :]:
            unprocessed[source] = newer_steps
    return unprocessed


def is_current(database: Database, name: str) -> bool:
    """Return whether a derived table exists and its sources are unchanged since the steps in its lineage."""
    unprocessed = unprocessed_steps(database, name)
    change_dfs = (
        read_changes(database, source, *steps)
        for source, steps in (unprocessed or {}).items()
    )
    return unprocessed is not None and all(
        df is not None and df.isEmpty() for df in change_dfs
    )


def get_publish_options(database: Database, name: str) -> dict[str, str]:
    """Return the options a derived table was published with. A refresh must use the same options."""
    return {
        key: value
        for key, value in _read_lineage(database, name).items()
        if key not in SOURCE_TABLES[name]
    }


def mark_current(database: Database, name: str, step: str, **options: str) -> None:
    """Record that the upcoming write of a derived table by ``step`` is up to date with all of its sources."""
    if not database.links(*SOURCE_TABLES[name]):
        latest_steps = {
            source: ["", *_list_write_steps(database, source)][-1]
            for source in SOURCE_TABLES[name]
        }
        _write_lineage(database, name, step, latest_steps | options)


def mark_source_step_processed(
    database: Database, name: str, source: str, step: str
) -> None:
    """Record that the upcoming write of a derived table by ``step`` includes that step's changes to ``source``."""
    if database.links(*SOURCE_TABLES[name]):
        return
    lineage = _read_lineage(database, name)
    steps = ["", *_list_write_steps(database, source)]
    if not database[name].exists() and steps == ["", step]:
        mark_current(database, name, step)
    elif lineage:
        is_next_step = step in steps and steps[steps.index(step) - 1] == lineage[source]
        _write_lineage(
            database, name, step, lineage | {source: step} if is_next_step else lineage
        )


def publish(
    database: Database,
    name: str,
    compute: Callable[[], DataFrame],
    step: str,
    **options: str,
) -> DataFrame:
    """Record lineage and call ``Database.publish`` for a table derived from the current state of its sources."""
    if not database[name].has(step):
        mark_current(database, name, step, **options)
    return database.publish(name, compute, step)


def _list_write_steps(database: Database, name: str) -> list[str]:
    """List the steps that wrote a table. A compaction changes no rows, so it counts as the preceding step."""
    return list(
        dict.fromkeys(
            step.removesuffix(COMPACTION_SUFFIX) for step in database[name].steps()
        )
    )


def _read_lineage(database: Database, name: str) -> dict[str, str]:
    lineage_table = database[f"{name}_sources"]
    steps = _list_write_steps(database, name)
    # Safe to collect: one row per source or publish option.
    return (
        dict(lineage_table.rows_of(steps[-1]).collect())
        if steps and lineage_table.has(steps[-1])
        else {}
    )


def _write_lineage(
    database: Database, name: str, step: str, lineage: dict[str, str]
) -> None:
    entries = explode(
        create_map(*(lit(text) for entry in lineage.items() for text in entry))
    )
    database[f"{name}_sources"].replace(
        database.spark.range(0, 1, 1, 1).select(entries.alias("source", "step")), step
    )
