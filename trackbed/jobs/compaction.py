"""Compact a table into a single sorted snapshot once many small writes have slowed down reads."""

from __future__ import annotations

from collections import Counter

from trackbed import filesystem
from trackbed.database import Database, Table
from trackbed.schemas import TABLES

# Compact a table once it exceeds this many writes and its upserts or appends reach these fractions of its bytes.
WRITES_PER_CHECK = 16
COMPACTION_THRESHOLDS = {"upsert": 0.1, "append": 0.5}

# A compaction's step name is that of the preceding write plus this suffix.
COMPACTION_SUFFIX = ".whole"


def compact(database: Database) -> None:
    """Compact every table that needs it. No other job may write to the database concurrently."""
    for name in TABLES.keys() & filesystem.list_child_names(
        database.spark, database.folder
    ):
        compact_if_needed(database[name])


def compact_if_needed(table: Table) -> None:
    """Rewrite a table with the same rows if its incremental writes meet the count and size thresholds."""
    writes = table.current_writes()
    if len(writes) <= WRITES_PER_CHECK:
        return
    bytes_by_kind = Counter()
    for write in writes:
        bytes_by_kind[
            "snapshot" if write is writes[0] else write.kind
        ] += filesystem.size_in_bytes(table.spark, write.path)
    if any(
        bytes_by_kind[kind] >= threshold * bytes_by_kind.total()
        for kind, threshold in COMPACTION_THRESHOLDS.items()
    ):
        df = table.read()
        lookup_col = table.schema.looked_up_by
        table.replace(
            df.repartitionByRange(lookup_col, *table.schema.key) if lookup_col else df,
            writes[-1].step + COMPACTION_SUFFIX,
        )
