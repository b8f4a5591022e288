"""Parquet table storage for jobs.

Each write is a plain Spark write to a new subfolder of the table, named
``<number>.<kind>.<step>``, and is committed once Spark adds the ``_SUCCESS`` marker. This gives
jobs two guarantees. Writes are atomic, because readers skip uncommitted folders. Writes are also
idempotent per step, so restarting a job or replaying a batch does not duplicate rows.

This module never overwrites or deletes files. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackbed import filesystem
from trackbed.runtime import SMALL_PAGES, get_checkpoint_dir, side_by_side
from trackbed.schemas import TABLES, Schema

_log = logging.getLogger(__name__)
_FOLDER_NAME = re.compile(r"(\d+)\.(snapshot|append|upsert)\.([\w.-]+)")


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by ``Database`` and ``InputTables``."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def offers(self, name: str) -> bool: ...


@dataclass(frozen=True, order=True)
class TableWrite:
    """A single write to a table, stored in its own subfolder."""

    number: int
    kind: str
    step: str
    path: str


class Table:
    """A merge-on-read table: the latest snapshot plus subsequent appends and upserts."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._finished: set[TableWrite] = set()

    def has(self, step: str) -> bool:
        """Return whether ``step`` has committed a write to this table."""
        return any(write.step == step for write in self._writes())

    def exists(self) -> bool:
        return bool(self._writes())

    def steps(self) -> list[str]:
        """Return the committed steps in write order."""
        return [write.step for write in self._writes()]

    def current_writes(self) -> list[TableWrite]:
        """Return the writes that make up the current table state."""
        return _writes_since_snapshot(self._writes())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current state, or the state just prior to step ``before``. A missing table reads as empty."""
        writes = _writes_since_snapshot(
            list(takewhile(lambda write: write.step != before, self._writes()))
        )
        if not writes:
            return self.spark.range(0).selectExpr(*self._typed("NULL")).limit(0)
        if all(write.kind != "upsert" for write in writes):
            df = self.spark.read.load(
                [write.path for write in writes],
                self.schema.file_format,
                self.schema.ddl,
            )
            return df.selectExpr(*self.schema.columns)
        base_write, *later_writes = writes
        df = self._scan([base_write])
        if later_writes:
            df = df.union(self._scan(later_writes))
        if upserts := [write for write in later_writes if write.kind == "upsert"]:
            key_condition = " AND ".join(
                f"old.{name} = new.{name}" for name in self.schema.key
            )
            latest_upserts = (
                self._scan(upserts)
                .groupBy(*self.schema.key)
                .agg(expr("max(_write) AS _write"))
            )
            df = df.alias("old").join(
                latest_upserts.alias("new"),
                expr(f"{key_condition} AND old._write < new._write"),
                "anti",
            )
        return _drop_tombstones(df)

    def rows_of(self, step: str) -> DataFrame:
        """Return the rows written by ``step``."""
        return _drop_tombstones(self._scan([self._write_of(step)]))

    def replace(self, df: DataFrame, step: str) -> None:
        """Replace the table contents with ``df``, unless ``step`` is already committed."""
        self._write("snapshot", self._conform(df), step)

    def append(self, df: DataFrame, step: str) -> None:
        """Append ``df``, unless ``step`` is already committed."""
        self._write("append", self._conform(df), step)

    def upsert(
        self, df: DataFrame, step: str, deleting: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, superseding all stored rows whose key appears in ``df`` or ``deleting``.

        Only the changes are written, so the cost is independent of the table size.
        """
        changes = self._conform(df)
        if deleting is not None:
            tombstones = deleting.selectExpr(*self.schema.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write("upsert", changes, step)

    def delete(self, keys: DataFrame, step: str) -> None:
        """Write tombstones for ``keys``, unless ``step`` is already committed."""
        self.upsert(self.read().limit(0), step, deleting=keys)

    def stale_folders(self) -> list[str]:
        """List folders unused by the current table state, which a retention job can delete between runs."""
        current = self.current_writes()
        return [write.path for write in self._folders() if write not in current]

    def _typed(self, template: str) -> list[str]:
        return [
            f"CAST({template.format(name)} AS {dtype}) AS {name}"
            for name, dtype in self.schema.columns.items()
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._typed("{}"))

    def _scan(self, writes: list[TableWrite]) -> DataFrame:
        """Read the rows and tombstones of ``writes``, adding each write's sequence number as ``_write``."""
        df = self.spark.read.schema(f"{self.schema.ddl}, _deleted boolean").parquet(
            *(write.path for write in writes)
        )
        write_number_expr = "int(substring_index(substring_index(_metadata.file_path, '/', -2), '.', 1))"
        return df.withColumn(
            "_write",
            expr(write_number_expr if len(writes) > 1 else str(writes[0].number)),
        )

    def _write(self, kind: str, df: DataFrame, step: str) -> None:
        if self.has(step):
            _log.info("Step %s has already written %s", step, self.path)
            return
        name = f"{1 + max((write.number for write in self._folders()), default=0):06d}.{kind}.{step}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A step name holds only letters, digits, '.', '_' and '-': {step!r}"
            )
        sort_key = self.schema.looked_up_by
        writer = (
            df.sortWithinPartitions(sort_key).write.options(**SMALL_PAGES)
            if sort_key
            else df.write
        )
        marker_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        marker_writer.save(
            f"{self.path}/{name}",
            self.schema.file_format,
            partitionBy=self.schema.partition_by or None,
        )
        _log.info("Wrote %s/%s", self.path, name)

    def _folders(self) -> list[TableWrite]:
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.list_child_names(self.spark, self.path)
        )
        return sorted(
            TableWrite(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        )

    def _writes(self) -> list[TableWrite]:
        writes = [
            write
            for write in self._folders()
            if write in self._finished
            or filesystem.exists(self.spark, f"{write.path}/_SUCCESS")
        ]
        self._finished.update(writes)
        return writes

    def _write_of(self, step: str) -> TableWrite:
        for write in self._writes():
            if write.step == step:
                return write
        raise LookupError(f"Step {step!r} has not written to {self.path}.")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("_deleted IS NULL").drop("_deleted", "_write")


def _writes_since_snapshot(writes: list[TableWrite]) -> list[TableWrite]:
    return writes[
        max(
            (i for i, write in enumerate(writes) if write.kind == "snapshot"), default=0
        ) :
    ]


class Database:
    """A folder containing the tables declared in ``schemas``.

    ``linked`` tables are external and read-only. Jobs read them in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        linked: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._linked = linked or {}
        self.folder = folder.rstrip("/")
        self._tables = {
            name: Table(spark, f"{self.folder}/{name}", schema)
            for name, schema in TABLES.items()
        }

    @classmethod
    def scratch(
        cls, source: TableSource, copy: Sequence[str] = (), link: Sequence[str] = ()
    ) -> Database:
        """Create a scratch database in the checkpoint directory for trial runs on tables from ``source``."""
        folder = f"{get_checkpoint_dir(source.spark)}/database-{uuid.uuid4().hex}"
        database = cls(source.spark, folder, {name: source.read(name) for name in link})
        database.copy_from(source, *copy)
        return database

    def __getitem__(self, name: str) -> Table:
        if name in self._linked:
            raise PermissionError(
                f"The table {name} is linked, so it can only be read."
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self._linked[name] if name in self._linked else self[name].read()

    def offers(self, name: str) -> bool:
        """Return whether the table is declared. A declared table that was never written reads as empty."""
        return name in self._tables

    def links(self, *names: str) -> bool:
        """Return whether any of the named tables is linked."""
        return any(name in self._linked for name in names)

    def finished(self, step: str, *names: str) -> bool:
        """Return whether ``step`` has committed to all the named tables."""
        return all(self[name].has(step) for name in names)

    def publish(
        self, name: str, compute: Callable[[], DataFrame], step: str
    ) -> DataFrame:
        """Replace a table with the result of ``compute`` unless ``step`` is already committed, then read it back."""
        if not self[name].has(step):
            self[name].replace(compute(), step)
        return self.read(name)

    def copy_from(self, source: TableSource, *names: str) -> None:
        """Initialize the named tables from ``source``, skipping any that already exist."""
        with side_by_side(self.spark) as submit:
            for name in names:
                if not self[name].exists():
                    submit(self[name].replace, source.read(name), "copy")
