"""Read-only input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackbed import filesystem
from trackbed.schemas import TABLES


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in one folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].ddl).parquet(self.path(name))

    def offers(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return filesystem.exists(self.spark, self.path(name))
