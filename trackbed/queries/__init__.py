"""Query entry points. Each takes a Spark session and a folder of input tables.

Input tables are never modified. A query that loads or refreshes data runs its job on a scratch
database in the session's shared folder, and builds its result from the tables that the job wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackbed.database import Database
from trackbed.sources.tables import InputTables

LINES_TABLE = "processed_routes_line"

# Run names in a scratch database: the setup run and the job itself.
SETUP = "setup"
RUN = "run"


def read(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the named input tables."""
    return [InputTables(spark, folder).read(name) for name in table_names]


def scratch(
    spark: SparkSession, folder: str, copy: Sequence[str] = (), link: Sequence[str] = ()
) -> Database:
    """Create a scratch database, copying the input tables that a job modifies and linking those it only reads."""
    return Database.scratch(InputTables(spark, folder), copy, link)
