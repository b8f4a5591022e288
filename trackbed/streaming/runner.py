"""Helpers for reading input tables as streams and processing them with ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackbed import filesystem
from trackbed.database import Database
from trackbed.jobs import compaction
from trackbed.runtime import BYTES_PER_TASK, get_checkpoint_dir, stage
from trackbed.schemas import TABLES
from trackbed.sources.tables import InputTables

REPLAY_BATCHES = 3


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLES[table].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    source: InputTables,
    table: str,
    batches: int = REPLAY_BATCHES,
    in_order: bool = False,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches for a backfill.

    Files are read in place unless there are too few, in which case the table is first range-partitioned by key.
    With ``in_order``, those partitions are written one batch at a time so that they arrive in key order.
    """
    spark = source.spark
    df = source.read(table)
    folder = source.path(table)
    num_files = filesystem.input_file_count(df)
    if num_files < batches:
        target_files_per_batch = (
            filesystem.size_in_bytes(spark, folder) // BYTES_PER_TASK // batches
        )
        num_files = batches * min(
            max(1, target_files_per_batch), spark.sparkContext.defaultParallelism
        )
        folder = f"{get_checkpoint_dir(spark)}/replay-{uuid.uuid4().hex}"
        partitioned_df = df.repartitionByRange(num_files, *TABLES[table].key)
        if not in_order:
            partitioned_df.write.parquet(folder)
        else:
            partitioned_df = stage(
                partitioned_df.selectExpr(
                    "*", f"spark_partition_id() div {num_files // batches} AS batch"
                )
            )
            for batch_id in range(batches):
                batch_df = partitioned_df.filter(f"batch = {batch_id}").drop("batch")
                batch_df.repartition(num_files // batches).write.parquet(
                    folder, "append"
                )
    return read_folder_stream(spark, folder, table, num_files // batches)


def start(
    database: Database,
    name: str,
    stream: DataFrame,
    apply: Callable[[DataFrame, str], None],
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Call ``apply(batch_df, step)`` per micro-batch, at the trigger interval ``every`` or, if unset, until caught up.

    The query is checkpointed in the database under ``name`` and resumes from there on restart. Step IDs
    include the query ID, so a stream with a new checkpoint never skips a batch as already processed.
    The stream's output tables are periodically compacted.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        step = f"{name}-{query_id[:8]}-{batch_id}"
        apply(batch_df, step)
        if batch_id and not batch_id % compaction.WRITES_PER_CHECK:
            for table in (
                database[table_name]
                for table_name in TABLES
                if not database.links(table_name)
            ):
                if table.has(step):
                    compaction.compact_if_needed(table)

    checkpoint_dir = f"{database.folder}/streams/{name}"
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
