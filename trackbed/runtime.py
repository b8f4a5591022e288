"""Size limits, checkpointing and other Spark utilities shared by all jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, reduce
from types import SimpleNamespace
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from trackbed import filesystem
from trackbed.functions.sql import exprs, alias_exprs


@dataclass(frozen=True)
class Limit:
    """A configurable size threshold for splitting work. Affects execution but never changes an exact result."""

    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        return int(rows.sparkSession.conf.get(self.setting, str(self.default)))


# Number of consecutive points of a route per window partition.
BLOCK_ROWS = Limit("spark.trackbed.blockRows", 32_768)
# Maximum narrow rows held by one task, e.g. graph edges, median inputs or a sorted range.
TASK_ROWS = Limit("spark.trackbed.taskRows", 500_000)
# Maximum narrow rows to broadcast.
BROADCAST_ROWS = Limit("spark.trackbed.broadcastRows", 1_000_000)
# Maximum entries per grid cell for brute-force comparison; cells with more are subdivided.
CELL_ROWS = Limit("spark.trackbed.cellRows", 512)

# Compressed input size that justifies a separate task when rows are exploded or decoded.
BYTES_PER_TASK = 256 * 1024

# Parquet write options for sorted files that serve point lookups.
SMALL_PAGES = {"parquet.page.row.count.limit": "1024"}

_OBSERVATION_WAIT_SECONDS = 60

# Spark reads this setting when a DataFrame is created and applies it when that DataFrame's action ends.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _session_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="trackbed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    return _checkpoint(rows.sparkSession, lambda: rows.selectExpr("*"))


def _checkpoint(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``make`` with eager shuffle cleanup, since its shuffle files are never read again."""
    get_checkpoint_dir(spark)
    with _session_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df = make()
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return df.checkpoint()


@contextmanager
def passing_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function whose checkpoints are deleted on exit and must not be read afterwards."""
    checkpoints = []

    def stage_temporarily(rows: DataFrame) -> DataFrame:
        checkpoints.append(stage(rows))
        return checkpoints[-1]

    yield stage_temporarily
    for staged in checkpoints:
        cleaner = staged.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(
                staged._jdf.queryExecution().logical().rdd().id()
            )


def stage_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, SimpleNamespace]:
    """Checkpoint ``rows`` and compute their ``count`` and the given aggregates in the same pass.

    Spark reports observed metrics through a listener event, which a busy cluster may drop. On timeout,
    they are recomputed from the checkpoint.
    """
    aggregates = exprs(*alias_exprs({"count": "count(1)", **metrics}))
    observation = Observation()
    metrics_future = Future()
    staged = _checkpoint(
        rows.sparkSession, lambda: rows.observe(observation, *aggregates)
    )
    threading.Thread(
        target=lambda: metrics_future.set_result(observation.get), daemon=True
    ).start()
    try:
        values = metrics_future.result(_OBSERVATION_WAIT_SECONDS)
    except TimeoutError:
        values = staged.agg(*aggregates).first().asDict()
    return staged, SimpleNamespace(**values)


def stage_sorted(rows: DataFrame, sort_column: str) -> DataFrame:
    """Materialize ``rows`` as sorted Parquet on shared storage, so filters on ``sort_column`` read only a few pages."""
    path = f"{get_checkpoint_dir(rows.sparkSession)}/sorted-{uuid.uuid4().hex}"
    stage(rows).repartitionByRange(sort_column).sortWithinPartitions(
        sort_column
    ).write.options(**SMALL_PAGES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def can_broadcast(rows: DataFrame, count: int) -> bool:
    """Return whether ``count`` narrow rows are within the broadcast limit."""
    return count <= BROADCAST_ROWS.of(rows)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if ``count``, an upper bound on the rows, is within the limit, else a sort-merge join."""
    return rows.hint("broadcast" if can_broadcast(rows, count) else "merge")


def stage_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint and count the smaller join side to choose a join strategy without shuffling the other side."""
    staged, metrics = stage_with_metrics(rows)
    return broadcast_if_small(staged, metrics.count)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition expensive rows to use idle cores when they come from only a few files.

    Spark sizes scan tasks by bytes on disk, a poor cost estimate for rows that hold an entire
    line, tile or document. A table with at least one file per core is not shuffled.
    """
    spark = rows.sparkSession
    num_files = filesystem.input_file_count(rows)
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < num_files < num_cores:
        return rows
    input_bytes = sum(
        filesystem.size_in_bytes(spark, unquote(file)) for file in rows.inputFiles()
    )
    num_partitions = min(num_cores, input_bytes // BYTES_PER_TASK)
    return rows.repartition(num_partitions) if num_partitions > num_files else rows


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core, so Spark won't coalesce small but expensive input."""
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill), dfs
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step to a thread pool, and wait for all steps on exit.

    Running independent steps concurrently keeps executors busy while one step's last tasks finish.
    """
    futures: list[Future] = []

    def submit(func: Callable, *args: Any, **kwargs: Any) -> Future:
        futures.append(
            pool.submit(inheritable_thread_target(spark)(func), *args, **kwargs)
        )
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def once(func: Callable) -> Callable:
    """Memoize ``func``. Concurrent callers with the same arguments block until the first call completes."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: Any) -> Any:
        with locks.setdefault(args, threading.Lock()):
            return cached_func(*args)

    return wrapper


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
