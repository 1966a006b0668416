"""Scratch storage and job execution utilities that tolerate executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from tickerloom.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 6 << 20
MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_BYTES = 16 << 20

T = TypeVar("T")
# Either ``materialize`` or the ``materialize`` method of a workspace that outlives the step's result.
Materializer = Callable[[DataFrame, str], DataFrame]


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickerloom-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    Only local sessions, whose executors share this machine, fall back to a temporary directory if it is unset.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/tickerloom-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def _stored(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back to truncate lineage."""
    return _stored(rows, new_scratch_path(rows.sparkSession, purpose), compression)


class Workspace:
    """Context manager for temporary tables. On exit, it deletes only the directories it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._tables.values())

    def materialize(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Write ``rows`` to a temporary table in the checkpoint directory and read them back to truncate lineage."""
        path = new_scratch_path(self._spark, purpose)
        self._tables[path] = _stored(rows, path, "zstd")
        return self._tables[path]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this workspace. They must not be read afterwards."""
        for path in [path for path, table in self._tables.items() if table in tables]:
            file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            del self._tables[path]


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so large rows are sent to Python in buffers small enough to reuse."""
    return _override_conf(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within ``MAX_BROADCAST_BYTES``."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(spark: SparkSession, rows: int, most: int, least: int = 1) -> int:
    """Return a task count for ``rows`` rows: one per core, adjusted for about ``least`` to ``most`` rows per task."""
    return max(min(get_parallelism(spark), rows // least + 1), rows // most)


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with few input files so costly per-row work uses all cores. Larger tables aren't shuffled."""
    num_cores = get_parallelism(rows.sparkSession)
    if not 0 < len(rows.inputFiles()) < num_cores:
        return rows
    # Spark optimizes away a repartition that matches an earlier shuffle, then may coalesce that shuffle into one task.
    may_be_redundant = bool(keys) and rows.sparkSession.conf.get(
        "spark.sql.shuffle.partitions"
    ) == str(num_cores)
    return rows.repartition(2 * num_cores if may_be_redundant else num_cores, *keys)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all of them to finish before raising any error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
