"""Spark runtime utilities: shared scratch space, lineage truncation, partitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from inventmap.sources.files import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Input bytes needed to fully utilize a core, and the minimum input bytes that justify a task.
BUSY_BYTES_PER_CORE = 32 << 20
MIN_TASK_BYTES = 32 << 10

# Maximum on-disk size of a table to broadcast, in bytes.
BROADCAST_BYTES = 32 << 20

# Target input bytes for each task to decode after file chunks are repartitioned.
DECODED_BYTES_PER_TASK = 16 << 20

# Spark reports at least this many bytes for a source of unknown size.
_UNKNOWN_BYTES = 1 << 62

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inventmap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table in the shared directory, and read it back.

    The copy survives executor loss, truncates lineage, and lasts until the application ends. Downstream joins
    use its actual size rather than an estimate to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, compression=compression)
    FileSystem(spark, path).remove_on_exit(path)
    if (scratch_paths := _scratch_folders.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass. If ``condition`` is given, count only matching rows."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. They must not be read afterwards."""
    scratch_paths = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove_scratch(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total source file size of ``rows``. Unknown sizes count as at least :data:`_UNKNOWN_BYTES`."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, and add a broadcast hint if the result is at most :data:`BROADCAST_BYTES`.

    Use this for DataFrames that grow much larger than their input, whose size Spark would underestimate.
    """
    return broadcast_stored_if_small(materialize(rows))


def broadcast_stored_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame read directly from files, if they total at most :data:`BROADCAST_BYTES`."""
    return df.hint("broadcast") if scanned_bytes(df) <= BROADCAST_BYTES else df


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input, by ``keys`` if given, to increase parallelism before expensive work.

    Inputs large enough for their file splits to utilize every core are not shuffled.
    """
    size = scanned_bytes(rows)
    return (
        rows.repartition(_task_count(rows, size), *keys)
        if size < get_parallelism(rows) * BUSY_BYTES_PER_CORE
        else rows
    )


def repartition_file_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition file chunks evenly across tasks, regardless of the number of source files."""
    size = scanned_bytes(chunks)
    return chunks.repartition(
        max(
            _task_count(chunks, size),
            size // DECODED_BYTES_PER_TASK if size < _UNKNOWN_BYTES else 0,
        )
    )


def cluster_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Cluster ``rows`` by an integer partition column, so that a write produces few files per partition.

    The rebalance hint lets Spark split skewed partitions across tasks. But it would coalesce a very small input
    into one task that writes every file sequentially, so small inputs are repartitioned explicitly instead.
    """
    size = scanned_bytes(rows)
    if size < BUSY_BYTES_PER_CORE:
        return rows.repartitionById(_task_count(rows, size), partition_col)
    return rows.hint("rebalance", partition_col)


def _task_count(rows: DataFrame, size: int) -> int:
    return min(get_parallelism(rows), max(size // MIN_TASK_BYTES, 2))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, and return their results in the order given."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
