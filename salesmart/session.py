"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than planning an entire report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8
# Measured as on-disk input size. Rows take 10-20x as much memory in a sort or hash table.
BYTES_PER_TASK = 8 << 20
TASKS_PER_PARTITION = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to the launcher's."""
    builder = SparkSession.builder.appName("salesmart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the config of `spark`, overridden by `settings`."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        # The remaining Spark settings are fixed at startup and shared by all sessions.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may fall back on a temporary folder. On a cluster each machine would see
    a different one, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if set, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so the result survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def store(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `frame` as Parquet so readers benefit from column and partition pruning."""
    spark = frame.sparkSession
    path = output_folder(spark, None, "intermediate")
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse within the context. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the on-disk size of the source tables of `frame`, skipping any of unknown size."""
    default_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def estimate_task_count(frame: DataFrame, weight: float = 1) -> int:
    """Estimate the tasks needed for the input size scaled by `weight`, with at least one per core.

    Spark can greatly overestimate the size of an intermediate result, so the count is capped at
    a multiple of the session's shuffle partitions.
    """
    spark = frame.sparkSession
    required_tasks = math.ceil(weight * estimate_input_bytes(frame) / BYTES_PER_TASK)
    max_tasks = shuffle_partitions(spark) * TASKS_PER_PARTITION
    return max(min(required_tasks, max_tasks), spark.sparkContext.defaultParallelism)


def is_large(frame: DataFrame) -> bool:
    """Return whether the estimated task count for `frame` exceeds the number of cores."""
    return (
        estimate_task_count(frame) > frame.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_large(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys` ahead of an operation on those keys.

    The partition count comes from `estimate_task_count`. Spark would size partitions by compressed
    bytes, which can put millions of narrow rows in one task. Small inputs are returned unchanged.
    """
    return (
        frame.repartition(estimate_task_count(frame), *keys)
        if is_large(frame)
        else frame
    )


def ensure_min_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, unique_column)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
