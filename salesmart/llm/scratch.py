"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import BYTES_PER_TASK, output_folder
from salesmart.sources.folders import resolve_hadoop_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Above this many groups per task (default 128), collect_list falls back to sort-based aggregation.
AGG_FALLBACK_THRESHOLD_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
HIGH_CARDINALITY_AGG_CONF = {AGG_FALLBACK_THRESHOLD_KEY: str(1 << 16)}
# Parquet scans split only at row group boundaries, so row group size limits read parallelism.
SMALL_ROW_GROUP_CONF = {"parquet.block.size": str(BYTES_PER_TASK // 4)}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize `df` as a new persistent table, for results returned to the caller."""
    return _write(df, output_folder(df.sparkSession, None, "corpus"))


class ScratchDir:
    """Temporary directory for a job's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = output_folder(spark, None, "scratch")
        self._numbers = count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table that is readable until the context exits."""
        return _write(df, f"{self._folder}/{next(self._numbers)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Shuffle cleanup limits disk usage to one step's."""
    spark = df.sparkSession
    with configured(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
