"""Readers for raw sheets stored as `<name>.parquet` files or directories in one data directory."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import INPUT_SCHEMAS, SHEET_SCHEMAS, SchemaMismatchError
from salesmart.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Raise `SchemaMismatchError` if any is missing or mistyped.

    Applying the declared schema without validation would read a missing column as all nulls, and
    every order would be dropped as incomplete. Extra columns and column order are ignored.
    """
    df = _read_with_inferred_schema(spark, data_dir, name)
    actual_types, mismatches = dict(df.dtypes), []
    for field in INPUT_SCHEMAS[name]:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual != expected:
            mismatches.append(
                f"{name}.{field.name} should be {expected} but is {actual}"
            )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*INPUT_SCHEMAS[name].names)


def _read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The directory has no files yet, so fall back to the declared schema.
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            table_path(data_dir, name)
        )


class _ParquetSheets(Mapping[str, DataFrame]):
    """A lazy mapping of the raw sheets in a directory, each loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SHEET_SCHEMAS)

    def __len__(self) -> int:
        return len(SHEET_SCHEMAS)


def read_sheets(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """Return a lazy mapping of the six raw sheets by name. Only those accessed need to exist."""
    return _ParquetSheets(spark, data_dir)


def read_sheets_with_inferred_schema(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the six raw sheets with their stored types, for jobs that do their own casting."""
    readers = (
        partial(_read_with_inferred_schema, spark, data_dir, name)
        for name in SHEET_SCHEMAS
    )
    return dict(zip(SHEET_SCHEMAS, run_concurrently(spark, readers), strict=True))


def check_schemas(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read and validate tables concurrently, so a schema mismatch fails a job before any write."""
    readers = (partial(read_table, spark, data_dir, name) for name in names)
    return dict(zip(names, run_concurrently(spark, readers), strict=True))
