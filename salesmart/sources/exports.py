"""Parquet and CSV writers for result tables. Each write replaces the previous version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.session import run_concurrently
from salesmart.sources.folders import replace_folder

# Standard CSV: quotes are escaped by doubling, with no other escape character and no trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so keep the files small.
CSV_ROWS_PER_FILE = 2_000_000


def write_parquet(
    table: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a table to `folder/name` as Parquet and read it back."""
    spark = table.sparkSession
    path = replace_folder(
        spark, folder, name, table.write.partitionBy(*partition_by).parquet
    )
    return spark.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to `folder/name` as CSV files with headers and read it back."""
    spark = table.sparkSession
    writer = table.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    return read_csv(
        spark, replace_folder(spark, folder, name, writer.csv), table.schema
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on a header or type mismatch instead of producing nulls."""
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # With a sentinel absent from the data, empty fields read as null, or as "" if quoted.
        nullValue=uuid.uuid4().hex,
    )


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    write: Callable[[DataFrame, str, str], DataFrame] = write_parquet,
) -> dict[str, DataFrame]:
    """Write each table to `folder/<name>` concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    actions = (partial(write, table, folder, name) for name, table in tables.items())
    return dict(zip(tables, run_concurrently(spark, actions), strict=True))
