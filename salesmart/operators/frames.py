"""Helpers to build and reshape DataFrames in the JVM, without starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns."""
    return spark.range(0, 1, 1, 1).select()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        single_row_df(spark)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def explode_literals(values: Iterable[int | str]) -> Column:
    """Return a generator column that emits one row per literal. Integers are cast to bigint."""
    literals = [
        F.lit(v).cast("long") if isinstance(v, int) else F.lit(v) for v in values
    ]
    return F.explode(F.array(*literals))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to values."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
