"""Clean raw tables: rename columns, cast types, drop nulls and deduplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from salesmart.functions.arithmetic import ColumnOrName
from salesmart.operators.frames import explode_rows, single_row_df, union_by_name
from salesmart.operators.grouping import reduce_by_key
from salesmart.schemas import MODEL_COLUMN_RENAMES, SchemaMismatchError


def select_rename(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rename raw columns to their model names, optionally selecting only `columns`."""
    source_names = {MODEL_COLUMN_RENAMES.get(name, name): name for name in df.columns}
    return df.selectExpr(
        *(f"`{source_names.get(n, n)}` AS `{n}`" for n in columns or source_names)
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`. Values that cannot be cast become null.

    Fractional values cast to an integer type also become null. Raises `SchemaMismatchError` if a
    column is missing.
    """
    if missing := [name for name in schema.names if name not in df.columns]:
        raise SchemaMismatchError(
            f"{', '.join(missing)} should be a column but is missing"
        )
    cast_exprs = {
        field.name: _try_cast_field(field) for field in _fields_to_cast(df, schema)
    }
    return df.select(*(cast_exprs.get(n, F.col(n)).alias(n) for n in schema.names))


def count_failed_casts(df: DataFrame, schema: StructType) -> DataFrame:
    """Count `cast_columns` failures per `column_name`. Only columns that need a cast are read."""
    failure_exprs = [
        F.count_if(F.isnotnull(field.name) & _try_cast_field(field).isNull()).alias(
            field.name
        )
        for field in _fields_to_cast(df, schema)
    ]
    counts_df = (
        df.agg(*failure_exprs) if failure_exprs else single_row_df(df.sparkSession)
    )
    counts = {
        name: F.col(name) if name in counts_df.columns else F.lit(0)
        for name in schema.names
    }
    rows = (
        {"column_name": F.lit(n), "failed_casts": c.cast("long")}
        for n, c in counts.items()
    )
    return counts_df.select(explode_rows(rows))


def _fields_to_cast(df: DataFrame, schema: StructType) -> list[StructField]:
    return [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]


def _try_cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        decimal_value = F.col(field.name).try_cast("decimal(38,18)")
        return F.when(decimal_value % 1 == 0, decimal_value.try_cast(field.dataType))
    return F.col(field.name).try_cast(field.dataType)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all `columns` are non-null. It can be pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_null_rows(
    df: DataFrame, required_columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of `required_columns`, which defaults to all columns."""
    return df.filter(all_not_null(required_columns or df.columns))


def dedup_by_key(df: DataFrame, keys: Sequence[str], *order: ColumnOrName) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order`, which must break all ties.

    A large table is sorted once, in small tasks. Spark also applies the `row_number() = 1` filter
    before the shuffle, so each task emits only one row for a hot key such as a placeholder.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))

    def keep_first_rows(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_entry", row_number)
            .filter(F.col("_entry") == 1)
            .drop("_entry")
        )

    return reduce_by_key(df, keys, keep_first_rows)


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns` with no nulls, e.g. for slicer options."""
    return drop_null_rows(df.select(*columns)).distinct()


def split_sheet_lists(
    sheet: DataFrame,
    columns_by_key: Mapping[str, Sequence[str]],
    carry: Sequence[str] = (),
) -> list[DataFrame]:
    """Split a sheet that holds several lists into one DataFrame per list.

    `columns_by_key` maps each list's key column to all its columns. A row belongs to a list if
    that key is non-null. The `carry` columns are passed through to every DataFrame.
    """
    return [
        drop_null_rows(sheet, [key]).select(*carry, *names)
        for key, names in columns_by_key.items()
    ]


def check_same_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise `SchemaMismatchError` unless all tables have the same column names, types and order."""
    (first_name, first_df), *others = tables.items()
    for name, df in others:
        if df.dtypes != first_df.dtypes:
            raise SchemaMismatchError(
                f"{name} has {df.dtypes}, {first_name} has {first_df.dtypes}"
            )


def append_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, such as yearly extracts, tagging rows with their source.

    `part_no` follows the order of `tables`, so it can be the first sort key for `dedup_by_key`.
    """
    check_same_schema(tables)
    return union_by_name(
        df.withColumns(
            {"part_name": F.lit(name), "part_no": F.lit(part_no).cast("long")}
        )
        for part_no, (name, df) in enumerate(tables.items(), start=1)
    )
