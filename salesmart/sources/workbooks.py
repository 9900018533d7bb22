"""Read workbooks as tables: decode them on the executors, map columns by header and cast them."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from salesmart.operators.frames import explode_literals
from salesmart.schemas import (
    DATE,
    HEADERS,
    SHEET_SCHEMAS,
    TEXT,
    LONG,
    WORKBOOK_TABS,
    schema_of,
)
from salesmart.session import ensure_min_parallelism
from salesmart.sources import xlsx

# The decoder is serialized with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_ROW_SCHEMA = schema_of(
    row_no=LONG, cells=ArrayType(TEXT), is_number=ArrayType(BooleanType())
)
# The decoder emits a tab's headers once per chunk of rows rather than once per row.
DECODED_SCHEMA = schema_of(
    problem=TEXT,
    tab_headers=MapType(TEXT, ArrayType(TEXT)),
    sheet_name=TEXT,
    headers=ArrayType(TEXT),
    rows=ArrayType(SHEET_ROW_SCHEMA),
)
SALES_TABS = WORKBOOK_TABS["order_rows"]
SALES_TAB_PATTERN = "(?:19|20)[0-9]{2} Sales"
FIRST_TAB_YEAR = 1900
ROW_IDS_PER_FILE = xlsx.MAX_ROWS * 256
EXCEL_EPOCH = date(1899, 12, 30)


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the xlsx files under `path` with the schema of the `workbook_files` table."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def file_precedence_order() -> tuple[Column, Column]:
    """Return the sort order for file precedence: newest first, rows with no source file last."""
    return F.desc_nulls_last("modified_at"), F.desc("file_id")


def tabs_for_sheets(sheets: Iterable[str]) -> list[str]:
    """Return the source workbook tabs for the given raw sheets."""
    return [tab for sheet in sheets for tab in WORKBOOK_TABS[sheet]]


def read_workbooks(
    files: DataFrame,
    tabs: Collection[str] | None = None,
    *,
    all_years: bool = False,
    headers_only: bool = False,
) -> DataFrame:
    """Decode `tabs` (all by default) from each file's `file_bytes`, keeping its other columns.

    `all_years` also includes every tab named `<year> Sales`. The result contains both summary and
    data rows; use `file_summaries` and `sheet_rows` to separate them. With `headers_only`, cells
    are still checked for corruption, but the decoder emits only the summaries.
    """
    patterns = [".*"] if tabs is None else [re.escape(tab) for tab in tabs]
    tab_regex = re.compile(
        "|".join([*patterns, SALES_TAB_PATTERN] if all_years else patterns), re.DOTALL
    )
    schema = StructType([*files.drop("file_bytes").schema, *DECODED_SCHEMA])
    decode = partial(
        xlsx.decode_files,
        tabs=tab_regex,
        headers_only=headers_only,
        schema=to_arrow_schema(DECODED_SCHEMA),
    )
    records = ensure_min_parallelism(files, "file_id").mapInArrow(decode, schema)
    return records.select("*", F.inline_outer("rows")).drop("rows")


def file_summaries(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its `tab_headers`, or an error in `problem` if unreadable."""
    summaries = decoded.where(F.col("row_no").isNull())
    return summaries.drop("sheet_name", "row_no", "headers", "cells", "is_number")


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the non-empty rows of readable files, with positional `cells` and tab `headers`."""
    return decoded.where(F.col("row_no").isNotNull()).drop("problem", "tab_headers")


def cell_values(decoded: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its address and its text or numeric value."""
    cells = sheet_rows(decoded).select(
        "*", F.posexplode("cells").alias("index", "text")
    )
    is_number = F.get("is_number", "index")
    return cells.where(F.col("text").isNotNull()).select(
        "file_id",
        "sheet_name",
        "row_no",
        (F.col("index") + 1).cast("long").alias("col_no"),
        F.when(~is_number, F.col("text")).alias("text_value"),
        F.when(is_number, F.col("text").try_cast("double")).alias("number_value"),
    )


def cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast a cell's raw text to `data_type`, returning null if the cast fails."""
    number = text.try_cast("decimal(38,18)")
    if data_type == DATE:
        days = F.floor(number)
        is_valid_date = days.between(
            (date.min - EXCEL_EPOCH).days, (date.max - EXCEL_EPOCH).days
        )
        return F.when(
            is_valid_date, F.date_add(F.lit(EXCEL_EPOCH), days.try_cast("int"))
        )
    if data_type == LONG:
        return F.when(number % 1 == 0, number.try_cast(LONG))
    return text.try_cast(data_type)


def promote_headers(
    decoded: DataFrame,
    sheet: str,
    required: Sequence[str] = (),
    **type_overrides: DataType,
) -> DataFrame:
    """Convert the rows of a raw sheet's source tabs to that sheet's typed columns.

    Columns are matched by their header in row 1. A duplicate header resolves to the leftmost
    column, and a missing one yields nulls. Tabs missing the header of any `required` column are
    skipped. `row_id` gives the read order within a file, and `failed_casts` counts the row's cells
    that could not be cast. `type_overrides` replaces the declared types of the given columns.
    """
    tab = F.col("sheet_name")
    if sheet == "order_rows":
        is_source_tab = tab.rlike(rf"\A{SALES_TAB_PATTERN}\z")
        tab_offset = F.left(tab, F.lit(4)).try_cast(LONG) - FIRST_TAB_YEAR
    else:
        is_source_tab = tab.isin(*WORKBOOK_TABS[sheet])
        tab_offset = F.lit(0)
    rows = sheet_rows(decoded).where(is_source_tab & (F.col("row_no") > 1))
    for name in required:
        rows = rows.where(F.array_contains("headers", HEADERS[sheet][name]))

    raw_columns = {
        name: F.get("cells", F.array_position("headers", header).cast("int") - 1)
        for name, header in HEADERS[sheet].items()
    }
    dtypes = {
        name: SHEET_SCHEMAS[sheet][name].dataType for name in raw_columns
    } | type_overrides
    casts = {
        name: cast_cell(F.col(name), dtype)
        for name, dtype in dtypes.items()
        if dtype != TEXT
    }
    failures = [
        (F.col(n).isNotNull() & value.isNull()).cast("long")
        for n, value in casts.items()
    ]
    metadata_columns = {
        "row_id": tab_offset * xlsx.MAX_ROWS + F.col("row_no"),
        "failed_casts": sum(failures, F.lit(0).cast("long")),
    }
    typed = rows.withColumns(raw_columns).withColumns({**casts, **metadata_columns})
    return typed.drop("headers", "cells", "is_number")


def rejection_reason(sheets: Iterable[str]) -> Column:
    """Return why a file summary fails validation for the given raw sheets, or null if it passes."""
    errors = []
    for sheet in sheets:
        expected = F.lit(list(HEADERS[sheet].values()))
        first_tab = WORKBOOK_TABS[sheet][0]
        for tab in WORKBOOK_TABS[sheet]:
            missing_headers = F.array_join(
                F.array_except(expected, _get_tab_headers(tab)), ", "
            )
            headers_differ = _get_tab_headers(tab) != _get_tab_headers(first_tab)
            errors.append(
                F.when(_get_tab_headers(tab).isNull(), f"'{tab}' is missing")
                .when(
                    missing_headers != "",
                    F.concat(F.lit(f"'{tab}' lacks "), missing_headers),
                )
                .when(headers_differ, f"'{tab}' has other columns than '{first_tab}'")
            )
        if sheet == "order_rows":
            errors.append(_extra_sales_tab_errors(expected))
    return F.coalesce("problem", F.nullif(F.concat_ws("; ", *errors), F.lit("")))


def _extra_sales_tab_errors(expected: Column) -> Column:
    def is_invalid(tab: Column, headers: Column) -> Column:
        is_extra_year = tab.rlike(rf"\A{SALES_TAB_PATTERN}\z") & ~tab.isin(*SALES_TABS)
        return is_extra_year & (F.size(F.array_except(expected, headers)) > 0)

    invalid_tabs = F.map_keys(F.map_filter("tab_headers", is_invalid))
    return F.transform(
        invalid_tabs, lambda tab: F.format_string("'%s' lacks sales headers", tab)
    )


def compare_tab_headers(
    summaries: DataFrame, tabs: Sequence[str] = SALES_TABS
) -> DataFrame:
    """Return a `verdict` per file and tab, comparing its headers to the first of `tabs` present."""
    baseline = F.coalesce(*map(_get_tab_headers, tabs))
    headers = F.try_element_at("tab_headers", "sheet_name")
    verdict = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(headers.isNull(), "missing")
        .when(headers == baseline, "same")
        .when(F.sort_array(headers) == F.sort_array(baseline), "reordered")
        .otherwise("different")
    )
    matches = [
        F.coalesce(_get_tab_headers(tab) == baseline, F.lit(False)) for tab in tabs
    ]
    return summaries.withColumn("sheet_name", explode_literals(tabs)).select(
        "file_id",
        "sheet_name",
        F.array_size(headers).cast("long").alias("column_count"),
        F.array_join(headers, "|").alias("headers"),
        verdict.alias("verdict"),
        F.array_min(F.array(*matches)).alias("file_passes"),
    )


def _get_tab_headers(tab: str) -> Column:
    return F.try_element_at("tab_headers", F.lit(tab))
