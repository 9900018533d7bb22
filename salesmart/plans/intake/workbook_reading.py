"""Read and inspect the contents of the submitted workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleaning import select_rename
from salesmart.schemas import ORDER_COLUMNS
from salesmart.session import output_folder, store
from salesmart.sources import workbooks
from salesmart.sources.exports import write_parquet
from salesmart.sources.sheets import read_table
from salesmart.sources.workbooks import SALES_TABS, file_summaries, read_workbooks


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all non-empty cells of readable workbooks, and list the rest in `unreadable_files`."""
    decoded = store(read_workbooks(read_table(spark, data_dir, "workbook_files")))
    unreadable = (
        file_summaries(decoded).filter(F.col("problem").isNotNull()).drop("tab_headers")
    )
    write_parquet(
        unreadable, output_folder(spark, output_dir, "cells"), "unreadable_files"
    )
    return workbooks.cell_values(decoded)


def workbook_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all yearly sales tabs into one typed table, without filtering or deduplication."""
    rows = workbooks.promote_headers(_read_sales_tabs(spark, data_dir), "order_rows")
    return select_rename(
        rows, ["file_id", "sheet_name", "row_no", *ORDER_COLUMNS, "failed_casts"]
    )


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook's yearly sales tabs have the same columns in the same order."""
    summaries = file_summaries(_read_sales_tabs(spark, data_dir, headers_only=True))
    return workbooks.compare_tab_headers(summaries)


def _read_sales_tabs(
    spark: SparkSession, data_dir: str, *, headers_only: bool = False
) -> DataFrame:
    files = read_table(spark, data_dir, "workbook_files").select(
        "file_id", "file_bytes"
    )
    return read_workbooks(files, SALES_TABS, headers_only=headers_only)
