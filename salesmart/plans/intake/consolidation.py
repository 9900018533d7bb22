"""Merge the submitted workbooks into one set of raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleaning import dedup_by_key, drop_null_rows
from salesmart.operators.dimensions import BUILDERS
from salesmart.operators.frames import empty_df, union_by_name
from salesmart.operators.ordering import number_rows
from salesmart.plans.intake.workbook_loading import validate_workbooks
from salesmart.schemas import DIMENSION_KEYS, SHEET_SCHEMAS
from salesmart.session import output_folder, store
from salesmart.sources.exports import write_tables
from salesmart.sources.sheets import read_table
from salesmart.sources.workbooks import (
    ROW_IDS_PER_FILE,
    file_precedence_order,
    promote_headers,
)

# Key column -> raw value columns, for each of the budget sheet's two lists.
RAW_BUDGET_LISTS = {
    "location_id": ("budget_name", "revenue"),
    "month_number": ("month_short", "allocation"),
}
# File positions count down from here, leaving row id headroom to interleave the two budget lists.
MAX_FILES = 2**61 // ROW_IDS_PER_FILE


def workbook_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the files in `workbook_files` into one set of raw sheets for downstream jobs."""
    files = read_table(spark, data_dir, "workbook_files")
    return consolidate_workbooks(files, output_folder(spark, output_dir, "raw-sheets"))


def consolidate_workbooks(files: DataFrame, output_dir: str) -> DataFrame:
    """Consolidate workbooks into the six raw sheets, written as a data folder for downstream jobs.

    Only the latest valid version of each path is used. Rows from all its `<year> Sales` tabs are
    kept, newer files first, so a newer file takes precedence for a duplicate order. Each master id
    keeps its first row from the latest file that contains it, and each budget location and month
    keeps all its rows from the latest such file. Adding a newer file changes no existing `row_id`,
    so the output can feed repeated merges. Returns the `row_count` of each written table.
    """
    sheets = consolidated_sheets(*validate_workbooks(files, output_dir, all_years=True))
    tables = {
        f"{name}.parquet": _conform_to_schema(sheet, name)
        for name, sheet in sheets.items()
    }
    return union_by_name(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in zip(
            sheets, write_tables(tables, output_dir).values(), strict=True
        )
    )


def consolidated_sheets(
    statuses: DataFrame, accepted: DataFrame
) -> dict[str, DataFrame]:
    """Build the six raw sheets from `validate_workbooks` output, with each row's `file_path`."""
    file_positions = _rank_latest_files(statuses.filter("status = 'loaded'"))

    def read_sheet(sheet: str) -> DataFrame:
        rows = promote_headers(accepted, sheet).join(file_positions, "file_id")
        return rows.withColumn(
            "row_id", F.col("position") * ROW_IDS_PER_FILE + F.col("row_id")
        )

    sheets = {
        "order_rows": read_sheet("order_rows").withColumnRenamed(
            "modified_at", "loaded_at"
        )
    }
    for name, (sheet, _) in BUILDERS.items():
        key = [DIMENSION_KEYS[name]]
        sheets[sheet] = dedup_by_key(
            drop_null_rows(read_sheet(sheet), key), key, "row_id"
        )
    sheets["budget_sheet"] = _get_latest_budget_rows(read_sheet("budget_sheet"))
    return sheets


def _rank_latest_files(files: DataFrame) -> DataFrame:
    """Return the `file_id` of each path's latest version, with a lower `position` for newer files.

    All versions are numbered from the oldest, so a file's position depends only on older files.
    """
    numbered = number_rows(files, -F.unix_micros("modified_at"), "file_id")
    latest = dedup_by_key(numbered, ["file_path"], *file_precedence_order())
    return store(
        latest.select("file_id", (MAX_FILES - F.col("position")).alias("position"))
    )


def _get_latest_budget_rows(rows: DataFrame) -> DataFrame:
    """Return the latest annual and monthly lists as separate rows, as their files may differ."""
    budget_lists = []
    for list_index, (key, value_cols) in enumerate(RAW_BUDGET_LISTS.items()):
        latest = rows.groupBy(key).agg(F.min("position").alias("position"))
        sheet_row = (F.col("row_id") * len(RAW_BUDGET_LISTS) + list_index).alias(
            "sheet_row"
        )
        budget_lists.append(
            rows.join(latest, [key, "position"]).select(sheet_row, key, *value_cols)
        )
    return union_by_name(budget_lists)


def _conform_to_schema(table: DataFrame, sheet: str) -> DataFrame:
    return union_by_name(
        [empty_df(table.sparkSession, SHEET_SCHEMAS[sheet]), table]
    ).select(*SHEET_SCHEMAS[sheet].names)
