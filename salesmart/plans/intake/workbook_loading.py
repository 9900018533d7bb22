"""Load the submitted workbooks into the model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import total
from salesmart.operators.budget import Budget
from salesmart.operators.cleaning import dedup_by_key, drop_null_rows, select_rename
from salesmart.operators.dimensions import BUILDERS
from salesmart.operators.frames import union_by_name
from salesmart.operators.orders import deduplicate_orders, with_line_profit
from salesmart.schemas import (
    AMOUNT,
    DIMENSION_KEYS,
    FRACTIONAL_QUANTITY,
    ORDER_COLUMNS,
    SHEET_SCHEMAS,
)
from salesmart.session import output_folder, store
from salesmart.sources import workbooks
from salesmart.sources.exports import write_parquet, write_tables
from salesmart.sources.sheets import read_table
from salesmart.sources.workbooks import promote_headers, read_workbooks, tabs_for_sheets


def workbook_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file in `workbook_files` as a separate star schema, and return a load report."""
    files = read_table(spark, data_dir, "workbook_files")
    return load_workbooks(files, output_folder(spark, output_dir, "workbook-star"))


def load_workbooks(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each valid workbook as a separate star schema, in shared tables scoped by `file_id`.

    `Files` lists each file's status and any rejection reason. Returns, per file, the number of rows
    read, cleaned and joined to that file's dimensions, plus its sales, cost and budget totals.
    """
    statuses, accepted = validate_workbooks(files, output_dir)
    rows = select_rename(
        promote_headers(accepted, "order_rows", quantity=FRACTIONAL_QUANTITY)
    )
    orders = deduplicate_orders(drop_null_rows(rows, ORDER_COLUMNS), within=["file_id"])
    tables = {"Fact_Sales": orders.select("file_id", *ORDER_COLUMNS, "line_sales")}
    for name, (sheet, build) in BUILDERS.items():
        key = ["file_id", DIMENSION_KEYS[name]]
        members = dedup_by_key(
            drop_null_rows(promote_headers(accepted, sheet), key), key, "row_id"
        )
        tables[f"Dim_{name.title()}"] = build(members, carry=["file_id"])
    budget = Budget(
        promote_headers(accepted, "budget_sheet"),
        promote_headers(accepted, "location_sheet"),
        within=["file_id"],
    )
    tables |= {"Budget_Annual": budget.annual, "Budget_Season": budget.season}
    return _build_load_report(statuses, rows, write_tables(tables, output_dir))


def validate_workbooks(
    files: DataFrame, output_dir: str, *, all_years: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write each file's status to `Files`. Return the statuses and the rows of `loaded` files."""
    decoded = store(
        read_workbooks(files, tabs_for_sheets(SHEET_SCHEMAS), all_years=all_years),
        "sheet_name",
    )
    status = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("reason").isNotNull(), "invalid")
        .otherwise("loaded")
    )
    summaries = workbooks.file_summaries(decoded).withColumn(
        "reason", workbooks.rejection_reason(SHEET_SCHEMAS)
    )
    summaries = summaries.withColumn("status", status).drop("problem", "tab_headers")
    statuses = write_parquet(summaries, output_dir, "Files")
    return statuses, decoded.join(
        statuses.filter("status != 'loaded'"), "file_id", "left_anti"
    )


def _build_load_report(
    statuses: DataFrame, rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    # A tab holds at most about a million rows, which limits skew on keys that include `file_id`.
    joined = tables["Fact_Sales"]
    for name, key in DIMENSION_KEYS.items():
        joined = joined.join(tables[f"Dim_{name.title()}"], ["file_id", key])
    metric_dfs = [
        rows.selectExpr("file_id", "1 AS rows_read"),
        tables["Fact_Sales"].selectExpr("file_id", "1 AS rows_clean"),
        with_line_profit(joined).selectExpr(
            "file_id", "1 AS rows_joined", "line_sales AS sales", "total_cost AS cost"
        ),
        tables["Budget_Annual"].select("file_id", F.col("annual_budget").cast(AMOUNT)),
    ]
    metric_cols = [name for df in metric_dfs for name in df.columns[1:]]
    status = F.max("status")
    by_file = union_by_name(
        [statuses.select("file_id", "status"), *metric_dfs]
    ).groupBy("file_id")
    return by_file.agg(
        status.alias("status"),
        *(F.when(status == "loaded", total(name)).alias(name) for name in metric_cols),
    )
