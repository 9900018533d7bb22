"""Publish the star schema for reporting tools."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import total
from salesmart.functions.dates import month_start
from salesmart.functions.measures import aggregate
from salesmart.model import SalesModel, strict_model
from salesmart.operators.aggregates import sum_columns
from salesmart.operators.calendars import Calendar
from salesmart.operators.cleaning import cast_columns, count_failed_casts
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import Dimension, lookup_with_unmatched_count
from salesmart.operators.orders import with_line_profit
from salesmart.operators.quality import require_unique_keys
from salesmart.schemas import DIMENSION_KEYS, SHEET_SCHEMAS
from salesmart.session import output_folder
from salesmart.sources.exports import write_csv, write_parquet, write_tables
from salesmart.sources.sheets import read_sheets_with_inferred_schema
from salesmart.years import DEFAULT_YEARS, ReportYears

logger = logging.getLogger(__name__)

# The expression summed as each table's control total, to detect data corruption in the export.
CONTROL_TOTAL_COLUMNS = {
    "Fact_Sales": "line_sales",
    "Dim_Product": "list_price",
    "Dim_Location": "population",
    "Dim_Customer": "length(customer_label)",
    "Dim_Salesperson": "length(salesperson_name)",
    "Dim_Date": "iso_week",
    "Budget_Annual": "annual_budget",
    "Budget_Season": "allocation",
    "Fact_Budget": "budget",
}
FACT_DATE_COLUMNS = {"Fact_Sales": "order_date", "Fact_Budget": "budget_date"}


def star_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Export the nine tables of the strict model as CSV, overwriting any previous export.

    Returns each table's row count and control total, computed from the exported files.
    """
    tables = strict_model(spark, data_dir, years).tables()
    exported = write_tables(
        tables, output_folder(spark, output_dir, "star-csv"), write_csv
    )
    return union_by_name(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(F.expr(CONTROL_TOTAL_COLUMNS[name])).cast("double").alias("total"),
        )
        for name, table in exported.items()
    )


def bi_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Overwrite the stored lenient model, which keeps unmatched orders and has a daily budget.

    Nothing is written if a master id is null or duplicated. Values that cannot be cast to their
    declared type become null; they are counted in `Failed_Casts` and logged. Returns orders, sales,
    cost and budget by month, computed from the stored tables as a reporting tool would.
    """
    raw_sheets = read_sheets_with_inferred_schema(spark, data_dir)
    sheets = {
        name: cast_columns(sheet, SHEET_SCHEMAS[name])
        for name, sheet in raw_sheets.items()
    }
    model = SalesModel(sheets, strict=False, years=years)
    require_unique_keys(model.members())
    folder = output_folder(spark, output_dir, "reporting-model")
    _report_failed_casts(raw_sheets, folder)
    return _monthly_control_totals(
        write_tables(model.tables(), folder, _write_partitioned_by_year), model.calendar
    )


def _report_failed_casts(raw_sheets: Mapping[str, DataFrame], folder: str) -> None:
    counts = union_by_name(
        count_failed_casts(sheet, SHEET_SCHEMAS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, sheet in raw_sheets.items()
    )
    stored_counts = write_parquet(counts, folder, "Failed_Casts")
    for failure in stored_counts.filter("failed_casts > 0").collect():
        logger.warning("%s.%s has %d values that do not fit its type.", *failure)


def _write_partitioned_by_year(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, partitioning the two fact tables by year to enable partition pruning."""
    if name not in FACT_DATE_COLUMNS:
        return write_parquet(table, folder, name)
    return write_parquet(
        table.withColumn("year", F.year(FACT_DATE_COLUMNS[name])), folder, name, "year"
    )


def _monthly_control_totals(
    tables: Mapping[str, DataFrame], calendar: Calendar
) -> DataFrame:
    fact = tables["Fact_Sales"]
    dimensions = [
        Dimension(tables[f"Dim_{name.title()}"], key, fact, spread_by="order_id")
        for name, key in DIMENSION_KEYS.items()
    ]
    orders = with_line_profit(
        lookup_with_unmatched_count(fact, dimensions, ["unit_cost"])
    )
    month = F.when(calendar.contains("order_date"), month_start("order_date"))
    actuals = orders.groupBy(month.alias("month_start")).agg(
        *map(aggregate, ["orders", "sales", "cost"]),
        F.count_if(F.col("unmatched_ids") > 0).alias("unmatched_orders"),
    )
    budget_month = month_start("budget_date").alias("month_start")
    budgets = (
        tables["Fact_Budget"]
        .groupBy(budget_month)
        .agg(F.sum("daily_budget").alias("budget"))
    )
    months = tables["Dim_Date"].select(
        month_start("calendar_date").alias("month_start")
    )
    return (
        union_by_name([actuals, budgets, months])
        .groupBy("month_start")
        .agg(*sum_columns(actuals.columns[1:]), F.sum("budget").alias("budget"))
    )
