"""Budget seasonality analysis and budget proposals based on historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero
from salesmart.model import SalesModel, strict_model
from salesmart.operators.aggregates import sales_by, sum_columns
from salesmart.operators.budget import MONTH_NUMBERS, monthly_amount
from salesmart.operators.frames import explode_literals, single_row_df, union_by_name
from salesmart.operators.geography import STATE_AND_TOTAL
from salesmart.operators.periods import filter_years
from salesmart.operators.seasons import month_shares, rebalance_budget
from salesmart.session import materialize, output_folder
from salesmart.sources.exports import write_parquet
from salesmart.years import DEFAULT_YEARS, ReportYears


def seasonality_gap(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Compare each month's share of sales with its budget allocation, overall and per state.

    A positive `gap` means the month is under-allocated.
    """
    model = strict_model(spark, data_dir)
    sales = filter_years(model.sales(location=["state_code"]), years.complete)
    shares = month_shares(sales, STATE_AND_TOTAL)
    allocation = F.col("allocation").cast("double")
    return shares.join(
        F.broadcast(model.budget.allocations()), "month_number", "left"
    ).select(
        "level",
        "state_code",
        "month_number",
        "sales",
        F.col("share").alias("actual_share"),
        allocation.alias("allocation"),
        (F.col("share") - allocation).alias("gap"),
    )


def budget_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Build and write a current-year budget proposal, with the existing budget for comparison.

    Each location in the master is budgeted its average annual sales over the complete years,
    floored at 0 and allocated to months by company-wide sales share.
    """
    model = strict_model(spark, data_dir, years)
    history = materialize(_location_months(model))

    month_spine = single_row_df(spark).select(
        explode_literals(MONTH_NUMBERS).alias("month_number")
    )
    monthly = union_by_name([history, month_spine, model.budget.allocations()]).groupBy(
        "month_number"
    )
    monthly = monthly.agg(
        *sum_columns(["sales"]), F.sum("allocation").alias("allocation")
    )
    weight = money_ratio("sales", F.sum("sales").over(Window.partitionBy()))
    monthly_weights = F.broadcast(monthly.withColumn("weight", weight).drop("sales"))

    locations = (
        model.master("location")
        .join(
            history.groupBy("location_id").agg(*sum_columns(["sales"])),
            "location_id",
            "left",
        )
        .join(model.budget.per_location(), "location_id", "left")
    )
    location_months = locations.withColumn(
        "month_number", explode_literals(MONTH_NUMBERS)
    )
    avg_annual_sales = F.greatest(
        or_zero("sales").cast("double") / len(years.complete), F.lit(0.0)
    )
    proposal = location_months.join(monthly_weights, "month_number").select(
        "location_id",
        F.lit(years.current).cast("long").alias("year"),
        "month_number",
        avg_annual_sales.alias("annual_budget"),
        "weight",
        (avg_annual_sales * F.col("weight")).alias("proposed_budget"),
        monthly_amount().alias("current_budget"),
    )
    output_path = output_folder(spark, output_dir, "budget-proposal")
    return write_parquet(proposal, output_path, "proposed_budget")


def budget_rebalance(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Reallocate budgets by location seasonality, preserving annual totals and company phasing."""
    model = strict_model(spark, data_dir, years)
    allocations = dict(model.budget.allocations().filter("allocation > 0").collect())
    annual_budgets = model.budget.per_location().filter("annual_budget > 0")
    return rebalance_budget(annual_budgets, _location_months(model), allocations)


def _location_months(model: SalesModel) -> DataFrame:
    """Aggregate sales by location and month of year across the complete years."""
    complete_year_sales = filter_years(model.sales(), model.years.complete)
    return sales_by(complete_year_sales, "location_id", "month_number")
