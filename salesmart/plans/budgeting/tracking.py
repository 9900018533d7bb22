"""Budget allocation and budget-vs-actual tracking."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import budget_title
from salesmart.model import lenient_model, strict_model
from salesmart.operators.aggregates import aggregate_at_levels, sales_by
from salesmart.operators.budget import (
    Budget,
    expand_by_year,
    align_sales_with_budget,
    sum_weights,
    with_achievement,
)
from salesmart.operators.calendars import Calendar
from salesmart.operators.frames import (
    explode_literals,
    explode_rows,
    single_row_df,
    union_by_name,
)
from salesmart.operators.periods import filter_years
from salesmart.session import output_folder
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers
from salesmart.sources.exports import write_tables
from salesmart.years import DEFAULT_YEARS, ReportYears


@dataclass(frozen=True)
class DateRange:
    """An inclusive range from `first` to `last`, optionally filtered by `years` and `months`."""

    first: date = date.min
    last: date = date.max
    years: Collection[int] | None = None
    months: Collection[int] | None = None

    def range_in(self, calendar: Calendar) -> Calendar:
        """Clip the calendar to the range from `first` through `last`."""
        end = calendar.end and min(calendar.end, self.last)
        return Calendar(max(calendar.start, self.first), end)

    def selects_month(self, date_col: str) -> Column:
        """Return a predicate that checks `date_col` against the year and month filters."""
        return Slicers(years=self.years, months=self.months).selects(date_col)


# Date ranges for the recurring budget reviews: two campaigns, and April of every year.
REVIEWED_DATES = {
    "winter": DateRange(date(2021, 12, 15), date(2022, 3, 10)),
    "spring": DateRange(date(2023, 3, 20), date(2023, 6, 20)),
    "aprils": DateRange(months=[4]),
}


def budget_sheet_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the budget sheet as `annual` and `season` tables, plus an `orphan` table for review.

    Returns all written rows, with a `target` column naming the destination table.
    """
    model = strict_model(spark, data_dir)
    budget = Budget(
        model.sheets["budget_sheet"], model.master("location"), carry=["sheet_row"]
    )
    tables = {
        "annual": budget.annual,
        "orphan": budget.orphans,
        "season": budget.season,
    }
    written = write_tables(tables, output_folder(spark, output_dir, "budget-lists"))
    return union_by_name(
        table.select(F.lit(name).alias("target"), "*")
        for name, table in written.items()
    )


def budget_monthly(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Allocate each location's annual budget to calendar months, prorating the last month."""
    model = strict_model(spark, data_dir, years)
    return model.budget.monthly(model.calendar)


def budget_daily(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Return each location's budget for every calendar day."""
    model = lenient_model(spark, data_dir, years)
    return model.budget.daily(model.calendar)


def budget_vs_actual(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Compare sales with budget per location and month of the complete years, where either exists."""
    model = strict_model(spark, data_dir)
    keys = ["location_id", "year", "month_number"]
    sales = sales_by(filter_years(model.sales(), years.complete), *keys)
    comparison = align_sales_with_budget(
        sales, model.budget.monthly(Calendar.of_years(years.complete)), keys
    )
    return comparison.withColumn("variance", F.col("actual") - F.col("budget"))


def budget_status(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Classify each location's budget as met, nearly met or missed for every selected year."""
    model = SlicedModel(lenient_model(spark, data_dir, years), slicers)
    keys = ["location_id", "year"]
    spine = expand_by_year(
        model.master("location").select("location_id"), model.calendar
    )
    if slicers.years is not None:
        spine = spine.filter(F.col("year").isin(list(slicers.years)))
    actuals = sales_by(model.sales(), *keys).withColumnRenamed("sales", "actual")
    comparison = spine.join(actuals, keys, "left").join(
        model.budget.yearly(model.calendar), keys, "left"
    )
    return with_achievement(comparison).withColumn("title", budget_title("achievement"))


def budget_for_selected_dates(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, DateRange] = REVIEWED_DATES,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute variance, achievement and status for named date ranges, prorating the budget by day.

    Each selection is clipped to the calendar and has a row per location, even those without sales.
    Its total row has a null `location_id` and includes orders with null or unmatched locations.
    Only date and location slicers apply to the budget.
    """
    model = SlicedModel(lenient_model(spark, data_dir, years), slicers)
    selection_flags, weights = [], []
    for name, date_range in selections.items():
        calendar = date_range.range_in(model.calendar)
        selection = {"selection": F.lit(name)}
        in_months = date_range.selects_month("month_start")
        selection_flags.append(
            {**selection, "covers": calendar.contains("order_date") & in_months}
        )
        weight = model.budget.weights(calendar).filter(in_months).agg(sum_weights())
        weights.append(weight.withColumns(selection))

    selected_sales = (
        model.sales().select("*", explode_rows(selection_flags)).filter("covers")
    )
    sales = sales_by(selected_sales, "selection", "location_id")
    locations = model.master("location").join(
        model.budget.per_location(), "location_id", "left"
    )
    selection_col = explode_literals(selections).alias("selection")
    budgets = locations.select("*", selection_col).join(
        F.broadcast(union_by_name(weights)), "selection"
    )
    budgets = budgets.selectExpr(
        "selection",
        "location_id",
        "annual_budget * weight AS budget",
        "true AS is_known",
    )
    comparison = aggregate_at_levels(
        union_by_name([sales, budgets, single_row_df(spark).select(selection_col)]),
        {"location": ["selection", "location_id"], "total": ["selection"]},
        F.sum("sales").alias("actual"),
        F.sum("budget").alias("budget"),
        F.max("is_known").alias("is_known"),
    )
    return with_achievement(
        comparison.filter("is_known OR level = 'total'").drop("level", "is_known")
    )
