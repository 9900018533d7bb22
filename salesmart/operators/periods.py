"""Period comparisons: year-over-year, like-for-like and period-to-date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import growth_rate, money_ratio, or_zero, total
from salesmart.functions.dates import (
    in_years,
    month_day_key,
    month_start,
    shift_period_end,
)
from salesmart.functions.measures import sales_in_year, year_column
from salesmart.operators.calendars import Calendar, fill_calendar
from salesmart.operators.frames import explode_literals, explode_rows
from salesmart.operators.orders import month_column

# Window lengths, in days, offered by the "last N days" selector.
WINDOW_CHOICES = (7, 14, 30, 90, 180, 360)
GRAINS = ("month", "quarter", "year")


def filter_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Keep the rows whose `order_date` falls in one of `years`."""
    return df.filter(in_years(month_column(df), years))


def filter_year_to_date(df: DataFrame, cutoff: Column) -> DataFrame:
    """Keep each year's rows up to and including the month and day of `cutoff`."""
    return df.filter(month_day_key("order_date") <= month_day_key(cutoff))


def filter_like_for_like(daily: DataFrame) -> DataFrame:
    """Apply `filter_year_to_date` to daily totals, using their latest date as the cutoff."""
    latest_date = F.max("order_date").over(Window.partitionBy())
    return filter_year_to_date(
        daily.withColumn("cutoff_date", latest_date), F.col("cutoff_date")
    )


def expand_trailing_windows(
    orders: DataFrame, end_date: Column, lengths: Sequence[int] = WINDOW_CHOICES
) -> DataFrame:
    """Emit each order once per trailing window of `days` ending on `end_date` that contains it."""
    age_days = F.datediff(end_date, "order_date")
    in_recent_months = F.col(month_column(orders)) >= month_start(
        F.date_sub(end_date, max(lengths))
    )
    recent = orders.filter(in_recent_months & age_days.between(0, max(lengths) - 1))
    windows = recent.withColumn("days", explode_literals(lengths)).filter(
        age_days < F.col("days")
    )
    return windows.withColumn(
        "window_start", F.date_sub(end_date, F.col("days").cast("int") - 1)
    )


def year_total(measure: str, year: int) -> Column:
    """Return an aggregate that sums `measure` over one `order_date` year, or 0 with no rows."""
    return total(measure, F.year("order_date") == year)


def year_growth(measure: str, year: int, base_year: int) -> Column:
    """Return an aggregate for the growth rate of `measure` from `base_year` to `year`."""
    return growth_rate(year_total(measure, year), year_total(measure, base_year))


def pivot_years(
    orders: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot sales into `sales_<year>` columns, with one row per group with orders in `years`."""
    return filter_years(orders, years).groupBy(*keys).agg(*map(sales_in_year, years))


def with_yearly_growth(pivoted: DataFrame, year: int, base_year: int) -> DataFrame:
    """Add `growth` between two year columns; null unless the group has sales in both years."""
    return pivoted.withColumn(
        "growth", growth_rate(year_column(year), year_column(base_year))
    )


def comparable_months(
    orders: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Aggregate `sales` and `comparable` sales by month.

    A sale is comparable if the same date one year later is still within the calendar.
    """
    is_comparable = F.col("order_date") <= shift_period_end(calendar.last_day, -12)
    return (
        orders.filter(calendar.contains("order_date"))
        .groupBy(*keys, month_start("order_date").alias("month_start"))
        .agg(
            F.sum("line_sales").alias("sales"),
            F.sum(F.when(is_comparable, F.col("line_sales"))).alias("comparable"),
        )
    )


def compare_to_prior_year(
    months: DataFrame, keys: Sequence[str], grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute each period's `cy_sales`, and `py_sales` for the same days in the prior year.

    `months` is the output of `comparable_months`. Each month contributes to its own periods and,
    shifted by a year, to the next year's. This avoids a self-join and tolerates gaps in the input.
    """
    null_sales = F.lit(None).cast(months.schema["sales"].dataType)
    next_year = F.add_months("month_start", 12)
    contributions = [
        (F.col("month_start"), F.col("sales"), null_sales),
        (next_year, null_sales, F.col("comparable")),
    ]
    period_rows = explode_rows(
        {
            "grain": F.lit(grain),
            "period_start": F.trunc(month, grain),
            "cy": cy,
            "py": py,
        }
        for grain in grains
        for month, cy, py in contributions
    )
    return (
        months.select(*keys, period_rows)
        .filter(F.coalesce("cy", "py").isNotNull())
        .groupBy(*keys, "grain", "period_start")
        .agg(F.sum("cy").alias("cy_sales"), F.sum("py").alias("py_sales"))
    )


def with_yoy_change(periods: DataFrame) -> DataFrame:
    """Add `change` and `growth` over `py_sales`. Null `cy_sales` counts as a 100% decline."""
    change = F.when(F.col("py_sales") != 0, or_zero("cy_sales") - F.col("py_sales"))
    return periods.withColumns(
        {"change": change, "growth": money_ratio(change, "py_sales")}
    )


def to_date_totals(
    daily: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute MTD, YTD and running sales for every day, and compare YTD with the prior year."""
    day = F.col("calendar_date")

    def sum_to_date(*period_cols: Column) -> Column:
        window = Window.partitionBy(*keys, *period_cols).orderBy(day)
        return F.sum("sales").over(window.rowsBetween(Window.unboundedPreceding, 0))

    gap_filled = fill_calendar(daily, keys, calendar).withColumn(
        "sales", or_zero("sales")
    )
    totals = gap_filled.withColumns(
        {
            "mtd_sales": sum_to_date(month_start(day)),
            "ytd_sales": sum_to_date(F.year(day)),
            "running_total": sum_to_date(),
        }
    )

    # The series has no gaps, so the same date a year earlier is 365 or 366 rows back.
    by_date = Window.partitionBy(*keys).orderBy(day)
    spans_leap_day = F.datediff(day, F.add_months(day, -12)) == 366
    prior_ytd = F.when(spans_leap_day, F.lag("ytd_sales", 366).over(by_date)).otherwise(
        F.lag("ytd_sales", 365).over(by_date)
    )
    with_prior_year = totals.withColumn("py_ytd_sales", prior_ytd)
    return with_prior_year.withColumn(
        "ytd_growth", growth_rate("ytd_sales", "py_ytd_sales")
    )
