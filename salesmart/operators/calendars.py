"""Contiguous date ranges and the date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, column
from salesmart.functions.dates import (
    date_literal,
    date_parts,
    month_start,
    week_of_year,
)
from salesmart.functions.formatting import month_label, quarter_label
from salesmart.operators.frames import single_row_df


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `start` to `end`. Empty if `end` is None or before `start`.

    A model's calendar ends on its last sale date, so a partial period is compared with the same
    part of the prior year and gets a prorated budget.
    """

    start: date
    end: date | None

    @classmethod
    def of_years(cls, years: Sequence[int]) -> Calendar:
        """Create a calendar of full years, from the earliest to the latest of `years`."""
        return cls(date(min(years), 1, 1), date(max(years), 12, 31))

    @property
    def is_empty(self) -> bool:
        """Whether the calendar has no days."""
        return self.end is None or self.end < self.start

    @property
    def days(self) -> int:
        """The number of days."""
        return 0 if self.is_empty else (self.end - self.start).days + 1

    @property
    def years(self) -> range:
        """The years that overlap the calendar."""
        return range(0) if self.is_empty else range(self.start.year, self.end.year + 1)

    @property
    def first_day(self) -> Column:
        """`start` as a literal column."""
        return date_literal(self.start)

    @property
    def last_day(self) -> Column:
        """`end` as a literal column."""
        return date_literal(self.end)

    def contains(self, date_col: ColumnOrName) -> Column:
        """Return a predicate that is true for dates within the calendar."""
        return column(date_col).between(self.first_day, self.last_day)

    def each(self, period: str) -> Column:
        """Return an explode expression over the start date of each `day`, `month` or `year`."""
        if self.is_empty:
            return F.explode(F.array().cast("array<date>"))
        start_date = (
            self.first_day if period == "day" else F.trunc(self.first_day, period)
        )
        return F.explode(
            F.sequence(start_date, self.last_day, F.expr(f"interval 1 {period}"))
        )

    def days_covered(self, date_col: ColumnOrName) -> Column:
        """Count the days of the date's month that fall within the calendar."""
        end_date = F.least(F.last_day(date_col), self.last_day)
        return (
            F.datediff(end_date, F.greatest(month_start(date_col), self.first_day)) + 1
        ).cast("long")


def date_spine(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Generate one row per `calendar_date`."""
    return single_row_df(spark).select(calendar.each("day").alias("calendar_date"))


def with_date_attributes(spine_df: DataFrame) -> DataFrame:
    """Add period labels, sort keys, `iso_week` and `week_of_year` for each `calendar_date`."""
    calendar_date = F.col("calendar_date")
    parts = date_parts(calendar_date)
    quarter = quarter_label(parts["quarter"])
    return spine_df.withColumns(
        {
            "year": parts["year"],
            "quarter": quarter,
            "year_quarter": F.concat_ws("-", parts["year"].cast("string"), quarter),
            "month_number": parts["month_number"],
            "month_name": F.date_format(calendar_date, "MMMM"),
            "month_short": F.date_format(calendar_date, "MMM"),
            "year_month": month_label(calendar_date),
            "year_month_sort": parts["year"] * 100 + parts["month_number"],
            "day_of_month": parts["day_of_month"],
            "day_name": F.date_format(calendar_date, "EEE"),
            "day_of_week": (F.weekday(calendar_date) + 1).cast("long"),
            "iso_week": F.weekofyear(calendar_date).cast("long"),
            "week_of_year": week_of_year(calendar_date),
        }
    )


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Fill gaps so each series has one row per `calendar_date`, with null `sales` on added dates.

    Each row is exploded to cover the missing dates that follow it. This avoids a date spine join
    and lets later windows over the same keys reuse the partitioning.
    """
    series_window = Window.partitionBy(*keys).orderBy("order_date")
    order_date = F.col("order_date")
    is_first_row = F.lag(order_date).over(series_window).isNull()
    ranges_df = daily_df.filter(calendar.contains(order_date)).withColumns(
        {
            "_from": F.when(is_first_row, calendar.first_day).otherwise(order_date),
            "_to": F.coalesce(
                F.date_sub(F.lead(order_date).over(series_window), 1), calendar.last_day
            ),
        }
    )
    filled_df = ranges_df.withColumn(
        "calendar_date", F.explode(F.sequence("_from", "_to"))
    )
    sales = F.when(F.col("calendar_date") == order_date, F.col("sales"))
    return filled_df.select(*keys, "calendar_date", sales.alias("sales"))
