"""Calendar arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, column

SECONDS_PER_DAY = 86_400


def date_literal(day: date | None) -> Column:
    """Return a date literal for a date in any year, or a null date for `None`."""
    return F.lit(day and day.isoformat()).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in the month."""
    return F.dayofmonth(F.last_day(day))


def month_day_key(day: ColumnOrName) -> Column:
    """Return a year-independent MMDD sort key, e.g. 315 for 15 March."""
    return F.month(day) * 100 + F.dayofmonth(day)


def in_years(day: ColumnOrName, years: Iterable[int]) -> Column:
    """Check whether the date is in one of `years`, using date ranges to allow predicate pushdown."""
    year_ranges = (
        (date_literal(date(year, 1, 1)), date_literal(date(year, 12, 31)))
        for year in years
    )
    return reduce(
        or_, (column(day).between(*bounds) for bounds in year_ranges), F.lit(False)
    )


def shift_period_end(day: ColumnOrName, months: int) -> Column:
    """Shift a period's end date by whole months, preserving month-end alignment."""
    shifted = F.add_months(day, months)
    return F.when(column(day) == F.last_day(day), F.last_day(shifted)).otherwise(
        shifted
    )


def week_of_year(day: ColumnOrName) -> Column:
    """Return the week number, where weeks start on Monday and 1 January is always in week 1."""
    days_since_first_monday = F.dayofyear(day) - 1 + F.weekday(F.trunc(day, "year"))
    return F.floor(days_since_first_monday / 7) + 1


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the date hierarchy levels, keyed by model column name."""
    return {
        "year": F.year(day).cast("long"),
        "quarter": F.quarter(day).cast("long"),
        "month_number": F.month(day).cast("long"),
        "month_start": month_start(day),
        "day_of_month": F.dayofmonth(day).cast("long"),
    }
