"""Ratios and aggregates that return null instead of raising when the result is undefined."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import AMOUNT

ColumnOrName = Column | str

UNITS_PER_DOLLAR = Decimal(10**AMOUNT.scale)


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return or_zero(
        F.sum(value if condition is None else F.when(condition, column(value)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def money_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Apply `safe_divide` to amounts or counts so that equal fractions yield the same double.

    Both operands are first scaled to integers, which doubles represent exactly up to 900 billion
    dollars. A margin of exactly 20% then equals 0.2 and ties with every other margin of 20%.
    """
    return safe_divide(
        column(numerator) * UNITS_PER_DOLLAR, column(denominator) * UNITS_PER_DOLLAR
    )


def growth_rate(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the change from `base` to `current` as a fraction of `base`."""
    return money_ratio(column(current) - column(base), base)


def per_thousand(amount: ColumnOrName, population: ColumnOrName) -> Column:
    """Return `amount` per 1,000 of `population`."""
    return money_ratio(column(amount) * 1000, population)


def to_rounded_decimal(value: ColumnOrName) -> Column:
    """Cast a double to decimal so floating-point error cannot affect thresholds or rounding ties."""
    return column(value).try_cast("decimal(38,12)")


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether the group has more than one distinct non-null value."""
    return F.coalesce(F.min(value) != F.max(value), F.lit(False))


def selected_value(value: ColumnOrName, default: Column) -> Column:
    """Return the group's value if it has exactly one distinct non-null value, else `default`."""
    return F.when(F.min(value) == F.max(value), F.max(value)).otherwise(default)


def correlation(x_col: ColumnOrName, y_col: ColumnOrName) -> Column:
    """Compute Pearson's r over the group's non-null pairs; null if either column is constant."""
    both_not_null = column(x_col).isNotNull() & column(y_col).isNotNull()
    x = F.when(both_not_null, column(x_col).cast("double"))
    y = F.when(both_not_null, column(y_col).cast("double"))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), r)
