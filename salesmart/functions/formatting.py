"""Format numbers, dates and lists for display. Nulls propagate; rounding defaults to half-even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, column, to_rounded_decimal


def fixed(value: ColumnOrName, places: int, *, half_up: bool = False) -> Column:
    """Format to `places` decimals, e.g. `1234.50`. With `half_up`, ties round away from zero."""
    round_fn = F.round if half_up else F.bround
    return round_fn(to_rounded_decimal(value), places).cast("string")


def grouped(value: ColumnOrName) -> Column:
    """Format as an integer with thousands separators, e.g. `12,345`."""
    return F.format_number(F.bround(to_rounded_decimal(value), 0), 0)


def dollars(amount: ColumnOrName) -> Column:
    """Format as whole dollars, e.g. `$12,345` or `$-40`."""
    return F.concat(F.lit("$"), grouped(amount))


def millions(amount: ColumnOrName) -> Column:
    """Format as millions of dollars, e.g. `$25.66M`."""
    return F.concat(
        F.lit("$"), fixed(column(amount).cast("double") / 1e6, 2), F.lit("M")
    )


def percent(
    fraction: ColumnOrName, places: int = 1, *, half_up: bool = False
) -> Column:
    """Format a fraction as a percentage, e.g. `32.5%`."""
    return F.concat(fixed(column(fraction) * 100, places, half_up=half_up), F.lit("%"))


def signed_percent(fraction: ColumnOrName, places: int = 1) -> Column:
    """Format a fraction as a signed percentage, e.g. `+3.7%` or `-1.1%`."""
    sign = F.when(column(fraction) < 0, "-").otherwise("+")
    return F.concat(sign, percent(F.abs(fraction), places))


def day_label(day: ColumnOrName) -> Column:
    """Format a date as `dd-MMM-yyyy`, e.g. `07-Nov-2022`."""
    return F.date_format(day, "dd-MMM-yyyy")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`, e.g. `2022-11`."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(quarter: ColumnOrName) -> Column:
    """Format a quarter number, e.g. `Q4`."""
    return F.concat(F.lit("Q"), column(quarter).cast("string"))


def annotate_label(label: ColumnOrName, note: ColumnOrName) -> Column:
    """Append a note in parentheses: `label (note)`."""
    return F.concat(label, F.lit(" ("), note, F.lit(")"))


def concat_ordered(
    entry: ColumnOrName, order: ColumnOrName, separator: str = ", "
) -> Column:
    """Concatenate the group's non-null entries, sorted by `order` ascending.

    Each group is collected in memory, so it must be small, e.g. a top-k list or one row per month.
    """
    entries = F.collect_list(
        F.struct(column(order).alias("place"), column(entry).alias("text"))
    )
    return F.array_join(F.sort_array(entries)["text"], separator)
