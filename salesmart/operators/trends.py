"""Running totals, moving averages and spike detection.

All functions expect `sales` pre-aggregated by day or month, so window size is bounded by the
number of calendar days regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, money_ratio
from salesmart.functions.dates import shift_period_end
from salesmart.operators.calendars import Calendar, fill_calendar

SPIKE_FACTOR = Decimal(2)


def running_total(period_col: str, keys: Sequence[str] = ()) -> Column:
    """Return a window expression for cumulative sales through the current period, with no reset."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("sales").over(window)


def moving_avg_rows(
    period_col: str, window_size: int, keys: Sequence[str] = ()
) -> Column:
    """Return a window expression for mean sales over the last `window_size` periods with sales.

    The result is null until the window is full. Gaps between periods are ignored; see
    `moving_avg_days` for calendar-based windows.
    """
    window = (
        Window.partitionBy(*keys).orderBy(period_col).rowsBetween(1 - window_size, 0)
    )
    mean = money_ratio(F.sum("sales").over(window), F.lit(window_size))
    return F.when(F.count("*").over(window) == window_size, mean)


def moving_avg_days(
    daily_df: DataFrame, keys: Sequence[str], calendar: Calendar, days: int
) -> DataFrame:
    """Compute mean sales per selling day over the trailing `days` for each `calendar_date`."""
    window = Window.partitionBy(*keys).orderBy("calendar_date").rowsBetween(1 - days, 0)
    selling_days = F.count("sales").over(window)
    return fill_calendar(daily_df, keys, calendar).withColumns(
        {
            "selling_days": selling_days,
            "moving_avg": money_ratio(F.sum("sales").over(window), selling_days),
        }
    )


def moving_avg_months(
    daily_df: DataFrame, keys: Sequence[str], calendar: Calendar, months: int
) -> DataFrame:
    """Compute mean sales per selling day over the trailing `months`.

    Windows are anchored at each month's last day in `calendar`. To avoid a range join, each day
    is exploded to the few anchor dates whose windows contain it.
    """
    order_date = F.col("order_date")
    month_ends = [
        F.last_day(F.add_months(order_date, offset)) for offset in range(months)
    ]
    anchors = [F.when(end < calendar.last_day, end) for end in month_ends]
    anchors.append(
        F.when(
            order_date > shift_period_end(calendar.last_day, -months), calendar.last_day
        )
    )
    window_totals_df = (
        daily_df.filter(calendar.contains(order_date))
        .withColumn("anchor_date", F.explode(F.array(*anchors)))
        .filter(F.col("anchor_date").isNotNull())
        .groupBy(*keys, "anchor_date")
        .agg(F.sum("sales").alias("window_sales"), F.count("*").alias("selling_days"))
    )
    return window_totals_df.withColumn(
        "moving_avg", money_ratio("window_sales", "selling_days")
    )


def flag_spikes(
    daily_df: DataFrame,
    group_cols: Sequence[ColumnOrName] = (),
    factor: Decimal = SPIKE_FACTOR,
) -> DataFrame:
    """Add the group's `daily_avg`, each day's `ratio` to that average, and an `is_spike` flag.

    A spike is a day with sales strictly above `factor` times the mean. The comparison uses decimal
    arithmetic without division, so a day exactly at the threshold is never flagged.
    """
    window = Window.partitionBy(*group_cols)
    with_totals_df = daily_df.withColumns(
        {"_days": F.count("*").over(window), "_total": F.sum("sales").over(window)}
    )
    scaled_sales = F.col("sales") * F.col("_days")
    return with_totals_df.withColumns(
        {
            "daily_avg": money_ratio("_total", "_days"),
            "ratio": money_ratio(scaled_sales, "_total"),
            "is_spike": scaled_sales > F.col("_total") * factor,
        }
    ).drop("_days", "_total")
