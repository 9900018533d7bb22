"""Forecast daily sales from trend and weekday and monthly seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero, safe_divide, total
from salesmart.operators.calendars import Calendar, date_spine, fill_calendar
from salesmart.operators.frames import union_by_name

# Smoothing prior, in orders. Shrinks each factor towards 1 when data is sparse.
PRIOR_ORDERS = 100
# 52 weeks, so the year-over-year lag falls on the same weekday.
YEAR_LAG_DAYS = 364


def backtest(
    daily_df: DataFrame, keys: Sequence[str], calendar: Calendar, horizon: int
) -> DataFrame:
    """Forecast the calendar's last `horizon` days for each series, training on the earlier days.

    `daily_df` holds `sales` and `orders` per series and `order_date`. The demand pattern is fitted
    once on the pooled order counts of all series, which are far less noisy than any one series'
    sales. It is then scaled per series to match total sales over the training period, which also
    works for sparse series. `baseline` is the series' training mean, for comparison.
    """
    in_training = F.col("calendar_date") <= F.date_sub(calendar.last_day, horizon)
    # One row per calendar day, so it is small enough to broadcast.
    demand_df = F.broadcast(_estimate_demand_pattern(daily_df, calendar, in_training))
    joined_df = fill_calendar(daily_df, keys, calendar).join(demand_df, "calendar_date")

    window = Window.partitionBy(*keys)
    train_sales = F.when(in_training, or_zero("sales"))
    train_demand = F.when(in_training, F.col("demand"))
    level = safe_divide(
        F.sum(train_sales).over(window), F.sum(train_demand).over(window)
    )
    forecast_df = joined_df.withColumns(
        {
            "has_history": F.max(in_training & F.col("sales").isNotNull()).over(window),
            "baseline": money_ratio(
                F.sum(train_sales).over(window), F.count(train_sales).over(window)
            ),
            "forecast": level * F.col("demand"),
        }
    )
    return forecast_df.filter(F.col("has_history") & ~in_training).select(
        *keys,
        F.col("calendar_date").alias("forecast_date"),
        or_zero("sales").alias("actual"),
        "baseline",
        "forecast",
    )


def _estimate_demand_pattern(
    daily_df: DataFrame, calendar: Calendar, in_training: Column
) -> DataFrame:
    """Estimate relative `demand` per date as the product of trend, weekday and month factors."""
    calendar_date = F.col("calendar_date")
    counts_df = daily_df.select(F.col("order_date").alias("calendar_date"), "orders")
    demand_df = (
        union_by_name(
            [
                counts_df.filter(calendar.contains(calendar_date)),
                date_spine(daily_df.sparkSession, calendar),
            ]
        )
        .groupBy(calendar_date)
        .agg(F.when(in_training, total("orders")).alias("orders"))
    )

    # Measure growth year over year, so that seasonality is not mistaken for a trend.
    global_window = Window.partitionBy()
    prior_year_orders = F.when(
        in_training, F.lag("orders", YEAR_LAG_DAYS).over(Window.orderBy(calendar_date))
    )
    demand_df = demand_df.withColumn("earlier", prior_year_orders)
    current_orders = F.when(F.col("earlier").isNotNull(), F.col("orders"))
    yearly_growth = _smoothed_ratio(current_orders, F.col("earlier"), global_window)
    years_elapsed = F.datediff(calendar_date, calendar.first_day) / YEAR_LAG_DAYS
    demand_df = demand_df.withColumn("demand", F.pow(yearly_growth, years_elapsed))

    for season_key in (F.weekday(calendar_date), F.month(calendar_date)):
        train_demand = F.when(in_training, F.col("demand"))
        scale = safe_divide(
            F.sum("orders").over(global_window), F.sum(train_demand).over(global_window)
        )
        factor = _smoothed_ratio(
            F.col("orders"), F.col("expected"), Window.partitionBy(season_key)
        )
        demand_df = demand_df.withColumn("expected", train_demand * scale)
        demand_df = demand_df.withColumn("demand", F.col("demand") * factor)
    return demand_df.select(calendar_date, "demand")


def _smoothed_ratio(observed: Column, expected: Column, window: WindowSpec) -> Column:
    numerator, denominator = (
        or_zero(F.sum(x).over(window)) + PRIOR_ORDERS for x in (observed, expected)
    )
    return numerator / denominator


def forecast_errors() -> list[Column]:
    """Return aggregates for `backtest` output: count, mean absolute errors, error ratio, bias."""
    forecast_mae, baseline_mae = (
        F.avg(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "baseline")
    )
    return [
        F.count("actual").alias("forecasts"),
        forecast_mae.alias("forecast_error"),
        baseline_mae.alias("baseline_error"),
        safe_divide(forecast_mae, baseline_mae).alias("error_ratio"),
        (safe_divide(F.sum("forecast"), F.sum("actual")) - 1).alias("forecast_bias"),
    ]
