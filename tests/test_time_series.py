"""Tests for time series windows, covering date gaps, leap days and exact thresholds."""

from __future__ import annotations

from datetime import date

from salesmart.operators import periods, trends
from salesmart.operators.calendars import Calendar, date_spine
from tests.support.tables import collect_sorted_rows


def daily(spark, sales_by_day):
    values = ", ".join(
        f"(DATE '{day}', {sales})" for day, sales in sales_by_day.items()
    )
    return spark.sql(
        f"SELECT *, sales AS line_sales FROM VALUES {values} AS t(order_date, sales)"
    )


def test_date_spine_is_empty_when_end_precedes_start(spark):
    assert date_spine(spark, Calendar(date(2021, 1, 1), date(2020, 12, 30))).isEmpty()


def test_spike_requires_more_than_twice_the_mean(spark):
    sales_at_threshold = {"2022-01-01": 1, "2022-01-02": 1, "2022-01-03": 4}
    assert (
        trends.flag_spikes(daily(spark, sales_at_threshold))
        .filter("is_spike")
        .isEmpty()
    )
    above_threshold_df = trends.flag_spikes(
        daily(spark, sales_at_threshold | {"2022-01-03": 5})
    )
    assert collect_sorted_rows(above_threshold_df.filter("is_spike"), "ratio") == [
        (15 / 7,)
    ]


def test_row_windows_ignore_gaps_and_calendar_windows_do_not(spark):
    daily_df = daily(spark, {"2022-01-01": 10, "2022-01-31": 30})
    assert collect_sorted_rows(
        daily_df.select(trends.moving_avg_rows("order_date", 2))
    ) == [(None,), (20.0,)]
    moving_avg_df = trends.moving_avg_days(
        daily_df, [], Calendar(date(2022, 1, 1), date(2022, 1, 31)), 30
    )
    assert [
        mean
        for _, mean in collect_sorted_rows(moving_avg_df, "calendar_date", "moving_avg")
    ] == [10] * 30 + [30]


def test_prior_period_counts_leap_day_once(spark):
    orders_df = daily(spark, {"2024-02-28": 1, "2024-02-29": 10, "2024-03-01": 100})
    monthly_df = periods.comparable_months(
        orders_df, [], Calendar(date(2024, 1, 1), date(2025, 2, 28))
    )
    yoy_df = periods.with_yoy_change(
        periods.compare_to_prior_year(monthly_df, [], ["quarter"])
    )
    assert collect_sorted_rows(
        yoy_df, "period_start", "cy_sales", "py_sales", "growth"
    ) == [
        (date(2024, 1, 1), 111, None, None),
        (date(2025, 1, 1), None, 11, -1.0),
    ]


def test_prior_ytd_aligns_dates_across_leap_day(spark):
    daily_df = daily(spark, {"2023-02-28": 1, "2023-03-01": 10, "2024-02-29": 100})
    totals_df = periods.to_date_totals(
        daily_df, [], Calendar(date(2023, 1, 1), date(2025, 3, 1))
    )
    prior_ytd = {
        str(day): ytd
        for day, ytd in collect_sorted_rows(totals_df, "calendar_date", "py_ytd_sales")
    }
    expected = {"2023-12-31": None, "2024-02-29": 1, "2024-03-01": 11}
    expected |= {"2025-02-28": 0, "2025-03-01": 100}
    assert {day: prior_ytd[day] for day in expected} == expected
