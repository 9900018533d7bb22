"""Approximate distinct customer counts, quantiles and heavy hitters from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import lenient_model
from salesmart.operators import sketches
from salesmart.operators.aggregates import aggregate_at_levels
from salesmart.operators.frames import explode_rows
from salesmart.operators.periods import GRAINS, WINDOW_CHOICES
from salesmart.session import materialize, output_folder
from salesmart.sources.exports import write_parquet
from salesmart.years import DEFAULT_YEARS, ReportYears

PERCENTILES = (10, 25, 50, 75, 90, 99)
HEAVY_HITTER_MIN_SHARE = 0.0025


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active customers per state and overall, by month, quarter, year and all time.

    Writes one small sketch per state and month. All estimates come from merging these sketches, so
    other rollups can be computed later without rescanning the orders.
    """
    sales = lenient_model(spark, data_dir).sales(location=["state_code"])
    monthly = sketches.customer_sketches(sales, ["state_code", "month_start"])
    folder = output_folder(spark, output_dir, "active-customers")
    return active_customers_from_sketches(
        write_parquet(monthly, folder, "customer_sketches")
    )


def active_customers_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Compute the result of `approx_active_customers` from its stored sketches."""
    starts = {grain: F.trunc("month_start", grain) for grain in GRAINS} | {
        "all": F.lit(None)
    }
    periods = explode_rows(
        {"grain": F.lit(g), "period_start": start} for g, start in starts.items()
    )
    return aggregate_at_levels(
        monthly_sketches.select("*", periods),
        {
            "state": ["state_code", "grain", "period_start"],
            "total": ["grain", "period_start"],
        },
        F.sum("orders").alias("orders"),
        sketches.estimate_distinct_customers(),
    )


def approx_rolling_active_customers(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = WINDOW_CHOICES,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Return order counts and estimated active customers over trailing windows for each day."""
    model = lenient_model(spark, data_dir, years)
    daily = materialize(sketches.customer_sketches(model.orders, ["order_date"]))
    return sketches.estimate_rolling_customers(
        daily, model.calendar_through(daily), lengths
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value quantiles per state and year, to show the spread that a mean omits."""
    sales = lenient_model(spark, data_dir).sales(location=["state_code"])
    return sketches.order_value_quantiles(sales, ["state_code", "year"], percentiles)


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the customers whose estimated share of a year's orders is at least `min_share`."""
    sales = lenient_model(spark, data_dir).sales()
    heavy_hitters = sketches.approx_frequent_values(
        sales, "customer_id", min_share, ["year"]
    )
    return heavy_hitters.toDF("year", "customer_id", "estimated_orders", "year_orders")
