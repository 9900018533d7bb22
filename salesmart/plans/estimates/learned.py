"""Models trained on order data: expected sales per city, a daily forecast and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.arithmetic import money_ratio, safe_divide
from salesmart.model import lenient_model, strict_model
from salesmart.operators.aggregates import aggregate_at_levels, kpis, sales_by
from salesmart.operators.forecasting import backtest, forecast_errors
from salesmart.operators.geography import STATE_AND_TOTAL, with_location_sales
from salesmart.operators.segments import assign_segments, describe_segments
from salesmart.operators.statistics import fit_power_law
from salesmart.session import materialize, output_folder
from salesmart.sources.exports import write_parquet
from salesmart.years import DEFAULT_YEARS, ReportYears


def location_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's expected sales from population and income, and its attainment."""
    model = strict_model(spark, data_dir)
    cities = model.master("location").filter("population > 0 AND median_income > 0")
    city_sales = with_location_sales(cities, sales_by(model.sales(), "location_id"))
    samples = city_sales.selectExpr(
        "location_id", "sales", "population", "median_income AS income"
    )
    return fit_power_law(materialize(samples), "sales", "population", "income").select(
        "location_id",
        "sales",
        "in_training",
        "expected_sales",
        safe_divide("sales", "expected_sales").alias("attainment"),
        "population_coef",
        "income_coef",
    )


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 90,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Backtest a daily sales forecast per state, holding out the last `horizon` days.

    Writes predictions and actuals to `forecast`, and the model and baseline errors per state to
    `held_out_error`.
    """
    model = lenient_model(spark, data_dir, years)
    sales = model.sales(location=["state_code"])
    daily_sales = materialize(
        kpis(sales, ["state_code", "order_date"], ["sales", "orders"])
    )
    forecast = backtest(
        daily_sales, ["state_code"], model.calendar_through(daily_sales), horizon
    )

    folder = output_folder(spark, output_dir, "forecast")
    stored_forecast = write_parquet(forecast, folder, "forecast")
    errors = aggregate_at_levels(stored_forecast, STATE_AND_TOTAL, *forecast_errors())
    write_parquet(errors, folder, "held_out_error")
    return stored_forecast


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment customers with positive sales by their sales, order count and margin.

    Writes the segment assignments to `customers` and each segment's size and centroid to
    `segments`.
    """
    sales = strict_model(spark, data_dir).sales(product=["unit_cost"])
    totals = kpis(sales, ["customer_id"], ["sales", "orders", "costed_profit"]).filter(
        "sales > 0"
    )
    customers = totals.withColumn("margin", money_ratio("costed_profit", "sales"))
    segmented = assign_segments(customers.drop("costed_profit"), segments)

    folder = output_folder(spark, output_dir, "segments")
    stored_customers = write_parquet(segmented, folder, "customers")
    write_parquet(describe_segments(stored_customers), folder, "segments")
    return stored_customers
