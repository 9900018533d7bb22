"""Sales KPIs for the report's groupings and slicers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, per_thousand, selected_value
from salesmart.functions.labels import trend_title
from salesmart.model import lenient_model, strict_model
from salesmart.operators.aggregates import kpis, kpis_at_levels, sum_columns
from salesmart.operators.calendars import Calendar
from salesmart.operators.frames import explode_literals, single_row_df, union_by_name
from salesmart.operators.periods import (
    WINDOW_CHOICES,
    comparable_months,
    filter_years,
    expand_trailing_windows,
)
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers, Where
from salesmart.years import DEFAULT_YEARS, ReportYears

YEAR_BY_STATE = {
    "year_state": ["year", "state_code"],
    "year": ["year"],
    "state": ["state_code"],
    "total": [],
}
DATE_HIERARCHY = {
    "day": ["year", "quarter", "month_number", "day_of_month"],
    "month": ["year", "quarter", "month_number"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
    "total": [],
}
CUBE_MEASURES = (
    "sales",
    "cost",
    "profit",
    "quantity",
    "orders",
    "active_customers",
    "locations_sold_in",
    "margin",
    "avg_order_value",
    "avg_selling_price",
    "profit_per_unit",
    "avg_line_price",
    "daily_avg_sales",
)

# Slicers for the recurring April-September review of premium products, excluding walk-in sales.
SUMMER_REVIEW = Slicers(
    years=[2022],
    months=range(4, 10),
    states=["XB", "XD", "XF"],
    products=Where("list_price >= 100"),
    customers=Where("customer_id != 'CU-1'"),
)


def headline_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return one row with the ten headline KPIs and a title showing the selected year.

    The title is derived from the selected calendar dates, including dates without sales.
    """
    model = SlicedModel(strict_model(spark, data_dir), slicers)
    title = model.dates().agg(trend_title(selected_value("year", F.lit(None)))).scalar()
    return kpis(model.sales(product=["unit_cost"])).select(title.alias("title"), "*")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, profit, price and reach measures by year and state."""
    sales = lenient_model(spark, data_dir).sales(
        product=["unit_cost"], location=["state_code"]
    )
    return kpis_at_levels(sales, YEAR_BY_STATE, CUBE_MEASURES)


def date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by day, month, quarter, year and grand total for a drill-down chart."""
    sales = lenient_model(spark, data_dir).sales(product=["unit_cost"])
    return kpis_at_levels(
        sales, DATE_HIERARCHY, ["sales", "profit", "orders", "active_customers"]
    )


def last_n_days_kpis(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = WINDOW_CHOICES
) -> DataFrame:
    """Compute KPIs per state over trailing N-day windows ending on the latest order date."""
    model = lenient_model(spark, data_dir)
    windows = expand_trailing_windows(
        model.sales(location=["state_code"]), model.calendar.last_day, lengths
    )
    measures = ["sales", "quantity", "orders", "active_customers", "avg_order_value"]
    return kpis(windows, ["days", "state_code", "window_start"], measures)


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = SUMMER_REVIEW,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Compute sales, budget and time intelligence measures per selected state and month.

    Slicers default to the summer review. Prior-year and year-to-date sales include dates outside
    the selection but respect all other slicers. Of the dimension filters, only location affects
    budget and population. The current year ends on the latest order date: its last month has a
    prorated budget and is compared with the same days of the prior year. The result has a `year`
    column unless exactly one year is selected.
    """
    model = SlicedModel(strict_model(spark, data_dir, years), slicers)
    selected_years = set(
        model.calendar.years if slicers.years is None else slicers.years
    )
    calendar = model.calendar_of(selected_years)
    prior_year_start = calendar.start.replace(year=calendar.start.year - 1)
    monthly = _state_months(model, replace(calendar, start=prior_year_start))

    same_month_window, ytd_window = (
        Window.partitionBy("state_code", date_part("month_start")).orderBy(
            "month_start"
        )
        for date_part in (F.month, F.year)
    )
    time_measures = {
        "py_sales": F.lag("comparable").over(same_month_window),
        "ytd_sales": F.sum("sales").over(ytd_window),
    }
    # There is one weight per selected month, so the inner join also filters to those months.
    weights = F.broadcast(model.budget.weights(calendar))
    selected = monthly.withColumns(time_measures).join(weights, "month_start")
    return selected.select(
        "state_code",
        *([] if slicers.years is not None and len(selected_years) == 1 else ["year"]),
        "month_number",
        "sales",
        money_ratio("sales", F.sum("sales").over(Window.partitionBy())).alias("share"),
        *time_measures,
        (F.col("annual_budget") * F.col("weight")).alias("budget"),
        per_thousand("sales", "population").alias("sales_per_1k"),
    )


def _state_months(model: SlicedModel, calendar: Calendar) -> DataFrame:
    """Return sales, population and budget for every selected state and calendar month."""
    locations = model.master("location").join(
        model.budget.per_location(), "location_id", "left"
    )
    state_dfs = [locations.select("state_code", "population", "annual_budget")]
    if isinstance(model.slicers.states, Collection):
        selected_states = explode_literals(model.slicers.states).alias("state_code")
        state_dfs.append(single_row_df(locations.sparkSession).select(selected_states))
    state_aggs = [F.sum(name).alias(name) for name in ("population", "annual_budget")]
    state_totals = union_by_name(state_dfs).groupBy("state_code").agg(*state_aggs)
    sales = filter_years(
        model.sales_of_all_dates(location=["state_code"]), calendar.years
    )
    monthly_sales = comparable_months(sales, ["state_code"], calendar)
    combined = union_by_name(
        [monthly_sales, state_totals.withColumn("month_start", calendar.each("month"))]
    )
    return combined.groupBy("state_code", "month_start").agg(
        *sum_columns(["sales", "comparable"]), *state_aggs
    )
