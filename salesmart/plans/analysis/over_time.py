"""Sales time series: year-over-year comparisons, running totals, moving averages and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import growth_rate, total
from salesmart.functions.dates import date_literal
from salesmart.model import SalesModel, lenient_model, strict_model
from salesmart.operators import periods, trends
from salesmart.operators.aggregates import sales_by
from salesmart.operators.joins import attach_attributes, nullify_unknown_ids
from salesmart.session import materialize
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers
from salesmart.years import DEFAULT_YEARS, ReportYears


def customer_year_pivot(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Pivot customer sales by year and add growth between the complete years."""
    model = strict_model(spark, data_dir)
    pivoted = periods.pivot_years(
        model.sales(), ["customer_id"], [*years.complete, years.current]
    )
    pivoted = periods.with_yearly_growth(pivoted, years.last, years.base)
    labelled = attach_attributes(pivoted, model.dimension("customer"), "customer_label")
    return labelled.select("customer_id", "customer_label", *pivoted.columns[1:])


def monthly_sales_by_year(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Pivot monthly sales by year for a year-over-year chart."""
    sales = strict_model(spark, data_dir).sales()
    sales = sales.withColumn("month_short", F.date_format("order_date", "MMM"))
    keys = ["month_number", "month_short"]
    pivoted = periods.pivot_years(sales, keys, [*years.complete, years.current])
    return periods.with_yearly_growth(pivoted, years.last, years.base)


def like_for_like_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's latest year-to-date sales with the same period in the prior two years."""
    model = strict_model(spark, data_dir)
    cutoff = date_literal(model.last_sale_date())
    years_ago = F.year(cutoff) - F.col("year")
    year_offsets = {"sales_now": 0, "sales_1y_ago": 1, "sales_2y_ago": 2}
    ytd_sales = (
        periods.filter_year_to_date(model.sales(), cutoff)
        .filter(years_ago.isin(list(year_offsets.values())))
        .groupBy("location_id", cutoff.alias("cutoff_date"))
        .agg(
            *(
                total("line_sales", years_ago == n).alias(name)
                for name, n in year_offsets.items()
            )
        )
    )
    return ytd_sales.withColumns(
        {
            "growth_1y": growth_rate("sales_now", "sales_1y_ago"),
            "growth_2y": growth_rate("sales_now", "sales_2y_ago"),
        }
    )


def prior_year_sales(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compare product sales per selected month, quarter and year with the same prior-year dates."""
    model = SlicedModel(lenient_model(spark, data_dir, years), slicers)
    monthly = periods.comparable_months(
        model.orders_of_all_dates, ["product_id"], model.calendar
    )
    report_months = {
        "sales": F.col("month_start"),
        "comparable": F.add_months("month_start", 12),
    }
    monthly = monthly.withColumns(
        {
            name: F.when(slicers.selects(month), F.col(name))
            for name, month in report_months.items()
        }
    )
    monthly = nullify_unknown_ids(
        monthly, model.dimension("product").spread("month_start")
    )
    return periods.with_yoy_change(
        periods.compare_to_prior_year(monthly, ["product_id"])
    )


def to_date_sales(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Compute month-to-date, year-to-date and cumulative sales per state and calendar day."""
    model = lenient_model(spark, data_dir, years)
    daily = _daily_by_region(model, "state_code")
    return periods.to_date_totals(daily, ["state_code"], model.calendar_through(daily))


def moving_avg_30_days(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Average each county's daily sales over the trailing 30 days, ignoring days without sales."""
    model = lenient_model(spark, data_dir, years)
    daily = _daily_by_region(model, "county")
    return trends.moving_avg_days(daily, ["county"], model.calendar_through(daily), 30)


def moving_avg_3_months_daily(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Compute each location's trailing 3-month average sales per selling day at every month end."""
    model = lenient_model(spark, data_dir, years)
    return trends.moving_avg_months(
        _daily_by_location(model), ["location_id"], model.calendar, 3
    )


def location_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a location's sales exceeded twice that year's average per selling day."""
    daily = _daily_by_location(lenient_model(spark, data_dir))
    flagged = trends.flag_spikes(daily, ["location_id", F.year("order_date")])
    return flagged.filter("is_spike").drop("is_spike")


def _daily_by_region(model: SalesModel, region_col: str) -> DataFrame:
    return materialize(
        sales_by(model.sales(location=[region_col]), region_col, "order_date")
    )


def _daily_by_location(model: SalesModel) -> DataFrame:
    orders = nullify_unknown_ids(model.orders, model.dimension("location"))
    return sales_by(orders, "location_id", "order_date")
