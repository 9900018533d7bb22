"""Entry points for individual dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import labels
from salesmart.functions.arithmetic import growth_rate, money_ratio
from salesmart.model import lenient_model, strict_model
from salesmart.operators.aggregates import (
    aggregate_at_levels,
    kpis,
    member_profiles,
    sales_by,
)
from salesmart.operators.frames import explode_rows
from salesmart.operators.statistics import HISTOGRAM_BINS, sales_histogram
from salesmart.plans.reporting import pages
from salesmart.plans.reporting.totals import read_totals
from salesmart.session import materialize
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers
from salesmart.years import DEFAULT_YEARS, ReportYears


def dashboard_executive_cards(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the executive page's eight KPI cards with numeric and formatted values."""
    return pages.executive_cards(read_totals(spark, data_dir, years, slicers, "day"))


def dashboard_executive_charts(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the executive charts: monthly and yearly sales, top products and top counties."""
    totals = read_totals(spark, data_dir, years, slicers, "day", "product", "location")
    return pages.executive_charts(totals)


def dashboard_trends(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the trend page: daily sales with moving average, running total and spike flags."""
    return pages.trends(
        read_totals(spark, data_dir, years, slicers, "day", costs=False)
    )


def dashboard_products(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the product page: profitability, Pareto curve, and review and bottom-ten flags."""
    return pages.products(read_totals(spark, data_dir, years, slicers, "product"))


def dashboard_customers(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the customer page: KPIs, sales share and rank per customer."""
    return pages.customers(read_totals(spark, data_dir, years, slicers, "customer"))


def dashboard_team(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the team page: KPIs, rank and growth per salesperson."""
    return pages.team(read_totals(spark, data_dir, years, slicers, "salesperson"))


def dashboard_territory(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the territory page: city coordinates and sales per 1,000 residents."""
    return pages.territory(read_totals(spark, data_dir, years, slicers, "location"))


def dashboard_budget(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Build the budget page: actual vs. budget by location and by month for complete years."""
    totals = read_totals(
        spark, data_dir, years, slicers, "day", "location", costs=False
    )
    return pages.budget(totals)


def customer_sales_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = HISTOGRAM_BINS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute a histogram of sales per customer using equal-width bins."""
    sales = SlicedModel(strict_model(spark, data_dir), slicers).sales()
    customer_sales = materialize(sales_by(sales, "customer_id"))
    return sales_histogram(customer_sales, bins).withColumnRenamed(
        "members", "customers"
    )


def drill_through_profiles(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return KPIs and a monthly sparkline for each member of the four dimensions."""
    model = SlicedModel(strict_model(spark, data_dir), slicers)
    keys = ["dimension", "member_id"]
    profiles = member_profiles(model.sales(product=["unit_cost"])).join(
        model.members(), keys
    )
    return profiles.select(
        *keys, "member_name", "sales", "profit", "margin", "orders", "sparkline"
    )


def kpi_card_labels(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Return the KPI card title, colours and growth arrow for each state, per year and overall.

    Growth is measured against the same dates in the prior year, so a partial year is comparable.
    """
    sales = lenient_model(spark, data_dir).sales(
        product=["unit_cost"], location=["state_code"]
    )
    day = F.col("order_date")
    in_calendar = sales.filter(day >= F.lit(years.calendar_start))
    daily = materialize(kpis(in_calendar, ["state_code", day], ["sales", "profit"]))

    prior_year_cutoff = F.add_months(daily.agg(F.max(day)).scalar(), -12)
    comparable = daily.withColumn(
        "prior", F.when(day <= prior_year_cutoff, F.col("sales"))
    )
    year = F.year(day).cast("long")
    comparison_periods = explode_rows(
        [
            {"year": year, "is_prior": F.lit(False)},
            {"year": year + 1, "is_prior": F.lit(True)},
        ]
    )
    revenue, profit = (
        F.sum(F.when(~F.col("is_prior"), F.col(m))) for m in ("sales", "profit")
    )
    cards = aggregate_at_levels(
        comparable.select("*", comparison_periods),
        {"year": ["state_code", "year"], "all": ["state_code"]},
        revenue.alias("sales"),
        growth_rate(revenue, F.sum(F.when(F.col("is_prior"), F.col("prior")))).alias(
            "growth"
        ),
        money_ratio(profit, revenue).alias("margin"),
    )
    return cards.filter(F.col("sales").isNotNull()).select(
        "state_code",
        "year",
        labels.trend_title("year").alias("title"),
        labels.growth_colour("growth").alias("growth_colour"),
        labels.margin_colour("margin").alias("margin_colour"),
        labels.kpi_arrow("growth").alias("arrow"),
    )
