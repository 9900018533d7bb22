"""Datasets for the seven dashboard pages, each computed from `ReportTotals`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import formatting
from salesmart.functions.arithmetic import (
    correlation,
    money_ratio,
    or_zero,
    per_thousand,
    safe_divide,
    total,
)
from salesmart.functions.dates import in_years
from salesmart.operators import ranking
from salesmart.operators.aggregates import aggregate_by_period, sum_columns
from salesmart.operators.budget import with_achievement
from salesmart.operators.frames import explode_rows, combine_single_rows, union_by_name
from salesmart.operators.ordering import median
from salesmart.operators.periods import filter_like_for_like, year_growth
from salesmart.operators.trends import flag_spikes, moving_avg_rows, running_total
from salesmart.plans.reporting.totals import ReportTotals, with_costed_margin

# Display formatter for each KPI card on the executive page.
CARD_FORMATTERS = {
    "sales": formatting.millions,
    "profit": formatting.millions,
    "margin": formatting.percent,
    "orders": formatting.grouped,
    "quantity": formatting.grouped,
    "avg_order_value": formatting.dollars,
    "budget_achievement": partial(formatting.percent, places=0),
    "ytd_growth": formatting.signed_percent,
}


def _in_top(k: int) -> Column:
    return (F.col("position") <= k).alias(f"in_top{k}")


def _in_bottom(k: int) -> Column:
    return (F.col("position") > F.col("members") - k).alias(f"in_bottom{k}")


def executive_cards(totals: ReportTotals) -> DataFrame:
    """Return the eight headline KPIs with numeric and formatted values."""
    days, years = totals.days(), totals.years
    metrics = combine_single_rows(
        days.agg(
            *sum_columns(["sales", "profit", "orders", "quantity"]),
            money_ratio(total("profit"), total("sales")).alias("margin"),
            money_ratio(total("sales"), total("orders")).alias("avg_order_value"),
        ),
        totals.budget_by_month().agg(
            safe_divide(total("actual"), total("budget")).alias("budget_achievement")
        ),
        filter_like_for_like(totals.days_of_any_year()).agg(
            year_growth("sales", years.current, years.last).alias("ytd_growth")
        ),
    )
    return metrics.select(
        explode_rows(
            {
                "card": F.lit(name),
                "value": F.col(name).cast("double"),
                "display": fmt(name),
            }
            for name, fmt in CARD_FORMATTERS.items()
        )
    )


def executive_charts(totals: ReportTotals) -> DataFrame:
    """Return sales and margin by month, by year and for the top ten products and counties.

    Monthly rows include a three-month moving average.
    """
    measures = ("sales", "costed_profit")
    months = ranking.with_position(
        aggregate_by_period(totals.days(), "month_start", measures), "month_start"
    )
    months = months.withColumn("moving_avg", moving_avg_rows("month_start", 3))
    years = ranking.with_position(
        aggregate_by_period(totals.days(), "year", measures), "year"
    )
    products = ranking.top_k(totals.members("product"), "sales", "product_id", 10)
    counties = ranking.top_k(totals.counties(*measures), "sales", "county", 10)
    charts = {
        "months": (months, formatting.month_label("month_start")),
        "years": (years, F.lpad(F.col("year").cast("string"), 4, "0")),
        "top_products": (products, F.col("product_id")),
        "top_counties": (counties, F.col("county")),
    }
    points = union_by_name(
        chart.withColumns({"dataset": F.lit(name), "label": label})
        for name, (chart, label) in charts.items()
    )
    return with_costed_margin(points).select(
        "dataset", "position", "label", "sales", "margin", "moving_avg"
    )


def trends(totals: ReportTotals) -> DataFrame:
    """Return each day with sales, its moving average, running and period totals and spike flag."""
    month_sales, quarter_sales = (
        F.sum("sales").over(Window.partitionBy(F.trunc("order_date", period)))
        for period in ("month", "quarter")
    )
    return flag_spikes(totals.days()).select(
        "order_date",
        "sales",
        moving_avg_rows("order_date", 30).alias("avg_30"),
        running_total("order_date").alias("running_total"),
        "is_spike",
        month_sales.alias("month_sales"),
        F.when(in_years("order_date", totals.whole_years), quarter_sales).alias(
            "quarter_sales"
        ),
    )


def products(totals: ReportTotals) -> DataFrame:
    """Return KPIs and Pareto metrics per product, with bottom-ten and review flags.

    `needs_review` flags the top ten sellers with above-median sales and below-median margin.
    """
    ranked = totals.ranked("product")
    median_margin = median(totals.members("product"), "margin", "product_id")
    review_candidates = ranking.high_sales_low_margin(ranked, median_margin)
    review_list = ranking.top_k(review_candidates, "sales", "product_id", 10)
    return totals.described(ranked, "product", "product_name").select(
        "product_id",
        "product_name",
        "sales",
        "profit",
        "quantity",
        "orders",
        "margin",
        "share",
        "sales_rank",
        "position",
        "cum_share",
        ranking.is_in_ranked_list("product_id", review_list).alias("needs_review"),
        _in_bottom(10),
    )


def customers(totals: ReportTotals) -> DataFrame:
    """Return KPIs, sales share and rank per customer, plus the top ten's combined share."""
    return totals.described(
        totals.ranked("customer"), "customer", "customer_label"
    ).select(
        "customer_id",
        "customer_label",
        "sales",
        "profit",
        "quantity",
        "orders",
        "margin",
        "share",
        "sales_rank",
        _in_top(10),
        ranking.top_k_share(totals.members("customer"), 10).alias("top10_share"),
    )


def team(totals: ReportTotals) -> DataFrame:
    """Return KPIs, rank and growth between complete years for each salesperson."""
    return totals.described(
        totals.ranked("salesperson"), "salesperson", "salesperson_name"
    ).select(
        "salesperson_id",
        "salesperson_name",
        "sales",
        "profit",
        "orders",
        "margin",
        "share",
        "sales_rank",
        _in_top(15),
        *totals.year_columns,
        "growth",
    )


def territory(totals: ReportTotals) -> DataFrame:
    """Return coordinates and KPIs for cities with sales, plus the sales-population correlation."""
    attributes = ("city", "latitude", "longitude", "population")
    locations = totals.described(totals.members("location"), "location", "population")
    return totals.described(totals.ranked("location"), "location", *attributes).select(
        "location_id",
        *attributes,
        "sales",
        "margin",
        per_thousand("sales", "population").alias("sales_per_1k"),
        "sales_rank",
        _in_top(15),
        _in_bottom(10),
        locations.agg(correlation("sales", "population"))
        .scalar()
        .alias("population_corr"),
    )


def budget(totals: ReportTotals) -> DataFrame:
    """Return actual vs. budget by location, by month and in total.

    The 15 locations with the lowest budget achievement are flagged.
    """
    by_location = totals.budget_by_location()
    by_month = totals.budget_by_month()
    lowest = ranking.bottom_k(by_location, "achievement", "location_id", 15)
    locations = totals.described(by_location, "location", "city")
    locations = locations.withColumn(
        "is_lowest", ranking.is_in_ranked_list("location_id", lowest)
    )
    datasets = {
        "location": (locations, F.col("location_id")),
        "month": (by_month, formatting.month_label("month_start")),
        "total": (
            with_achievement(by_month.agg(*sum_columns(["actual", "budget"]))),
            F.lit("all"),
        ),
    }
    combined = union_by_name(
        df.withColumns({"dataset": F.lit(name), "label": label})
        for name, (df, label) in datasets.items()
    )
    return combined.select(
        "dataset",
        "label",
        "city",
        "actual",
        or_zero("budget").alias("budget"),
        "achievement",
        F.coalesce("is_lowest", F.lit(False)).alias("in_lowest15"),
    )


DATASETS = {
    "executive_cards": executive_cards,
    "executive_charts": executive_charts,
    "trends": trends,
    "products": products,
    "customers": customers,
    "team": team,
    "territory": territory,
    "budget": budget,
}
