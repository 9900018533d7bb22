"""Combine all answer sheet sections into one table with question numbers and formatted values."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.formatting import (
    dollars,
    fixed,
    grouped,
    percent,
    signed_percent,
)
from salesmart.operators.frames import explode_rows, single_row_df, union_by_name
from salesmart.plans.reporting import sections
from salesmart.plans.reporting.totals import ReportTotals
from salesmart.session import materialize, run_concurrently

VALUE_FORMATTERS: dict[str, Callable[[str], Column]] = {
    "dollars": dollars,
    "count": grouped,
    "percent": percent,
    "change": signed_percent,
    "coefficient": partial(fixed, places=2),
}


class Question(NamedTuple):
    """Section, question number, heading and value format for an answer sheet item."""

    section: str
    item: str
    question: int | None
    heading: str
    style: str | None


# Numbered management questions. Seasonality items have no question number.
QUESTIONS = (
    Question("business", "sales", 1, "Revenue", "dollars"),
    Question("business", "profit", 2, "Profit", "dollars"),
    Question("business", "margin", 3, "Margin", "percent"),
    Question(
        "business", "sales_growth", 4, "Full-year sales against the base year", "change"
    ),
    Question(
        "business",
        "orders_growth",
        4,
        "Full-year orders against the base year",
        "change",
    ),
    Question(
        "business",
        "ytd_growth",
        4,
        "This year so far against the same days of",
        "change",
    ),
    Question("business", "year_sales", 5, "Sales of each year", "dollars"),
    Question("business", "year_orders", 5, "Orders of each year", "count"),
    Question("products", "top_sales", 6, "Best-selling products", "dollars"),
    Question("products", "top_profit", 7, "Most profitable products", "dollars"),
    Question("products", "lowest_margin", 8, "Thinnest margins", "percent"),
    Question(
        "products",
        "high_sales_low_margin",
        8,
        "Strong sellers on a thin margin",
        "percent",
    ),
    Question("products", "top_quantity", 9, "Most units sold", "count"),
    Question("products", "pareto_count", 9, "Products that make 80% of sales", "count"),
    Question("products", "product_count", 9, "Products sold", "count"),
    Question("products", "top10_share", 9, "Share of the ten best products", "percent"),
    Question("customers", "top_sales", 10, "Largest customers", "dollars"),
    Question(
        "customers", "top10_share", 11, "Share of the ten largest customers", "percent"
    ),
    Question("customers", "customer_count", 11, "Active customers", "count"),
    Question("customers", "top_profit", 12, "Most profitable customers", "dollars"),
    Question("customers", "most_orders", 12, "Most frequent customer", "count"),
    Question("team", "top_sales", 13, "Leading salesperson", "dollars"),
    Question("team", "top_profit", 14, "Most profitable salespeople", "dollars"),
    Question("team", "most_orders", 15, "Busiest salespeople", "count"),
    Question("team", "improvers", 15, "Highest growth", "change"),
    Question("team", "decliners", 15, "Lowest growth", "change"),
    Question("geography", "states", 16, "States served", None),
    Question("geography", "top_counties", 16, "Leading counties", "dollars"),
    Question("geography", "lowest_locations", 17, "Weakest cities", "dollars"),
    Question(
        "geography",
        "underpenetrated",
        18,
        "Weakest big cities, per 1,000 people",
        "dollars",
    ),
    Question(
        "geography",
        "population_correlation",
        18,
        "Sales against population",
        "coefficient",
    ),
    Question("budget", "achievement", 19, "Budget achieved", "percent"),
    Question("budget", "locations_above", 20, "Locations on or over budget", "count"),
    Question("budget", "locations_below", 21, "Locations under budget", "count"),
    Question(
        "budget",
        "locations_no_budget",
        21,
        "Locations selling without a budget",
        "count",
    ),
    Question("budget", "min_achievement", 21, "Lowest achievement", "percent"),
    Question(
        "budget", "largest_variance", 22, "Months furthest from budget", "dollars"
    ),
    Question("seasonality", "best_months", None, "Strongest months", "dollars"),
    Question("seasonality", "weakest_months", None, "Weakest months", "dollars"),
    Question("seasonality", "quarters", None, "Sales of each quarter", "dollars"),
    Question("seasonality", "biggest_days", None, "Strongest days", "dollars"),
)


def _business(totals: ReportTotals) -> DataFrame:
    position = (
        F.row_number().over(Window.partitionBy("item").orderBy("year")).cast("long")
    )
    columns = {"position": position, "label": F.col("year").cast("string")}
    return sections.business(totals).withColumns(columns)


def _budget(totals: ReportTotals) -> DataFrame:
    return sections.budget(totals).withColumn(
        "label", F.col("month_number").cast("string")
    )


def _seasonality(totals: ReportTotals) -> DataFrame:
    return sections.seasonality(totals).withColumn(
        "value", F.col("sales").cast("double")
    )


SECTIONS = {
    "business": _business,
    "products": sections.products,
    "customers": sections.customers,
    "team": sections.team,
    "geography": sections.geography,
    "budget": _budget,
    "seasonality": _seasonality,
}


def answer_sheet(totals: ReportTotals) -> DataFrame:
    """Return one row per metric or list entry, keyed by `section`, `item` and `position`.

    `detail` holds sales for high-sales, low-margin products and population for underpenetrated
    cities.
    """
    spark = totals.days().sparkSession

    def build(name: str) -> DataFrame:
        return materialize(SECTIONS[name](totals).withColumn("section", F.lit(name)))

    answers = union_by_name(
        run_concurrently(spark, (partial(build, name) for name in SECTIONS))
    )
    questions = single_row_df(spark).select(
        explode_rows(
            {name: F.lit(value) for name, value in q._asdict().items()}
            for q in QUESTIONS
        )
    )
    display = F.coalesce(
        *(
            F.when(F.col("style") == name, fmt("value"))
            for name, fmt in VALUE_FORMATTERS.items()
        )
    )
    return answers.join(F.broadcast(questions), ["section", "item"], "left").select(
        "section",
        F.col("question").cast("long"),
        "heading",
        *sections.ANSWER_COLUMNS,
        display.alias("display"),
        "detail",
    )
