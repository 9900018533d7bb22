"""Entry points for the full management answer sheet and its individual sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.formatting import (
    annotate_label,
    day_label,
    dollars,
    concat_ordered,
)
from salesmart.functions.measures import aggregate
from salesmart.model import strict_model
from salesmart.operators.aggregates import aggregate_at_levels
from salesmart.operators.ranking import first_k_per_group
from salesmart.plans.reporting import sections
from salesmart.plans.reporting.answer_sheet import answer_sheet
from salesmart.plans.reporting.totals import GRAIN_KEYS, read_totals
from salesmart.schemas import DIMENSION_KEYS
from salesmart.session import output_folder
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers
from salesmart.sources.exports import write_parquet
from salesmart.years import DEFAULT_YEARS, ReportYears


def management_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 1 to 22 and seasonality in one scan of the orders and write to Parquet."""
    sheet = answer_sheet(read_totals(spark, data_dir, years, slicers, *GRAIN_KEYS))
    return write_parquet(
        sheet, output_folder(spark, output_dir, "answers"), "management_answers"
    )


def answers_business(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 1 to 5: revenue, profit, margin, growth and yearly totals."""
    return sections.business(read_totals(spark, data_dir, years, slicers, "day"))


def answers_products(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 6 to 9: top products, low margins, units sold and sales concentration."""
    totals = read_totals(spark, data_dir, years, slicers, "product")
    return sections.products(totals).drop("detail")


def answers_customers(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 10 to 12: top customers and customer concentration."""
    return sections.customers(read_totals(spark, data_dir, years, slicers, "customer"))


def answers_team(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 13 to 15: top salespeople and those with the highest and lowest growth."""
    return sections.team(read_totals(spark, data_dir, years, slicers, "salesperson"))


def answers_geography(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 16 to 18: states, top counties, and low-sales and underpenetrated cities."""
    totals = read_totals(spark, data_dir, years, slicers, "location", costs=False)
    return sections.geography(totals).drop("detail")


def answers_budget(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Answer questions 19 to 22: overall and per-location achievement and top monthly variances."""
    totals = read_totals(
        spark, data_dir, years, slicers, "day", "location", costs=False
    )
    return sections.budget(totals)


def answers_seasonality(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return sales for the top and bottom months, each quarter and the top days."""
    return sections.seasonality(
        read_totals(spark, data_dir, years, slicers, "day", costs=False)
    )


def answers_strategic(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return a single row of metrics on business strengths and risks."""
    return sections.strategic(
        read_totals(spark, data_dir, years, slicers, *DIMENSION_KEYS)
    )


def location_answer_lines(
    spark: SparkSession,
    data_dir: str,
    products: int = 10,
    days: int = 3,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return each location's revenue, top products and top sales days as formatted strings."""
    model = SlicedModel(strict_model(spark, data_dir), slicers)
    levels = {
        "revenue": ["location_id"],
        "top_products": ["location_id", "product_id"],
        "biggest_days": ["location_id", "order_date"],
    }
    totals = aggregate_at_levels(model.sales(), levels, aggregate("sales"))
    sort_order = (F.desc("sales"), "product_id", "order_date")
    ranked = first_k_per_group(
        totals, ["location_id", "level"], max(products, days), *sort_order
    )
    limit = F.when(F.col("level") == "biggest_days", days).otherwise(products)
    product_lookup = model.dimension("product").spread("location_id")
    ranked = product_lookup.join(
        ranked.filter(F.col("position") <= limit), "product_name"
    )

    label = F.coalesce("product_name", "product_id", day_label("order_date"))
    text = F.coalesce(annotate_label(label, dollars("sales")), dollars("sales"))
    return ranked.groupBy("location_id").agg(
        *(
            concat_ordered(F.when(F.col("level") == n, text), "position").alias(n)
            for n in levels
        )
    )
