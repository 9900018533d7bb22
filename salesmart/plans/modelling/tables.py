"""Sales fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import lenient_model, strict_model
from salesmart.operators.calendars import with_date_attributes, date_spine
from salesmart.operators.joins import lookup_with_unmatched_count
from salesmart.operators.ordering import number_rows
from salesmart.operators.orders import deduplicate_for_lookup, with_line_profit
from salesmart.schemas import DIMENSION_NAME_COLUMNS, ORDER_COLUMNS
from salesmart.years import DEFAULT_YEARS, ReportYears

# Greater than any numeric sort key, since those have at most 18 digits.
MAX_SORT_SENTINEL = 10**18


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict sales fact with attributes from all four dimensions, cost and profit."""
    sales = strict_model(spark, data_dir).sales(
        product=["product_name", "unit_cost"],
        location=["city", "county", "state_code"],
        salesperson=["salesperson_name"],
        customer=["customer_label"],
    )
    return sales.select(
        *ORDER_COLUMNS,
        "product_name",
        "city",
        "county",
        "state_code",
        "salesperson_name",
        "customer_label",
        "line_sales",
        "total_cost",
        F.col("line_profit").alias("profit"),
        "year",
        "quarter",
        "month_number",
        "month_start",
    )


def orders_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lenient sales fact: all usable orders with any matching dimension attributes."""
    model = lenient_model(spark, data_dir)
    name_cols = list(DIMENSION_NAME_COLUMNS.values())
    lookup_cols = [*name_cols, "unit_cost"]
    deduped = deduplicate_for_lookup(model.entries, model.dimensions, lookup_cols)
    orders = with_line_profit(
        lookup_with_unmatched_count(deduped, model.dimensions, lookup_cols)
    )
    return orders.select(
        "order_id",
        "row_id",
        "order_date",
        "line_sales",
        "total_cost",
        *name_cols,
        "unmatched_ids",
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with unit margin and numeric sort position."""
    products = strict_model(spark, data_dir).master("product")
    sort_key = F.coalesce("product_sort", F.lit(MAX_SORT_SENTINEL))
    return number_rows(products, -sort_key, "product_id")


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension with the model's column names and a population tier."""
    return strict_model(spark, data_dir).master("location")


def date_dimension(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Return all dates up to the last complete order, with labels, sort keys and week numbers."""
    return with_date_attributes(
        date_spine(spark, strict_model(spark, data_dir, years).calendar)
    )
