"""Build the four dimensions from their master sheets. `carry` lists extra passthrough columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio
from salesmart.functions.labels import customer_label, population_tier, product_sort_key
from salesmart.operators.cleaning import select_rename
from salesmart.schemas import MODEL_COLUMN_RENAMES, SHEET_SCHEMAS


def build_products(sheet: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the product dimension with cost, list price, a numeric sort key and list margin."""
    df = select_rename(
        sheet, [*carry, "product_id", "product_name", "unit_cost", "list_price"]
    )
    return df.withColumns(
        {
            "product_sort": product_sort_key("product_name"),
            "unit_margin": money_ratio(
                F.col("list_price") - F.col("unit_cost"), "list_price"
            ),
        }
    )


def build_locations(sheet: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the location dimension with each city's geography, census data and population tier."""
    columns = [
        MODEL_COLUMN_RENAMES.get(name, name)
        for name in SHEET_SCHEMAS["location_sheet"].names
    ]
    df = select_rename(sheet, [*carry, *columns])
    return df.withColumn("population_tier", population_tier("population"))


def build_salespeople(sheet: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the salesperson dimension."""
    return select_rename(sheet, [*carry, "salesperson_id", "salesperson_name"])


def build_customers(sheet: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the customer dimension with a label that is unique even for duplicate names."""
    df = select_rename(sheet, [*carry, "customer_id", "customer_name"])
    return df.withColumn(
        "customer_label", customer_label("customer_name", "customer_id")
    )


# Maps each dimension to its source sheet and builder function.
BUILDERS = {
    "product": ("product_sheet", build_products),
    "location": ("location_sheet", build_locations),
    "salesperson": ("salesperson_sheet", build_salespeople),
    "customer": ("customer_sheet", build_customers),
}
