"""Master and budget sheet audits, and the load-level data quality log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import total
from salesmart.functions.dates import month_day_key
from salesmart.model import SalesModel, lenient_model, strict_model
from salesmart.operators import quality
from salesmart.operators.aggregates import member_totals, sales_by
from salesmart.operators.budget import Budget
from salesmart.operators.frames import combine_single_rows, union_by_name
from salesmart.session import materialize, ensure_min_parallelism, output_folder
from salesmart.sources.exports import write_parquet
from salesmart.sources.sheets import read_sheets

logger = logging.getLogger(__name__)

NEW_YEARS_EVE = 1231


def build_quality_log(raw_rows: DataFrame, model: SalesModel) -> DataFrame:
    """Build the single-row `quality_log` from raw order rows and the model derived from them."""
    return combine_single_rows(
        raw_rows.agg(F.count("*").alias("raw_rows")),
        model.orders.agg(
            F.count("*").alias("clean_rows"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            (month_day_key(F.max("order_date")) != NEW_YEARS_EVE).alias(
                "last_year_partial"
            ),
        ),
        model.master("customer").agg(
            F.count("*").alias("customer_ids"),
            F.count_distinct("customer_name").alias("customer_names"),
        ),
        model.master("location").agg(
            F.count("*").alias("cities"),
            F.count_distinct("state_name").alias("states"),
            F.count_distinct("county").alias("counties"),
        ),
        model.budget.listed.agg(F.count("*").alias("budget_ids")),
        model.budget.orphans.agg(F.count("*").alias("budget_orphans")),
        model.budget.season.agg(
            total("allocation").cast("double").alias("allocation_sum")
        ),
    )


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a load in one row: row counts, dates, duplicate names, geography and budget ids."""
    model = strict_model(spark, data_dir)
    return build_quality_log(model.rows, model)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per raw column, flagging empty and constant columns."""
    sheets = dict(read_sheets(spark, data_dir))
    sheets["order_rows"] = ensure_min_parallelism(sheets["order_rows"], "row_id")
    return quality.profile_columns(sheets)


def redundant_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the model's single-price assumption: discounts are zero and all price columns match."""
    model = strict_model(spark, data_dir)
    product_checks = {
        "discount_is_zero": (F.col("discount"), F.lit(0)),
        "original_equals_current": (
            F.col("original_sale_price"),
            F.col("current_price"),
        ),
    }
    order_checks = {"order_equals_current": (F.col("unit_price"), F.col("list_price"))}
    priced_rows = model.dimension("product").join(model.rows, "list_price", how="inner")
    return union_by_name(
        [
            quality.compare_columns(model.sheets["product_sheet"], product_checks),
            quality.compare_columns(priced_rows, order_checks),
        ]
    )


def key_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report, per dimension, orders with null or unmatched foreign keys and members with no orders.

    Counts of master rows with null or duplicate ids are written to `key_breaches` and logged.
    """
    model = lenient_model(spark, data_dir)
    order_totals = member_totals(model.orders, ["orders", "sales"])
    results = materialize(
        quality.check_referential_integrity(order_totals, model.members())
    )
    violations = results.filter("broken_keys > 0").select("dimension", "broken_keys")
    output_path = output_folder(spark, output_dir, "key-integrity")
    for violation in write_parquet(violations, output_path, "key_breaches").collect():
        logger.warning(
            "The %s master has %d rows with a missing or repeated id.",
            violation.dimension,
            violation.broken_keys,
        )
    return results.drop("broken_keys")


def budget_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check budget locations against the master for orphans, gaps, duplicates and name mismatches."""
    model = strict_model(spark, data_dir)
    budget = Budget(
        model.sheets["budget_sheet"], model.master("location"), carry=["sheet_row"]
    )
    return quality.check_budget_locations(budget.listed, model.master("location"))


def customer_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names shared by multiple customers and how much grouping by name would inflate sales."""
    model = strict_model(spark, data_dir)
    return quality.find_name_collisions(
        model.master("customer"), sales_by(model.sales(), "customer_id")
    )
