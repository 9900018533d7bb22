"""Publish, query and maintain the stored model, so data is cleaned once for many queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import or_zero
from salesmart.functions.dates import date_literal, in_years, month_start
from salesmart.functions.measures import aggregate
from salesmart.model import MODEL_FOLDER, STORED_FACT_SCHEMA, SalesModel, StoredModel
from salesmart.operators.aggregates import kpis
from salesmart.operators.calendars import Calendar, with_date_attributes, date_spine
from salesmart.operators.cleaning import all_not_null
from salesmart.operators.dimensions import build_products
from salesmart.operators.frames import single_row_df, union_by_name
from salesmart.operators.grouping import reduce_by_key
from salesmart.operators.joins import (
    lookup_with_unmatched_count,
    split_possible_duplicates,
)
from salesmart.operators.orders import with_line_profit
from salesmart.operators.quality import require_unique_keys
from salesmart.plans.intake.product_master import product_master_upsert
from salesmart.schemas import AMOUNT, DIMENSION_KEYS, ORDER_COLUMNS, SHEET_SCHEMAS
from salesmart.session import (
    is_large,
    ensure_min_parallelism,
    output_folder,
    run_concurrently,
)
from salesmart.sources.exports import write_parquet, write_tables
from salesmart.sources.folders import replace_folder
from salesmart.sources.sheets import check_schemas
from salesmart.years import DEFAULT_YEARS, ReportYears

NON_PRODUCT_DIMENSIONS = ("location", "salesperson", "customer")


def publish_model(
    sheets: Mapping[str, DataFrame], folder: str, years: ReportYears = DEFAULT_YEARS
) -> StoredModel:
    """Write the cleaned model to `folder`, which report jobs can then use as their data folder.

    The previous model stays readable until the new one is complete. Nothing is written if a master
    id is null or duplicated. Returns the stored model in strict mode.
    """
    model = SalesModel(sheets, strict=False, years=years)
    spark = model.rows.sparkSession
    require_unique_keys(model.members())
    tables = {f"Dim_{name.title()}": model.master(name) for name in DIMENSION_KEYS}
    tables |= {
        "Budget_Listed": model.budget.listed,
        "Budget_Season": model.budget.season,
    }

    def write_model(path: str) -> None:
        by_month = _deduplicate_orders(model).hint("rebalance", "month_start")
        write_fact = partial(write_parquet, by_month, path, "Fact_Sales", "month_start")
        fact, _ = run_concurrently(
            spark, [write_fact, partial(write_tables, tables, path)]
        )
        max_exprs = (
            f"max(order_date) FILTER (WHERE in_{n}) AS {n}"
            for n in ("strict", "lenient")
        )
        latest_dates = fact.selectExpr(*max_exprs).first()
        calendar = Calendar(
            years.calendar_start, max(filter(None, latest_dates), default=None)
        )
        write_parquet(
            with_date_attributes(date_spine(spark, calendar)), path, "Dim_Date"
        )
        date_cols = (
            date_literal(day).alias(name) for name, day in latest_dates.asDict().items()
        )
        write_parquet(single_row_df(spark).select(*date_cols), path, "Latest_Dates")

    replace_folder(spark, folder, MODEL_FOLDER, write_model)
    return StoredModel(spark, folder, years=years)


def _deduplicate_orders(lenient: SalesModel) -> DataFrame:
    """Keep each order's first complete row, and its first incomplete row if that comes earlier.

    For large tables, orders known to have a single row bypass the sort and shuffle.
    """
    rows = ensure_min_parallelism(lenient.entries, "row_id").select(
        "row_id", *ORDER_COLUMNS
    )
    if is_large(rows):
        unique, possible_duplicates = split_possible_duplicates(rows, ["order_id"])
        deduplicated = reduce_by_key(
            possible_duplicates, ["order_id"], _deduplicate_by_completeness
        )
        entries = union_by_name(
            [unique.withColumn("first_row", F.col("row_id")), deduplicated]
        )
    else:
        entries = _deduplicate_by_completeness(rows)
    joined = lookup_with_unmatched_count(
        entries, map(lenient.dimension, NON_PRODUCT_DIMENSIONS)
    )
    derived_cols = {
        "month_start": month_start("order_date"),
        "in_strict": all_not_null(ORDER_COLUMNS),
        "in_lenient": F.col("row_id") == F.col("first_row"),
        "unknown_parties": F.col("unmatched_ids"),
    }
    return (
        joined.withColumns(derived_cols)
        .filter("in_strict OR in_lenient")
        .select(*STORED_FACT_SCHEMA.names)
    )


def _deduplicate_by_completeness(entries: DataFrame) -> DataFrame:
    """Keep each order's first complete and first incomplete row, with its overall `first_row`."""
    row_struct = F.struct("row_id", *ORDER_COLUMNS[1:])
    is_complete = all_not_null(ORDER_COLUMNS)
    first_rows = entries.groupBy("order_id").agg(
        F.min(F.when(is_complete, row_struct)).alias("complete"),
        F.min(F.when(~is_complete, row_struct)).alias("incomplete"),
        F.min("row_id").alias("first_row"),
    )
    exploded = F.inline(F.array_compact(F.array("complete", "incomplete")))
    return first_rows.select("order_id", "first_row", exploded)


def stored_model_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Publish the model, then run six sales-by-state queries against the stored tables only.

    The `basis` is `orders` in lenient mode or `facts` in strict mode. The `period` is `all`, the
    last complete year, or the `latest_month` in which that basis has sales.
    """
    folder = output_folder(spark, output_dir, "stored-model")
    publish_model(check_schemas(spark, data_dir, SHEET_SCHEMAS), folder, years)
    return union_by_name(
        _state_totals(StoredModel(spark, folder, strict=strict, years=years), basis)
        for basis, strict in (("orders", False), ("facts", True))
    )


def _state_totals(model: StoredModel, basis: str) -> DataFrame:
    state_sales = model.sales(location=["state_code"])
    sales = with_line_profit(
        lookup_with_unmatched_count(
            state_sales, [model.dimension("product")], ["unit_cost"]
        )
    )
    period_filters = {
        "all": F.lit(True),
        str(model.years.last): in_years("month_start", [model.years.last]),
        "latest_month": F.col("month_start")
        == month_start(date_literal(model.last_sale_date())),
    }
    return union_by_name(
        sales.filter(in_period)
        .groupBy(
            F.lit(basis).alias("basis"), F.lit(period).alias("period"), "state_code"
        )
        .agg(
            *map(aggregate, ["orders", "sales", "cost", "active_customers"]),
            F.expr("count_if(unknown_parties + unmatched_ids > 0) AS unmatched_orders"),
        )
        for period, in_period in period_filters.items()
    )


def product_change_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Apply the workbooks' product updates to the stored model, and report the restated profit.

    The model is published from the product sheet, then `Dim_Product` is overwritten with the
    revised list; no orders are rewritten. A product is `recovered` if its orders are now included
    for the first time, or `recosted` if its cost changed; a new cost applies to all dates. The
    report is written to `restatement` and always compares against the product sheet, so reruns
    produce the same result.
    """
    folder = output_folder(spark, output_dir, "restatement")
    sheets = check_schemas(spark, data_dir, SHEET_SCHEMAS)
    stored_model = publish_model(sheets, folder, years)
    revised_products = build_products(product_master_upsert(spark, data_dir, folder))
    write_parquet(revised_products, stored_model.path, "Dim_Product")
    restated = _compute_restatements(
        StoredModel(spark, folder, years=years), sheets["product_sheet"]
    )
    return write_parquet(restated, folder, "restatement")


def _compute_restatements(
    updated_model: StoredModel, old_products: DataFrame
) -> DataFrame:
    sales = updated_model.sales(product=["unit_cost"])
    measures = ["orders", "sales", "quantity", "profit"]
    totals = kpis(sales, ["product_id", "year", "unit_cost"], measures)
    old_costs = old_products.selectExpr(
        "product_id", "unit_cost AS old_cost", "true AS was_listed"
    )
    changed = totals.join(old_costs, "product_id", "left").filter(
        "was_listed IS NULL OR NOT unit_cost <=> old_cost"
    )
    old_total_cost = or_zero((F.col("quantity") * F.col("old_cost")).cast(AMOUNT))
    old_profit = F.when(F.col("was_listed"), F.col("sales") - old_total_cost)
    return changed.select(
        "product_id",
        "year",
        F.when(F.col("was_listed"), "recosted").otherwise("recovered").alias("reason"),
        "orders",
        "sales",
        old_profit.alias("old_profit"),
        F.col("profit").alias("new_profit"),
        (F.col("profit") - or_zero(old_profit)).alias("profit_change"),
    )
