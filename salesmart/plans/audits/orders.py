"""Sales sheet audits: dropped rows, duplicates and date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import total
from salesmart.functions.dates import month_start
from salesmart.model import lenient_model, strict_model
from salesmart.operators.cleaning import dedup_by_key, all_not_null
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import lookup_with_unmatched_count
from salesmart.operators.orders import with_line_sales
from salesmart.operators.quality import find_conflicting_duplicates, coverage_by_year
from salesmart.schemas import HEADERS, MODEL_COLUMN_RENAMES, ORDER_COLUMNS


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sheet's raw rows into incomplete, duplicate, orphan and valid rows.

    Duplicates are counted as complete rows minus deduplicated rows to avoid shuffling them.
    """
    model = strict_model(spark, data_dir)
    is_complete = all_not_null(ORDER_COLUMNS)
    raw_stats = with_line_sales(model.rows).groupBy("sheet_name")
    raw_stats = raw_stats.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_complete).alias("complete_rows"),
        total("line_sales", is_complete).alias("complete_sales"),
    )
    is_valid = F.col("unmatched_ids") == 0
    deduped_stats = lookup_with_unmatched_count(model.orders, model.dimensions).groupBy(
        "sheet_name"
    )
    deduped_stats = deduped_stats.agg(
        F.count_if(~is_valid).alias("orphan_rows"),
        F.count_if(is_valid).alias("kept_rows"),
        total("line_sales", ~is_valid).alias("orphan_sales"),
        total("line_sales", is_valid).alias("kept_sales"),
    )
    duplicate_rows, duplicate_sales = (
        total(f"complete_{metric}")
        - total(f"orphan_{metric}")
        - total(f"kept_{metric}")
        for metric in ("rows", "sales")
    )
    by_sheet = union_by_name([raw_stats, deduped_stats]).groupBy("sheet_name")
    return by_sheet.agg(
        total("raw_rows").alias("raw_rows"),
        (total("raw_rows") - total("complete_rows")).alias("null_rows"),
        duplicate_rows.alias("repeat_rows"),
        total("orphan_rows").alias("orphan_rows"),
        total("kept_rows").alias("kept_rows"),
        duplicate_sales.alias("repeat_sales"),
        total("orphan_sales").alias("orphan_sales"),
        total("kept_sales").alias("kept_sales"),
    )


def repeated_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders, their conflicting columns and what deduplication drops.

    Columns are reported under their source names because corrections are made in the sheet.
    """
    source_names = {
        model_name: raw_name for raw_name, model_name in MODEL_COLUMN_RENAMES.items()
    }
    entries = with_line_sales(strict_model(spark, data_dir).entries).withColumnsRenamed(
        source_names
    )
    compare_cols = [name for name in HEADERS["order_rows"] if name != "order_id"]
    return find_conflicting_duplicates(entries, compare_cols)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with sales per location and year, flagging years too short to compare in full."""
    return coverage_by_year(strict_model(spark, data_dir).orders, "location_id")


def model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales between the lenient and strict models.

    The strict model drops orders with a null id (`incomplete_sales`) or an unmatched id
    (`orphan_sales`), and adds later, complete entries for incomplete orders (`replacement_sales`).
    """
    model = lenient_model(spark, data_dir)
    entries = model.entries.withColumn("is_complete", all_not_null(ORDER_COLUMNS))
    # Both models deduplicate an order to either its first complete or first incomplete entry.
    candidates = dedup_by_key(entries, ["order_id", "is_complete"], "row_id")
    is_first = F.col("row_id") == F.min("row_id").over(Window.partitionBy("order_id"))
    flagged = lookup_with_unmatched_count(
        candidates.withColumn("in_lenient", is_first), model.dimensions
    )

    in_lenient = F.col("in_lenient")
    is_complete = F.col("is_complete")
    in_strict = F.col("unmatched_ids") == 0
    conditions = {
        "lenient_sales": in_lenient,
        "incomplete_sales": in_lenient & ~is_complete,
        "orphan_sales": in_lenient & is_complete & ~in_strict,
        "replacement_sales": in_strict & ~in_lenient,
        "strict_sales": in_strict,
    }
    return (
        with_line_sales(flagged.filter(in_lenient | in_strict))
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            *(
                total("line_sales", condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
