"""Build one sales fact table from three feeds: order sheets, branch workbooks and CSV extracts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import SalesModel
from salesmart.operators.aggregates import sum_columns
from salesmart.operators.cleaning import (
    append_tables,
    dedup_by_key,
    drop_null_rows,
    select_rename,
)
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import KeyFrequencies, lookup_with_unmatched_count
from salesmart.operators.orders import with_line_sales
from salesmart.plans.intake.consolidation import consolidated_sheets
from salesmart.plans.intake.workbook_loading import validate_workbooks
from salesmart.schemas import DIMENSION_KEYS, INPUT_SCHEMAS, ORDER_COLUMNS
from salesmart.session import output_folder, run_concurrently, store
from salesmart.sources.exports import write_parquet, write_tables
from salesmart.sources.extracts import parse_extracts
from salesmart.sources.sheets import check_schemas


class Feed(NamedTuple):
    """All rows read from a feed, with `origin` and `row_id`, and the feed's rejected files."""

    rows: DataFrame
    set_aside: DataFrame


def combined_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders across all feeds and write them to `fact_sales` with their source.

    Incomplete rows are dropped. Sheets take precedence over workbooks, and workbooks over extracts;
    within a feed, the first row in read order is kept. Orders with ids missing from the master
    sheets are kept with `matched` set to false. `feed_log` holds the row counts per feed, and
    `files_set_aside` lists the rejected files with their reasons.
    """
    tables = check_schemas(
        spark, data_dir, [n for n in INPUT_SCHEMAS if n != "budget_sheet"]
    )
    folder = output_folder(spark, output_dir, "combined-sales")
    readers = {
        "sheet": partial(_sheet_feed, tables["order_rows"]),
        "workbook": partial(_workbook_feed, tables["workbook_files"], folder),
        "extract": partial(_extract_feed, tables["extract_lines"]),
    }
    feeds = dict(zip(readers, run_concurrently(spark, readers.values()), strict=True))
    columns = ["origin", "row_id", *ORDER_COLUMNS]
    rows_by_feed = {
        name: select_rename(feed.rows, columns) for name, feed in feeds.items()
    }
    rows = append_tables(rows_by_feed).withColumnRenamed("part_name", "source")

    extract_file = F.when(F.col("source") == "extract", F.col("origin"))
    complete_rows = drop_null_rows(rows, ORDER_COLUMNS)
    deduplicated = dedup_by_key(
        complete_rows, ["order_id"], "part_no", extract_file, "row_id"
    )
    key_freqs = KeyFrequencies(rows, DIMENSION_KEYS.values())
    dims = (
        d.referred_by(key_freqs).spread("order_id")
        for d in SalesModel(tables).dimensions
    )
    matched = (F.col("unmatched_ids") == 0).alias("matched")
    fact = lookup_with_unmatched_count(with_line_sales(deduplicated), dims).select(
        "order_id", "source", "origin", *ORDER_COLUMNS[1:], "line_sales", matched
    )
    stored_fact = write_parquet(fact, folder, "fact_sales")

    rejected = union_by_name(
        f.set_aside.select(F.lit(n).alias("source"), "*") for n, f in feeds.items()
    )
    write_tables(
        {
            "feed_log": _build_load_log(rows, stored_fact, rejected),
            "files_set_aside": rejected,
        },
        folder,
    )
    return stored_fact


def _sheet_feed(order_rows: DataFrame) -> Feed:
    rows = order_rows.withColumnRenamed("sheet_name", "origin")
    return Feed(rows, rows.selectExpr("origin", "'' AS reason").limit(0))


def _workbook_feed(files: DataFrame, folder: str) -> Feed:
    statuses, accepted = validate_workbooks(files, folder, all_years=True)
    rows = consolidated_sheets(statuses, accepted)["order_rows"]
    rejected = statuses.filter("status != 'loaded'").selectExpr(
        "file_path AS origin", "reason"
    )
    return Feed(rows.withColumnRenamed("file_path", "origin"), rejected)


def _extract_feed(lines: DataFrame) -> Feed:
    rows = store(parse_extracts(lines).drop("line_text")).withColumnsRenamed(
        {"file_name": "origin", "line_no": "row_id", "fault": "reason"}
    )
    return Feed(
        rows, rows.filter("reason = 'bad_header'").select("origin", "reason").distinct()
    )


def _build_load_log(
    rows: DataFrame, loaded: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    tables = {"rows_read": rows, "rows_kept": loaded, "files_set_aside": rejected_files}
    indicators = union_by_name(
        table.select("source", F.lit(1).alias(name)) for name, table in tables.items()
    )
    totals = indicators.groupBy("source").agg(*sum_columns(tables))
    return totals.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
