"""Incrementally merge batches of order rows into stored tables.

Rows are merged one period at a time, and a fingerprint of each merged period is checkpointed. A
rerun or a resumed run skips unchanged periods. A period with new rows is merged again, regardless
of their arrival times; the merge is idempotent for rows that were already processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, utc_date
from salesmart.model import strict_model
from salesmart.operators.aggregates import kpis
from salesmart.operators.frames import empty_df
from salesmart.operators.merging import order_deltas, diff_snapshots
from salesmart.operators.orders import (
    deduplicate_orders,
    with_date_parts,
    with_line_sales,
)
from salesmart.schemas import ORDER_COLUMNS, TEXT, model_schema, schema_of
from salesmart.session import output_folder
from salesmart.sources.exports import write_parquet
from salesmart.sources.folders import exists, recover_path
from salesmart.sources.stored_tables import StoredTable

# Rows that arrived before this UTC date make up the initial load.
INITIAL_LOAD_END = date(2023, 1, 1)
INITIAL_LOAD = "initial load"
INITIAL_SUMMARY = "initial_summary"


def iter_changed_periods(
    rows: DataFrame, period: Column, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each period that is new or changed since its merge into `folder`.

    `period` must split `loaded_at` into non-overlapping ranges. A period is checkpointed as merged
    only when the caller requests the next one.
    """
    schema = schema_of(period=TEXT, fingerprint=TEXT)
    checkpoints = StoredTable(
        rows.sparkSession, f"{folder}/merged_periods", schema.names, schema
    )
    merged_periods = set(map(tuple, checkpoints.read().collect()))
    loaded_at_micros = F.unix_micros("loaded_at")
    period_stats = rows.groupBy(period.alias("period")).agg(
        F.concat_ws("/", F.count("*"), F.bit_xor(F.xxhash64("row_id"))).alias(
            "fingerprint"
        ),
        F.min(loaded_at_micros).alias("first"),
        F.max(loaded_at_micros).alias("last"),
    )
    for stats in sorted(period_stats.collect(), key=lambda stats: stats.first):
        if (entry := (stats.period, stats.fingerprint)) not in merged_periods:
            # Unlike a filter on `period`, literal bounds are pushed down to skip unrelated files.
            start, end = (
                F.timestamp_micros(F.lit(bound)) for bound in (stats.first, stats.last)
            )
            yield stats.period, rows.filter(F.col("loaded_at").between(start, end))
            checkpoint = rows.sparkSession.sql(
                "SELECT ? AS period, ? AS fingerprint", list(entry)
            )
            checkpoints.append(checkpoints.next_batch(), checkpoint)


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_load_end: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Upsert the initial load and each later month into the sales fact table, and return it.

    An order is replaced only by a row with a lower `row_id`, so the result matches a full load
    regardless of how the rows were batched.
    """
    folder = output_folder(spark, output_dir, "sales-fact")
    schema = model_schema("order_id", "row_id", *ORDER_COLUMNS[1:], "line_sales")
    fact = StoredTable(spark, f"{folder}/fact_sales", ["order_id"], schema)

    month = _load_period(
        initial_load_end, month_start(utc_date("loaded_at")).cast(TEXT)
    )
    for _, batch in iter_changed_periods(
        strict_model(spark, data_dir).entries, month, folder
    ):
        fact.upsert(fact.next_batch(), with_line_sales(batch), "row_id")
    return fact.read()


def monthly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_load_end: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Incrementally refresh orders and sales per location and month, and return the changes.

    The deduplicated orders are stored too: when a late-arriving row replaces an order, the old
    amounts must be subtracted from their original month. Changes are always relative to the
    initial load, regardless of how many runs merged them.
    """
    folder = output_folder(spark, output_dir, "monthly-summary")
    order_schema = model_schema(
        "order_id", "row_id", "location_id", "order_date", "quantity", "unit_price"
    )
    orders = StoredTable(spark, f"{folder}/orders", ["order_id"], order_schema)
    summary = monthly_summary_table(spark, folder)

    def apply_latest_deltas() -> None:
        for batch_id in orders.batches()[-1:]:
            summary.accumulate(
                batch_id, with_date_parts(order_deltas(orders.changes(batch_id)))
            )

    # A previous run may have stopped after updating the orders but before updating the summary.
    apply_latest_deltas()
    stage = _load_period(initial_load_end, F.lit("refresh"))
    for period, batch in iter_changed_periods(
        strict_model(spark, data_dir).entries, stage, folder
    ):
        batch_id = orders.next_batch()
        orders.upsert(batch_id, batch, "row_id")
        apply_latest_deltas()
        if period == INITIAL_LOAD:
            recomputed = kpis(
                with_date_parts(deduplicate_orders(batch)),
                summary.key,
                ["orders", "sales"],
            )
            write_parquet(
                summary.read() if batch_id == 0 else recomputed, folder, INITIAL_SUMMARY
            )

    path = recover_path(spark, folder, INITIAL_SUMMARY)
    initial = (
        spark.read.parquet(path)
        if exists(spark, path)
        else empty_df(spark, summary.schema)
    )
    return diff_snapshots(initial, summary.read(), summary.key)


def monthly_summary_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the summary table that `monthly_summary_refresh` maintains in `folder`."""
    key = ["location_id", "month_start"]
    return StoredTable(
        spark, f"{folder}/summary", key, model_schema(*key, "orders", "sales")
    )


def _load_period(initial_load_end: date, incremental_period: Column) -> Column:
    is_initial = utc_date("loaded_at") < F.lit(initial_load_end)
    return F.when(is_initial, INITIAL_LOAD).otherwise(incremental_period)
