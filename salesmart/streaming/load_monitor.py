"""Data quality metrics for incoming order rows, by load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_date
from salesmart.operators.cleaning import all_not_null, select_rename
from salesmart.schemas import (
    DATE,
    ORDER_COLUMNS,
    REQUIRED_ORDER_COLUMNS,
    TEXT,
    LONG,
    schema_of,
)
from salesmart.session import cached, output_folder, clone_session
from salesmart.sources.stored_tables import StoredTable
from salesmart.streaming.base import StreamJob, read_stream

LATE_AFTER_DAYS = 7
STATE_STORE_PARTITIONS = 4

DAILY_COUNTS_SCHEMA = schema_of(
    load_date=DATE,
    sheet_name=TEXT,
    row_count=LONG,
    incomplete_rows=LONG,
    unusable_rows=LONG,
    late_rows=LONG,
    max_delay_days=LONG,
)


class LoadMonitor(StreamJob):
    """Maintains `daily_counts` per UTC load date and sheet.

    Rows are never retracted here, so this is a plain streaming aggregation. Its state is one
    row per day and sheet.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = ["load_date", "sheet_name"]
        self.counts = StoredTable(
            spark, f"{folder}/daily_counts", key, DAILY_COUNTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count total rows, rows dropped by the strict and lenient models, and late rows."""
        rows = select_rename(stream).withColumn("load_date", utc_date("loaded_at"))
        delay_days = F.datediff("load_date", "order_date")
        return rows.groupBy(*self.counts.key).agg(
            F.count("*").alias("row_count"),
            F.count_if(~all_not_null(ORDER_COLUMNS)).alias("incomplete_rows"),
            F.count_if(~all_not_null(REQUIRED_ORDER_COLUMNS)).alias("unusable_rows"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the updated counts. Counts only increase, so the highest is the latest."""
        with cached(batch) as counts:
            # Spark commits state only when a batch is consumed, so force evaluation even on replay.
            counts.count()
            self.counts.upsert(batch_id, counts, F.desc("row_count"))

    def result(self) -> DataFrame:
        """Return the counts per load date and sheet."""
        return self.counts.read()


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of incomplete and late rows from newly arrived order rows."""
    job = LoadMonitor(spark, output_folder(spark, output_dir, "stream-monitor"))
    # Spark keeps one state store per shuffle partition, regardless of state size.
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(STATE_STORE_PARTITIONS)}
    )
    return job.catch_up(read_stream(stream_session, data_dir, "order_rows"))
