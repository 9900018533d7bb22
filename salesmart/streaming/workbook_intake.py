"""Streaming ingestion of incoming workbook files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from salesmart.functions.arithmetic import or_zero
from salesmart.operators.aggregates import kpis
from salesmart.operators.cleaning import drop_null_rows, select_rename
from salesmart.operators.merging import ADDED, WITHDRAWN
from salesmart.operators.orders import deduplicate_orders
from salesmart.schemas import FRACTIONAL_QUANTITY, ORDER_COLUMNS, model_schema
from salesmart.session import cached, output_folder, run_concurrently
from salesmart.sources import workbooks
from salesmart.sources.stored_tables import StoredTable
from salesmart.streaming.base import StreamJob, read_stream

VERSION_COLUMNS = ("file_path", "file_id", "modified_at")


class WorkbookIntake(StreamJob):
    """Maintains the `orders` table from the latest valid version of each workbook path.

    `arrivals` logs every file received, with a `reason` if it was rejected. `current_versions`
    tracks the current file version for each path.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)

        def make_table(
            name: str, key: str, *columns: str, **column_types: DataType
        ) -> StoredTable:
            return StoredTable(
                spark, f"{folder}/{name}", [key], model_schema(*columns, **column_types)
            )

        self.arrivals = make_table("arrivals", "file_id", *VERSION_COLUMNS, "reason")
        self.current = make_table("current_versions", "file_path", *VERSION_COLUMNS)
        order_columns = (*VERSION_COLUMNS, *ORDER_COLUMNS, "line_sales")
        self.orders = make_table(
            "orders", "file_path", *order_columns, quantity=FRACTIONAL_QUANTITY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Decode the micro-batch once, validate its files and replace orders for updated paths."""
        with cached(
            workbooks.read_workbooks(batch_df, workbooks.SALES_TABS)
        ) as decoded_df:
            self._register(workbooks.file_summaries(decoded_df), batch_id)
            self._swap_orders(decoded_df, batch_id)

    def _register(self, summaries_df: DataFrame, batch_id: int) -> None:
        files_df = summaries_df.withColumn(
            "reason", workbooks.rejection_reason(["order_rows"])
        )
        valid_df = files_df.filter(F.col("reason").isNull())
        write_tasks = [
            partial(self.arrivals.append, batch_id, files_df),
            partial(
                self.current.upsert,
                batch_id,
                valid_df,
                *workbooks.file_precedence_order(),
            ),
        ]
        run_concurrently(self.spark, write_tasks)

    def _swap_orders(self, decoded_df: DataFrame, batch_id: int) -> None:
        changes_df = self.current.changes(batch_id)
        typed_df = workbooks.promote_headers(
            decoded_df, "order_rows", quantity=FRACTIONAL_QUANTITY
        )
        new_versions_df = changes_df.filter(F.col("sign") == ADDED)
        new_rows_df = select_rename(typed_df).join(
            new_versions_df, "file_id", "left_semi"
        )
        orders_df = deduplicate_orders(
            drop_null_rows(new_rows_df, ORDER_COLUMNS), within=["file_id"]
        )
        self.orders.replace(
            batch_id, changes_df.filter(F.col("sign") == WITHDRAWN), orders_df
        )

    def result(self) -> DataFrame:
        """Return received and rejected version counts and current orders and sales per path."""
        received_df = self.arrivals.read().groupBy("file_path")
        received_df = received_df.agg(
            F.count("*").alias("versions"), F.count("reason").alias("rejected")
        )
        current_df = self.current.read().select(
            "file_path", F.col("file_id").alias("current_file_id")
        )
        measures = ["orders", "sales"]
        totals_df = kpis(self.orders.read(), ["file_path"], measures)
        current_totals_df = current_df.join(totals_df, "file_path", "left")
        current_totals_df = current_totals_df.withColumns(
            {name: or_zero(name) for name in measures}
        )
        return received_df.join(current_totals_df, "file_path", "left")


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all pending workbooks into the orders table and return a summary per path."""
    job = WorkbookIntake(spark, output_folder(spark, output_dir, "stream-workbooks"))
    return job.catch_up(read_stream(spark, data_dir, "workbook_files"))
