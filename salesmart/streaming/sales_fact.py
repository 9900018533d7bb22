"""The enriched sales fact table, maintained incrementally from a stream of order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import SalesModel, strict_model
from salesmart.operators.cleaning import all_not_null, select_rename
from salesmart.operators.joins import KeyFrequencies, lookup_with_unmatched_count
from salesmart.operators.orders import with_line_profit, with_line_sales
from salesmart.schemas import DIMENSION_KEYS, ORDER_COLUMNS, LONG, model_schema
from salesmart.session import cached, ensure_min_parallelism, output_folder
from salesmart.sources.stored_tables import StoredTable
from salesmart.streaming.base import StreamJob, read_stream

FACT_COLUMNS = (
    "order_id",
    "row_id",
    "order_date",
    "product_id",
    "county",
    "customer_label",
    "line_sales",
    "profit",
)


class EnrichedSales(StreamJob):
    """Maintains `fact_sales` and a `quarantine` of rows with nulls or unmatched dimension keys.

    If an order's first record has an unmatched key, it is excluded from the result but stays in
    the stored table so that later records for that order are still dropped as duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, masters: SalesModel) -> None:
        super().__init__(spark, folder)
        self.masters = masters
        fact_schema = model_schema(*FACT_COLUMNS, unmatched_ids=LONG)
        self.fact = StoredTable(
            spark, f"{folder}/fact_sales", ["order_id"], fact_schema
        )
        quarantine_schema = model_schema(
            "row_id", "sheet_name", "loaded_at", *ORDER_COLUMNS, "reason"
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", ["row_id"], quarantine_schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Join the batch to the dimensions, quarantine invalid rows and upsert complete rows."""
        rows = with_line_sales(select_rename(ensure_min_parallelism(batch, "row_id")))
        key_counts = KeyFrequencies(rows, DIMENSION_KEYS.values())
        dimensions = [
            dimension.referred_by(key_counts) for dimension in self.masters.dimensions
        ]
        joined = lookup_with_unmatched_count(
            rows, dimensions, ["unit_cost", "county", "customer_label"]
        )
        is_complete = all_not_null(ORDER_COLUMNS)
        has_unmatched_ids = F.col("unmatched_ids") > 0
        reason = F.when(~is_complete, "missing_value").when(
            has_unmatched_ids, "unknown_id"
        )
        enriched = with_line_profit(joined).withColumnRenamed("line_profit", "profit")

        output_columns = dict.fromkeys(
            [*self.fact.schema.names, *self.quarantine.schema.names]
        )
        with cached(
            enriched.withColumn("reason", reason).select(*output_columns)
        ) as validated:
            self.quarantine.append(
                batch_id, validated.filter(F.col("reason").isNotNull())
            )
            self.fact.upsert(batch_id, validated.filter(is_complete), "row_id")

    def result(self) -> DataFrame:
        """Return the orders whose first complete record matches all four dimensions."""
        return self.fact.read().filter("unmatched_ids = 0").select(*FACT_COLUMNS)


def stream_enriched_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the enriched sales fact table from newly arrived order rows."""
    folder = output_folder(spark, output_dir, "stream-fact")
    job = EnrichedSales(spark, folder, strict_model(spark, data_dir))
    return job.catch_up(read_stream(spark, data_dir, "order_rows"))
