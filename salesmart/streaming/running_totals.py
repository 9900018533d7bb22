"""Running totals maintained incrementally from a stream of order rows.

A late row may supersede an order's current record, but a streaming aggregation cannot retract rows
it has counted. Each job therefore stores the deduplicated orders and adjusts its totals by the
records that each batch adds and retracts.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio
from salesmart.model import SalesModel, lenient_model, strict_model
from salesmart.operators.budget import with_achievement
from salesmart.operators.calendars import Calendar
from salesmart.operators.cleaning import drop_null_rows, select_rename
from salesmart.operators.joins import attach_attributes
from salesmart.operators.merging import order_deltas
from salesmart.operators.orders import get_latest_date, with_date_parts
from salesmart.operators.ranking import first_k_per_group
from salesmart.schemas import DOUBLE, REQUIRED_ORDER_COLUMNS, LONG, model_schema
from salesmart.session import output_folder, run_concurrently
from salesmart.sources.exports import write_parquet
from salesmart.sources.folders import find_paths, recover_path
from salesmart.sources.stored_tables import StoredTable
from salesmart.streaming.base import StreamJob, read_stream

LEADERBOARD_SIZE = 10


class OrderTotalsJob(StreamJob):
    """Stores each order's first record that is valid for `masters`, with its `attribute` column."""

    attribute: str

    def __init__(self, spark: SparkSession, folder: str, masters: SalesModel) -> None:
        super().__init__(spark, folder)
        self.masters = masters
        schema = model_schema(*REQUIRED_ORDER_COLUMNS, "row_id", self.attribute)
        self.orders = StoredTable(spark, f"{folder}/orders", ["order_id"], schema)

    def totals(self, name: str, key: Sequence[str], *measures: str) -> StoredTable:
        """Define a stored aggregate table with the order count and `measures` per key."""
        schema = model_schema(*key, "orders", *measures)
        return StoredTable(self.spark, f"{self.folder}/{name}", key, schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Drop rows with nulls in the model's required columns and select the order columns."""
        valid_rows = drop_null_rows(
            select_rename(stream), self.masters.required_columns
        )
        return valid_rows.select(
            *REQUIRED_ORDER_COLUMNS, "row_id", "product_id", "location_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the orders, then propagate the resulting deltas to the totals."""
        self.orders.upsert(batch_id, batch, "row_id")
        self.update(
            with_date_parts(order_deltas(self.orders.changes(batch_id))), batch_id
        )

    @abstractmethod
    def update(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch's signed `orders`, `quantity` and `sales` deltas to the totals."""


class DailySales(OrderTotalsJob):
    """Maintains `daily_sales` per order date and state."""

    attribute = "state_code"

    def __init__(self, spark: SparkSession, folder: str, masters: SalesModel) -> None:
        super().__init__(spark, folder, masters)
        self.daily = self.totals(
            "daily_sales", ["order_date", "state_code"], "quantity", "sales"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store orders with `state_code` so retractions apply to the state originally counted."""
        locations = self.masters.dimension("location").referred_by(batch)
        super().apply(locations.join(batch, "state_code"), batch_id)

    def update(self, deltas: DataFrame, batch_id: int) -> None:
        """Update the totals for the days affected by the batch."""
        self.daily.accumulate(batch_id, deltas)

    def result(self) -> DataFrame:
        """Return the order count, quantity and sales per day and state."""
        return self.daily.read()


class BudgetTracker(OrderTotalsJob):
    """Publishes a `tracker` of each location's year-to-date sales against its prorated budget."""

    attribute = "location_id"

    def __init__(self, spark: SparkSession, folder: str, masters: SalesModel) -> None:
        super().__init__(spark, folder, masters)
        self.yearly = self.totals("yearly_sales", ["location_id", "year"], "sales")
        # Count orders per day, because the latest date moves back if its last order is retracted.
        self.days = self.totals("selling_days", ["order_date"])

    def update(self, deltas: DataFrame, batch_id: int) -> None:
        """Update the totals and publish the tracker as of the latest order date."""
        tables = (self.yearly, self.days)
        run_concurrently(
            self.spark, (partial(t.accumulate, batch_id, deltas) for t in tables)
        )
        write_parquet(
            self._tracker(get_latest_date(self.days.read())), self.folder, "tracker"
        )

    def _tracker(self, as_of: date | None) -> DataFrame:
        year_to_date = Calendar((as_of or date.min).replace(month=1, day=1), as_of)
        sales = self.yearly.read().filter(F.col("year") == year_to_date.start.year)
        locations = (
            self.masters.master("location")
            .withColumn("as_of", year_to_date.last_day)
            .filter(F.col("as_of").isNotNull())
            .join(sales.withColumnRenamed("sales", "actual"), "location_id", "left")
            .join(self.masters.budget.for_span(year_to_date), "location_id", "left")
        )
        columns = ("location_id", "as_of", "actual", "budget", "achievement", "status")
        return with_achievement(locations).select(*columns)

    def result(self) -> DataFrame:
        """Return the published tracker, which is empty until the first order arrives."""
        path = recover_path(self.spark, self.folder, "tracker")
        if not find_paths(self.spark, path, "*.parquet"):
            return self._tracker(None)
        return self.spark.read.parquet(path)


class TopProducts(OrderTotalsJob):
    """Maintains a `leaderboard` of each month's top products by sales.

    Totals are stored for all products, since returns can move any of them onto the leaderboard.
    """

    attribute = "product_id"

    def __init__(self, spark: SparkSession, folder: str, masters: SalesModel) -> None:
        super().__init__(spark, folder, masters)
        self.monthly = self.totals(
            "product_sales", ["month_start", "product_id"], "sales"
        )
        schema = model_schema(
            "month_start",
            "product_id",
            "product_name",
            "sales",
            position=LONG,
            share=DOUBLE,
        )
        self.leaderboard = StoredTable(
            spark, f"{folder}/leaderboard", ["month_start"], schema
        )

    def update(self, deltas: DataFrame, batch_id: int) -> None:
        """Update the product totals and recompute the rankings for the months that changed."""
        self.monthly.accumulate(batch_id, deltas)
        changed_months = self.monthly.changes(batch_id).select("month_start").distinct()
        # Both broadcast DataFrames have at most one row per calendar month.
        sales = self.monthly.read().join(
            F.broadcast(changed_months), "month_start", "left_semi"
        )
        matched = attach_attributes(
            sales, self.masters.dimension("product"), "product_name"
        )
        month_sales = matched.groupBy("month_start").agg(
            F.sum("sales").alias("month_sales")
        )
        rank_order = (F.desc("sales"), "product_id")
        top_products = first_k_per_group(
            matched, ["month_start"], LEADERBOARD_SIZE, *rank_order
        )
        top_products = top_products.join(F.broadcast(month_sales), "month_start")
        share = money_ratio("sales", "month_sales")
        self.leaderboard.replace(
            batch_id, changed_months, top_products.withColumn("share", share)
        )

    def result(self) -> DataFrame:
        """Return the leaderboard for every month."""
        columns = (
            "month_start",
            "position",
            "product_id",
            "product_name",
            "sales",
            "share",
        )
        return self.leaderboard.read().select(*columns)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily sales per state from newly arrived order rows."""
    folder = output_folder(spark, output_dir, "stream-daily")
    job = DailySales(spark, folder, lenient_model(spark, data_dir))
    return job.catch_up(read_stream(spark, data_dir, "order_rows"))


def stream_budget_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the year-to-date budget tracker from newly arrived order rows."""
    folder = output_folder(spark, output_dir, "stream-budget")
    job = BudgetTracker(spark, folder, lenient_model(spark, data_dir))
    return job.catch_up(read_stream(spark, data_dir, "order_rows"))


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly product leaderboard from newly arrived order rows."""
    folder = output_folder(spark, output_dir, "stream-products")
    job = TopProducts(spark, folder, strict_model(spark, data_dir))
    return job.catch_up(read_stream(spark, data_dir, "order_rows"))
