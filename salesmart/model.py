"""Sales star schema: the order fact, four dimensions, the calendar and the budget."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from salesmart.operators.budget import Budget
from salesmart.operators.calendars import Calendar, with_date_attributes, date_spine
from salesmart.operators.cleaning import drop_null_rows, select_rename
from salesmart.operators.dimensions import BUILDERS
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import (
    Dimension,
    KeyFrequencies,
    related_lookup,
    star_join,
)
from salesmart.operators.orders import (
    deduplicate_orders,
    get_latest_date,
    get_matched_orders,
    with_date_parts,
    with_line_profit,
    with_line_sales,
)
from salesmart.schemas import (
    DIMENSION_KEYS,
    DIMENSION_NAME_COLUMNS,
    ORDER_COLUMNS,
    REQUIRED_ORDER_COLUMNS,
    LONG,
    model_schema,
)
from salesmart.session import run_concurrently
from salesmart.sources.folders import exists, recover_path
from salesmart.sources.sheets import read_sheets, table_path
from salesmart.years import DEFAULT_YEARS, ReportYears

# Subfolder that holds the stored model, and the schema of its fact table.
MODEL_FOLDER = "sales_model"
STORED_FACT_SCHEMA = model_schema(
    "row_id",
    *ORDER_COLUMNS,
    "month_start",
    in_strict=BooleanType(),
    in_lenient=BooleanType(),
    unknown_parties=LONG,
)


class SalesModel:
    """A star schema over the raw sheets. Each sheet is loaded lazily on first use.

    Use a *strict* model for figures that must reconcile across all dimensions: rows must have all
    eight order columns, and orders must match on all four foreign keys. Use a *lenient* model for
    totals that must not lose revenue: rows need only an order id, date, quantity and price, and
    unmatched keys get null attributes. Both deduplicate by keeping each order's first valid row.
    """

    def __init__(
        self,
        sheets: Mapping[str, DataFrame],
        *,
        strict: bool = True,
        years: ReportYears = DEFAULT_YEARS,
    ) -> None:
        self.sheets = sheets
        self.strict = strict
        self.years = years
        self.required_columns = ORDER_COLUMNS if strict else REQUIRED_ORDER_COLUMNS
        self._dimensions: dict[str, Dimension] = {}

    @cached_property
    def rows(self) -> DataFrame:
        """All raw order rows, with columns renamed to their model names."""
        return select_rename(self.sheets["order_rows"])

    @cached_property
    def entries(self) -> DataFrame:
        """Order rows with no nulls in the required columns, before deduplication."""
        return drop_null_rows(self.rows, self.required_columns)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with `line_sales`. Foreign keys are not yet validated."""
        return deduplicate_orders(self.entries)

    @cached_property
    def key_usage(self) -> KeyFrequencies:
        """Foreign key frequencies, for joins to dimensions too large to broadcast."""
        return KeyFrequencies(self.rows, DIMENSION_KEYS.values())

    def dimension(self, name: str) -> Dimension:
        """Return the `product`, `location`, `salesperson` or `customer` dimension."""
        if name not in self._dimensions:
            dimension_df = self._build(name)
            self._dimensions[name] = Dimension(
                dimension_df, DIMENSION_KEYS[name], self.key_usage
            )
        return self._dimensions[name]

    @property
    def dimensions(self) -> list[Dimension]:
        """All four dimensions."""
        return [self.dimension(name) for name in DIMENSION_KEYS]

    def master(self, name: str) -> DataFrame:
        """Return the DataFrame for the named dimension."""
        return self.dimension(name).table

    def _build(self, name: str) -> DataFrame:
        sheet_name, builder = BUILDERS[name]
        return builder(self.sheets[sheet_name])

    def members(self) -> DataFrame:
        """Return `dimension`, `member_id` and `member_name` for every row of every dimension."""
        return union_by_name(
            self.master(name).select(
                F.lit(name).alias("dimension"),
                F.col(key).alias("member_id"),
                F.col(DIMENSION_NAME_COLUMNS[name]).alias("member_name"),
            )
            for name, key in DIMENSION_KEYS.items()
        )

    def sales(self, **attributes: list[str]) -> DataFrame:
        """Return valid orders with date parts and the requested dimension attributes.

        For example, `sales(location=["county"], product=["unit_cost"])`. Requesting `unit_cost`
        also adds `total_cost` and `line_profit`.
        """
        required = {
            *attributes,
            *self.narrowed_dimensions(),
            *self.checked_dimensions(),
        }
        # Loading a table reads its schema, so load the dimensions concurrently.
        loaders = [
            partial(self.dimension, name) for name in DIMENSION_KEYS if name in required
        ]
        dimensions = run_concurrently(self.key_usage.rows.sparkSession, loaders)
        for dimension, names in attributes.items():
            if missing := set(names) - set(self.dimension(dimension).table.columns):
                raise ValueError(
                    f"The {dimension} dimension has no {', '.join(sorted(missing))}."
                )
        columns = [name for names in attributes.values() for name in names]
        filtered = [self.dimension(name) for name in self.narrowed_dimensions()]
        sales_df = with_date_parts(self.look_up(dimensions, filtered, columns))
        return with_line_profit(sales_df) if "unit_cost" in columns else sales_df

    def narrowed_dimensions(self) -> list[str]:
        """Return the names of the dimensions that have a filter applied."""
        return []

    def checked_dimensions(self) -> list[str]:
        """Return the names of the dimensions whose foreign keys every query must validate."""
        return list(DIMENSION_KEYS) if self.strict else []

    def look_up(
        self,
        dimensions: Sequence[Dimension],
        filtered: Sequence[Dimension],
        columns: Sequence[str],
    ) -> DataFrame:
        """Return valid orders matching the `filtered` dimensions, enriched with `columns`."""
        if self.strict:
            return get_matched_orders(self.entries, dimensions, columns)
        unfiltered = [
            dimension for dimension in dimensions if dimension not in filtered
        ]
        return related_lookup(
            star_join(self.orders, filtered, columns), unfiltered, columns
        )

    @cached_property
    def calendar(self) -> Calendar:
        """The date range from the start of the first year to the latest order date."""
        return self.calendar_through(self.orders)

    def calendar_of(self, years: Collection[int]) -> Calendar:
        """Return a calendar for `years`: complete years in full, later ones to `calendar.end`."""
        if not years:
            return Calendar(self.years.calendar_start, None)
        full_calendar = Calendar.of_years(years)
        if max(years) <= self.years.last:
            return full_calendar
        cutoff_date = max(self.calendar.end or date.min, date(self.years.last, 12, 31))
        return Calendar(full_calendar.start, min(full_calendar.end, cutoff_date))

    def calendar_through(self, df: DataFrame) -> Calendar:
        """Return a calendar that ends on the latest `order_date` in `df`."""
        return Calendar(self.years.calendar_start, get_latest_date(df))

    def dates(self) -> DataFrame:
        """Build the date dimension."""
        return with_date_attributes(date_spine(self.orders.sparkSession, self.calendar))

    def last_sale_date(self) -> date | None:
        """Return the latest date in `sales()`. Excluded orders can make `calendar.end` later."""
        return get_latest_date(self.sales())

    @cached_property
    def budget(self) -> Budget:
        """The budget for locations in the location dimension."""
        return Budget(self.budget_sheet(), self.master("location"))

    def budget_sheet(self) -> DataFrame:
        """Return the sheet that holds the annual budgets and monthly allocations."""
        return self.sheets["budget_sheet"]

    def tables(self) -> dict[str, DataFrame]:
        """Return the nine star schema tables, keyed by export name.

        The budget fact has monthly grain in a strict model. In a lenient model it has daily grain,
        so that a reporting tool can sum it over any selection of dates.
        """
        if self.strict:
            budget_df = self.budget.monthly(self.calendar, merge_repeats=False).drop(
                "days_covered"
            )
        else:
            budget_df = self.budget.daily(self.calendar)
        return {
            "Fact_Sales": self.orders.select(*ORDER_COLUMNS, "line_sales"),
            "Dim_Product": self.master("product"),
            "Dim_Location": self.master("location"),
            "Dim_Customer": self.master("customer"),
            "Dim_Salesperson": self.master("salesperson"),
            "Dim_Date": self.dates(),
            "Budget_Annual": self.budget.annual,
            "Budget_Season": self.budget.season,
            "Fact_Budget": budget_df,
        }

    def create_views(self) -> None:
        """Register the nine star schema tables as temporary views for Spark SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


class StoredModel(SalesModel):
    """A model read from the output of `publish_model`. It does not need the raw sheets.

    A single fact table, partitioned by month, holds the deduplicated strict and lenient orders, so
    queries skip deduplication. It also counts each order's unmatched location, salesperson and
    customer keys. Products are joined at query time, so updating them needs no fact table rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        strict: bool = True,
        years: ReportYears = DEFAULT_YEARS,
    ) -> None:
        super().__init__(read_sheets(spark, data_dir), strict=strict, years=years)
        self._spark = spark
        self.path = recover_path(spark, data_dir, MODEL_FOLDER)
        # This table is written last, so loading fails if the initial publish was interrupted.
        self._latest_dates: Row = self.table("Latest_Dates").first()

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        reader = (
            self._spark.read.schema(STORED_FACT_SCHEMA)
            if name == "Fact_Sales"
            else self._spark.read
        )
        return reader.parquet(recover_path(self._spark, self.path, name))

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with `line_sales`. Foreign keys are not yet validated."""
        fact_df = self.table("Fact_Sales").filter(
            "in_strict" if self.strict else "in_lenient"
        )
        return with_line_sales(fact_df.drop("in_strict", "in_lenient"))

    @cached_property
    def key_usage(self) -> KeyFrequencies:
        """Foreign key frequencies, for joins to dimensions too large to broadcast."""
        return KeyFrequencies(self.orders, DIMENSION_KEYS.values())

    def _build(self, name: str) -> DataFrame:
        return self.table(f"Dim_{name.title()}")

    def checked_dimensions(self) -> list[str]:
        """Return the names of the dimensions whose foreign keys every query must validate."""
        return ["product"] if self.strict else []

    def look_up(
        self,
        dimensions: Sequence[Dimension],
        filtered: Sequence[Dimension],
        columns: Sequence[str],
    ) -> DataFrame:
        """Return valid orders matching the `filtered` dimensions, enriched with `columns`."""
        if self.strict:
            return star_join(
                self.orders.filter("unknown_parties = 0"), dimensions, columns
            )
        return super().look_up(dimensions, filtered, columns)

    @cached_property
    def calendar(self) -> Calendar:
        """The date range from the start of the first year to the latest order date."""
        end_date = self._latest_dates["strict" if self.strict else "lenient"]
        return Calendar(self.years.calendar_start, end_date)

    def budget_sheet(self) -> DataFrame:
        """Return the union of the stored annual budgets and monthly allocations."""
        return union_by_name([self.table("Budget_Listed"), self.table("Budget_Season")])


def strict_model(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> SalesModel:
    """Load a strict model from the raw sheets in `data_dir`, falling back to its stored model."""
    return _open_model(spark, data_dir, years, strict=True)


def lenient_model(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> SalesModel:
    """Load a lenient model from the raw sheets in `data_dir`, falling back to its stored model."""
    return _open_model(spark, data_dir, years, strict=False)


def _open_model(
    spark: SparkSession, data_dir: str, years: ReportYears, strict: bool
) -> SalesModel:
    has_raw_orders = exists(spark, table_path(data_dir, "order_rows"))
    if not has_raw_orders and exists(
        spark, recover_path(spark, data_dir, MODEL_FOLDER)
    ):
        return StoredModel(spark, data_dir, strict=strict, years=years)
    return SalesModel(read_sheets(spark, data_dir), strict=strict, years=years)
