"""Data quality checks that return their results as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampType

from salesmart.functions.arithmetic import (
    money_ratio,
    or_zero,
    safe_divide,
    total,
    has_multiple_values,
)
from salesmart.functions.labels import customer_label
from salesmart.operators.aggregates import aggregate_at_levels, sum_columns
from salesmart.operators.frames import explode_literals, single_row_df, union_by_name
from salesmart.operators.joins import Dimension
from salesmart.operators.orders import with_date_parts
from salesmart.schemas import AMOUNT, DIMENSION_KEYS
from salesmart.session import materialize, store


class InvalidDimensionKeyError(ValueError):
    """A dimension has a null or duplicate key, so joining it would drop or duplicate orders."""


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""
    columns: list[tuple[str, str]] = []
    unpivoted_dfs = []
    for name, df in tables.items():
        values = F.posexplode(F.array(*map(_to_canonical_string, df.schema))).alias(
            "place", "value"
        )
        index_expr = f"place + {len(columns)} AS number"
        unpivoted_dfs.append(
            df.select(values).selectExpr(index_expr, "value", "1 AS rows")
        )
        columns += [(name, column) for column in df.columns]
    # Add an uncounted placeholder row per column so that empty tables still appear in the profile.
    placeholders_df = (
        unpivoted_dfs[0].sparkSession.range(0, len(columns), 1, 1).toDF("number")
    )

    counts_df = (
        union_by_name([*unpivoted_dfs, placeholders_df])
        .groupBy("number", "value")
        .agg(*sum_columns(["rows"]))
    )
    table_name, column_name = (
        F.lit(list(names))[F.col("number")] for names in zip(*columns)
    )
    distinct_count = F.count("value")
    return counts_df.groupBy(
        table_name.alias("table_name"), column_name.alias("column_name")
    ).agg(
        total("rows").alias("row_count"),
        total("rows", F.col("value").isNull()).alias("null_count"),
        distinct_count.alias("distinct_count"),
        (distinct_count == 0).alias("is_empty"),
        (distinct_count == 1).alias("is_constant"),
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to string, preserving equality even across DST transitions and for -0.0."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = value + 0.0
    return value.cast("string")


def compare_columns(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per check, reporting whether its two amounts match where both are non-null."""
    results = []
    for name, (left, right) in checks.items():
        difference = F.abs(left - right)
        violations = F.count_if(difference != 0)
        result = F.struct(
            F.lit(name).alias("check_name"),
            F.count(difference).alias("rows_compared"),
            F.count_if(difference.isNull()).alias("rows_skipped"),
            violations.alias("violations"),
            F.max(difference).cast(AMOUNT).alias("max_difference"),
            (violations == 0).alias("holds"),
        )
        results.append(result)
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def coverage_by_year(orders_df: DataFrame, key: str) -> DataFrame:
    """Count the days with sales in each year, per `key` and overall (with a null key).

    Coverage only considers days between the first and last order dates of the whole table.
    Each month's days are encoded as a bitmask, which allows partial aggregation before the shuffle.
    """
    order_date = F.col("order_date")
    monthly_df = aggregate_at_levels(
        with_date_parts(orders_df),
        {"member": [key, "year", "month_number"], "all": ["year", "month_number"]},
        F.min(order_date).alias("first_date"),
        F.max(order_date).alias("last_date"),
        F.count("*").alias("orders"),
        F.expr("bit_count(bit_or(shiftleft(1L, day(order_date))))").alias(
            "days_with_sales"
        ),
    )
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    counts = sum_columns(["orders", "days_with_sales"])
    yearly_df = materialize(monthly_df.groupBy(key, "year").agg(*date_bounds, *counts))

    year_start, year_end = (
        F.make_date("year", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31))
    )
    start = F.greatest(year_start, "_span.first_date")
    end = F.least(year_end, "_span.last_date")
    span_days = F.datediff(end, start) + 1
    coverage_cols = {
        "span_days": span_days.cast("long"),
        "coverage": safe_divide("days_with_sales", span_days),
        "is_partial_year": span_days < F.dayofyear(year_end),
    }
    date_range = yearly_df.agg(F.struct(*date_bounds)).scalar()
    return (
        yearly_df.withColumn("_span", date_range)
        .withColumns(coverage_cols)
        .drop("_span")
    )


def find_conflicting_duplicates(
    entries_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return duplicated orders, listing which of `compare_cols` differ between their entries.

    The few duplicate ids are found first so that the expensive comparison skips all other orders.
    They are stored so that the join can be planned using their actual size.
    """
    duplicate_ids_df = store(entries_df.groupBy("order_id").count().filter("count > 1"))
    duplicates_df = Dimension(duplicate_ids_df, "order_id", entries_df).join(
        entries_df, how="left_semi"
    )
    kept_sales = F.min_by("line_sales", "row_id")
    return duplicates_df.groupBy("order_id").agg(
        F.count("*").alias("entries"),
        F.count_distinct("sheet_name").alias("sheets"),
        F.count_distinct(*compare_cols).alias("versions"),
        F.concat_ws(
            ",", *(F.when(has_multiple_values(name), name) for name in compare_cols)
        ).alias("differing"),
        F.min("row_id").alias("kept_row_id"),
        kept_sales.alias("kept_sales"),
        (F.sum("line_sales") - kept_sales).alias("dropped_sales"),
    )


def check_referential_integrity(
    order_totals_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Count orphaned orders and unreferenced members for each `dimension`.

    `order_totals_df` has `orders` and `sales` per referenced `member_id`. `members_df` has one row
    per master sheet row. `broken_keys` counts the master rows with a null or duplicate id.
    """
    dimensions_df = single_row_df(order_totals_df.sparkSession).select(
        explode_literals(DIMENSION_KEYS).alias("dimension")
    )
    key_totals_df = (
        union_by_name(
            [order_totals_df, members_df.withColumn("listed", F.lit(1)), dimensions_df]
        )
        .groupBy("dimension", "member_id")
        .agg(*sum_columns(["orders", "sales", "listed"]))
    )
    is_null = F.col("member_id").isNull()
    is_orphan = ~is_null & (F.col("listed") == 0)
    return key_totals_df.groupBy("dimension").agg(
        total("orders", is_null).alias("null_orders"),
        total("orders", is_orphan).alias("orphan_orders"),
        F.count_if(is_orphan).alias("orphan_ids"),
        total("sales", is_orphan).alias("orphan_sales"),
        total("listed").alias("members"),
        total("listed", is_null | (F.col("orders") == 0)).alias("idle_members"),
        total("listed", is_null | (F.col("listed") > 1)).alias("broken_keys"),
    )


def require_unique_keys(members_df: DataFrame) -> None:
    """Raise `InvalidDimensionKeyError` with examples if a dimension has null or duplicate ids."""
    key_counts_df = members_df.groupBy("dimension", "member_id").count()
    if examples := key_counts_df.filter("member_id is null or count > 1").take(5):
        raise InvalidDimensionKeyError(
            "; ".join(f"{name} {key!r} is on {n} rows" for name, key, n in examples)
        )


def check_budget_locations(
    annual_budget_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Reconcile the annual budget with the location dimension, returning one `finding` per id."""
    budget_totals_df = annual_budget_df.groupBy("location_id").agg(
        F.count("*").alias("budget_rows"),
        F.sum("annual_budget").cast(AMOUNT).alias("annual_budget"),
        F.min_by("budget_label", "sheet_row").alias("budget_label"),
        # Wrap the label in a struct so that null counts as a distinct value.
        has_multiple_values(F.struct("budget_label")).alias("labels_vary"),
    )
    lookup_df = locations_df.select(
        "location_id", "city", F.lit(True).alias("is_known")
    )
    finding = (
        F.when(F.col("is_known").isNull(), "orphan")
        .when(F.col("budget_rows").isNull(), "no_budget_row")
        .when(
            F.col("labels_vary") | ~F.equal_null("budget_label", "city"), "name_differs"
        )
        .otherwise("ok")
    )
    return budget_totals_df.join(lookup_df, "location_id", "full").select(
        "location_id",
        or_zero("budget_rows").alias("budget_rows"),
        "annual_budget",
        "budget_label",
        "city",
        finding.alias("finding"),
    )


def find_name_collisions(customers_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Find shared customer names and compare each name's total sales with its top customer's."""
    customer_sales_df = customers_df.filter(F.col("customer_name").isNotNull()).join(
        sales_df, "customer_id", "left"
    )
    sort_key = F.struct((-or_zero("sales")).alias("negated_sales"), "customer_id")
    name_totals_df = customer_sales_df.groupBy("customer_name").agg(
        F.count("*").alias("customer_ids"),
        F.count("sales").alias("active_ids"),
        total("sales").alias("name_sales"),
        F.min(sort_key).alias("best"),
    )
    top_id = F.col("best.customer_id")
    top_sales = -F.col("best.negated_sales")
    derived_cols = {
        "top_customer_id": top_id,
        "top_label": customer_label("customer_name", top_id),
        "top_sales": top_sales,
        "inflation": money_ratio("name_sales", top_sales),
    }
    return (
        name_totals_df.filter("customer_ids > 1").withColumns(derived_cols).drop("best")
    )
