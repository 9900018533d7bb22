"""Approximate aggregations using bounded-size sketches, where exact results need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import or_zero
from salesmart.operators.calendars import Calendar, date_spine
from salesmart.operators.frames import explode_literals, explode_rows
from salesmart.session import materialize, shuffle_partitions

# 2^13 registers: 8 KB per sketch and a standard error of about 1.2%.
SKETCH_LOG_SIZE = 13
# Tracking ten times as many values as are reported keeps errors under a third of `min_share`.
TRACKED_PER_REPORTED = 10
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts below this limit round-trip through a double without losing precision.
DOUBLE_PRECISION_LIMIT = 10**11


def approx_frequent_values(
    df: DataFrame, col_name: str, min_share: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find values whose estimated share of a column's non-null rows is at least `min_share`.

    Returns `group_cols`, the value, its `estimated_rows` and the group's exact `all_rows`. Each
    task builds one frequent-items sketch per group. Only the sketches are shuffled, and they are
    merged in two stages so that no single reducer receives a sketch from every task.
    """
    k = math.ceil(1 / min_share)
    max_items_tracked = F.lit(k * TRACKED_PER_REPORTED)
    merge_bucket = F.spark_partition_id() % math.isqrt(
        shuffle_partitions(df.sparkSession)
    )
    sketches_df = (
        df.filter(F.col(col_name).isNotNull())
        .select(*group_cols, col_name, merge_bucket.alias("_merger"))
        .groupBy(*group_cols, "_merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(col_name), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("all_rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    estimates_df = sketches_df.groupBy(*group_cols).agg(
        top_items.alias("top"), F.sum("all_rows").alias("all_rows")
    )
    values_df = estimates_df.select(
        *group_cols, F.inline("top").alias(col_name, "estimated_rows"), "all_rows"
    )
    return values_df.filter(F.col("estimated_rows") >= F.col("all_rows") * min_share)


def order_value_quantiles(
    orders_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate order value percentiles for each group.

    The sketch stores doubles. Estimates large enough to lose precision are looked up in the
    source orders, so the result is always an actual order value.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = orders_df.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("line_sales", fractions, QUANTILE_ACCURACY).alias("values"),
    )
    quantiles = explode_rows(
        {
            "percentile": F.lit(percentile).cast("long"),
            "order_value": F.col("values")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    estimates_df = materialize(summary_df.select(*keys, "orders", quantiles))
    exact_df = _with_exact_values(estimates_df, orders_df, keys)
    return exact_df.select(*keys, "percentile", "orders", "order_value")


def _with_exact_values(
    estimates_df: DataFrame, orders_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def build_join_key(amount_col: str) -> Column:
        return F.struct(*keys, F.col(amount_col).cast("double").alias("amount")).alias(
            "_blurred"
        )

    if estimates_df.filter(F.abs("order_value") >= DOUBLE_PRECISION_LIMIT).isEmpty():
        return estimates_df
    large_orders_df = orders_df.filter(F.abs("line_sales") >= DOUBLE_PRECISION_LIMIT)
    lookup_df = large_orders_df.groupBy(build_join_key("line_sales")).agg(
        F.min("line_sales").alias("_real")
    )
    joined_df = estimates_df.select("*", build_join_key("order_value")).join(
        lookup_df, "_blurred", "left"
    )
    return joined_df.withColumn("order_value", F.coalesce("_real", "order_value"))


def customer_sketches(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact `orders` count and a HyperLogLog sketch of its `customers`."""
    # Hash the id because sketches ignore empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return orders_df.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(customer_hash, SKETCH_LOG_SIZE).alias("customers"),
    )


def estimate_distinct_customers() -> Column:
    """Aggregate `customer_sketches` rows into an approximate distinct customer count."""
    return F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers")


def estimate_rolling_customers(
    daily_df: DataFrame, calendar: Calendar, window_sizes: Sequence[int]
) -> DataFrame:
    """Count orders and estimate distinct customers over the trailing `days` of each `calendar_date`.

    `daily_df` holds `customer_sketches` per `order_date`. Dates are split into window-sized blocks,
    so each window is a suffix of one block plus a prefix of the next. Prefixes and suffixes are
    cumulative unions, so a window costs three merges regardless of its size.
    """
    extended_calendar = Calendar(
        calendar.start - timedelta(days=max(window_sizes)), calendar.end
    )
    sketches_df = daily_df.withColumnRenamed("order_date", "calendar_date")
    dates_df = date_spine(daily_df.sparkSession, extended_calendar).join(
        sketches_df, "calendar_date", "left"
    )
    day_index = F.datediff("calendar_date", extended_calendar.first_day)
    blocks_df = dates_df.withColumn("days", explode_literals(window_sizes)).withColumns(
        {
            "block": F.floor(day_index / F.col("days")),
            "offset": day_index % F.col("days"),
        }
    )

    block_window = Window.partitionBy("days", "block")
    prefix_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("offset")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partials_df = blocks_df.select(
        "calendar_date",
        "days",
        "offset",
        F.sum("orders").over(prefix_window).alias("head_orders"),
        F.sum("orders").over(suffix_window).alias("tail_orders"),
        F.hll_union_agg("customers").over(prefix_window).alias("head"),
        F.hll_union_agg("customers").over(suffix_window).alias("tail"),
    )

    offset_window = Window.partitionBy("days", "offset").orderBy("calendar_date")
    order_count = or_zero("head_orders") + or_zero(
        F.lag("tail_orders").over(offset_window)
    )
    customer_count = _estimate_union(F.col("head"), F.lag("tail").over(offset_window))
    rolling_df = partials_df.select(
        "calendar_date",
        "days",
        order_count.alias("orders"),
        customer_count.alias("active_customers"),
    )
    return rolling_df.filter(calendar.contains("calendar_date"))


def _estimate_union(left: Column, right: Column) -> Column:
    # An empty union has Spark's smaller default size, so merging it would reduce precision.
    estimates = [or_zero(F.hll_sketch_estimate(sketch)) for sketch in (left, right)]
    union_estimate = F.hll_sketch_estimate(F.hll_union(left, right, True))
    return F.when(F.least(*estimates) > 0, union_estimate).otherwise(
        F.greatest(*estimates)
    )
