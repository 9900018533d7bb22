"""Transform sales sheet entries into deduplicated orders with line amounts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_parts
from salesmart.operators.cleaning import dedup_by_key
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import (
    Dimension,
    lookup_with_unmatched_count,
    split_possible_duplicates,
    star_join,
)
from salesmart.schemas import AMOUNT
from salesmart.session import is_large, store


def with_line_sales(df: DataFrame) -> DataFrame:
    """Add `line_sales`: quantity times the price paid, without discount or tax."""
    return df.withColumn(
        "line_sales", (F.col("quantity") * F.col("unit_price")).cast(AMOUNT)
    )


def with_line_profit(orders: DataFrame) -> DataFrame:
    """Add `total_cost` and `line_profit`. Both are null if `unit_cost` is null."""
    cost = (F.col("quantity") * F.col("unit_cost")).cast(AMOUNT)
    return orders.withColumns(
        {"total_cost": cost, "line_profit": F.col("line_sales") - cost}
    )


def with_date_parts(orders: DataFrame) -> DataFrame:
    """Add the year, quarter, month and day of `order_date`."""
    parts = date_parts(month_column(orders))
    parts["day_of_month"] = date_parts("order_date")["day_of_month"]
    return orders.withColumns(
        {n: part for n, part in parts.items() if n not in orders.columns}
    )


def month_column(orders: DataFrame) -> str:
    """Return the name of the column to derive years and months from.

    `month_start` is preferred because filtering on it enables partition pruning.
    """
    return "month_start" if "month_start" in orders.columns else "order_date"


def deduplicate_orders(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first entry per order in sheet order (`row_id`) and add `line_sales`."""
    return with_line_sales(dedup_by_key(entries, [*within, "order_id"], "row_id"))


def deduplicate_for_lookup(
    entries: DataFrame, dimensions: Sequence[Dimension], attributes: Collection[str]
) -> DataFrame:
    """Apply `deduplicate_orders`, optimized for a subsequent lookup of `attributes`.

    If the lookup has to shuffle a large table anyway, only possible duplicates are also shuffled
    by order id.
    """
    if is_large(entries) and any(
        d.needs_shuffle(*d.attributes(attributes)) for d in dimensions
    ):
        unique, possible_duplicates = split_possible_duplicates(entries, ["order_id"])
        return union_by_name(
            [with_line_sales(unique), store(deduplicate_orders(possible_duplicates))]
        )
    return deduplicate_orders(entries)


def get_matched_orders(
    entries: DataFrame,
    dimensions: Sequence[Dimension],
    attributes: Collection[str] = (),
) -> DataFrame:
    """Return deduplicated orders that match every dimension, with the requested attributes.

    Foreign keys that only need validating are reduced to one unmatched count up front, to keep
    them out of the shuffle. The filter on that count runs after deduplication, so a first entry
    with an unknown id is not replaced by a later duplicate.
    """
    attribute_dims = [
        dimension for dimension in dimensions if dimension.attributes(attributes)
    ]
    checked = lookup_with_unmatched_count(
        entries, [d for d in dimensions if d not in attribute_dims]
    )
    orders = deduplicate_for_lookup(checked, attribute_dims, attributes)
    matched = orders.filter("unmatched_ids = 0").drop("unmatched_ids")
    return star_join(matched, attribute_dims, attributes)


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest `order_date`, or None if `df` is empty."""
    return df.agg(F.max("order_date")).collect()[0][0]
