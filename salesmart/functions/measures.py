"""Shared sales measure definitions over a table with one row per order.

The two profit measures differ only when a product's cost is missing. `profit` treats the missing
cost as 0, so the whole sale counts as profit. `costed_profit` excludes those orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero

# Measures that are additive across groups, so they can be rolled up from a finer grain.
ADDITIVE_MEASURES = {
    "sales": "sum(line_sales)",
    "cost": "sum(total_cost)",
    "profit": "sum(coalesce(line_profit, line_sales))",
    "costed_profit": "sum(line_profit)",
    "quantity": "sum(quantity)",
    "orders": "count(line_sales)",
    "loss_orders": "count_if(line_profit < 0)",
    "price_sum": "sum(unit_price)",
}

# Exact distinct counts, mapped to the column that each one counts.
DISTINCT_COUNT_MEASURES = {
    "active_customers": "customer_id",
    "locations_sold_in": "location_id",
    "selling_days": "order_date",
}

# Ratios as (numerator, denominator). Always computed after aggregation.
RATIO_MEASURES = {
    "margin": ("profit", "sales"),
    "avg_order_value": ("sales", "orders"),
    "avg_selling_price": ("sales", "quantity"),
    "revenue_per_unit": ("sales", "quantity"),
    "profit_per_unit": ("profit", "quantity"),
    "avg_line_price": ("price_sum", "orders"),
    "daily_avg_sales": ("sales", "selling_days"),
}

HEADLINE_MEASURES = (
    "sales",
    "cost",
    "profit",
    "margin",
    "orders",
    "quantity",
    "avg_order_value",
    "avg_selling_price",
    "profit_per_unit",
    "active_customers",
)


def get_base_measures(measures: Iterable[str]) -> list[str]:
    """Return the deduplicated names of the sums and counts needed to compute `measures`."""
    base_measures = [
        base for name in measures for base in RATIO_MEASURES.get(name, (name,))
    ]
    unknown = [
        base
        for base in base_measures
        if base not in ADDITIVE_MEASURES and base not in DISTINCT_COUNT_MEASURES
    ]
    if unknown:
        raise ValueError(f"Unknown measures: {', '.join(unknown)}")
    return list(dict.fromkeys(base_measures))


def aggregate(name: str, where: str = "true") -> Column:
    """Aggregate a base measure over rows matching a SQL condition, returning 0 if none match."""
    agg_sql = (
        f"count(DISTINCT {DISTINCT_COUNT_MEASURES[name]})"
        if name in DISTINCT_COUNT_MEASURES
        else ADDITIVE_MEASURES[name]
    )
    return or_zero(F.expr(f"{agg_sql} FILTER (WHERE {where})")).alias(name)


def finish(name: str) -> Column:
    """Compute a measure from its already aggregated base measures."""
    return (
        money_ratio(*RATIO_MEASURES[name]).alias(name)
        if name in RATIO_MEASURES
        else F.col(name)
    )


def year_column(year: int) -> str:
    """Return the name of the sales column for `year`."""
    return f"sales_{year}"


def sales_in_year(year: int) -> Column:
    """Sum sales for `year`, returning null if the year has no orders."""
    in_year = F.year("order_date") == year
    return F.sum(F.when(in_year, F.col("line_sales"))).alias(year_column(year))
