"""Drill-through pages for individual products, customers, salespeople and locations."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.formatting import month_label
from salesmart.model import strict_model
from salesmart.operators.aggregates import kpis
from salesmart.operators.frames import explode_rows, single_row_df, union_by_name
from salesmart.operators.ranking import pareto
from salesmart.schemas import DIMENSION_KEYS
from salesmart.slicing import SlicedModel, Slicers

# Defaults for the recurring review: each dimension's largest member over the latest two years.
LARGEST_MEMBERS = (
    ("product", "SKU-1"),
    ("customer", "CU-1"),
    ("salesperson", "REP-1"),
    ("location", "LOC-1"),
)
LATEST_YEARS = Slicers(years=[2022, 2023])


def member_drill_through(
    spark: SparkSession,
    data_dir: str,
    members: Collection[tuple[str, str]] = LARGEST_MEMBERS,
    slicers: Slicers = LATEST_YEARS,
) -> DataFrame:
    """Return KPIs for each requested (dimension, id): in total, by month and by other dimensions.

    Each `breakdown` sums to the member's `total` row, which is present even if no sales match the
    slicers. Shares and ranks are computed within each breakdown. Missing costs are treated as 0.
    """
    if not members or {dimension for dimension, _ in members} - set(DIMENSION_KEYS):
        raise ValueError(f"Name at least one member, of {', '.join(DIMENSION_KEYS)}.")
    filters = {
        (name, member): F.col(DIMENSION_KEYS[name]) == member
        for name, member in members
    }
    pages = [
        {"dimension": F.lit(name), "member_id": F.lit(member)}
        for name, member in filters
    ]
    items = {"total": F.lit("all"), "month": month_label("month_start")}
    items |= {name: F.col(key) for name, key in DIMENSION_KEYS.items()}

    sales = SlicedModel(strict_model(spark, data_dir), slicers).sales(
        product=["unit_cost"]
    )
    page_rows = explode_rows(
        {**p, "is_own": f} for p, f in zip(pages, filters.values(), strict=True)
    )
    breakdown_rows = (
        sales.filter(reduce(or_, filters.values()))
        .select("*", page_rows)
        .filter("is_own")
        .select(
            "*",
            explode_rows(
                {"breakdown": F.lit(n), "item": item} for n, item in items.items()
            ),
        )
        .filter("breakdown != dimension")
    )
    defaults = single_row_df(spark).select(
        explode_rows(pages), F.lit("total").alias("breakdown")
    )
    group_keys = ["dimension", "member_id", "breakdown"]
    totals = kpis(
        union_by_name([breakdown_rows, defaults.withColumn("item", items["total"])]),
        [*group_keys, "item"],
        ["sales", "profit", "orders", "margin"],
    )
    return pareto(totals, ["item"], group_keys).select(
        *totals.columns, "share", "sales_rank"
    )
