"""Aggregate order-level data by arbitrary keys, at one or more grouping levels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.arithmetic import ColumnOrName, money_ratio, total
from salesmart.functions.dates import date_parts
from salesmart.functions.formatting import month_label, concat_ordered
from salesmart.operators.frames import explode_rows, single_row_df, union_by_name
from salesmart.operators.ranking import pareto
from salesmart.schemas import DIMENSION_KEYS
from salesmart.session import estimate_task_count

Levels = Mapping[str, Sequence[str]]


def kpis(
    orders_df: DataFrame,
    keys: Sequence[ColumnOrName] = (),
    measures: Sequence[str] = M.HEADLINE_MEASURES,
) -> DataFrame:
    """Compute the named measures per group, or as a single row if `keys` is empty."""
    base_measures = M.get_base_measures(measures)
    totals_df = orders_df.groupBy(*keys).agg(*map(M.aggregate, base_measures))
    return totals_df.select(*totals_df.columns[: len(keys)], *map(M.finish, measures))


def sales_by(orders_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return total `sales` per group."""
    return kpis(orders_df, keys, ["sales"])


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression per column, keeping its name and defaulting to 0 without values."""
    return [total(name).alias(name) for name in columns]


def aggregate_by_period(
    daily_df: DataFrame, period: str, measures: Sequence[str] = ("sales",)
) -> DataFrame:
    """Sum daily totals by `year` or `month_start`, or across years by `quarter` or `month_number`.

    Periods without sales are omitted.
    """
    return daily_df.groupBy(date_parts("order_date")[period].alias(period)).agg(
        *sum_columns(measures)
    )


def summarise_by(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sales, profit, quantity, orders, margin, share, rank and position per group.

    Orders with an unknown cost contribute no profit, so missing product data cannot inflate it.
    """
    kpis_df = kpis(orders_df, keys, ["sales", "costed_profit", "quantity", "orders"])
    totals_df = kpis_df.withColumnRenamed("costed_profit", "profit").select(
        "*", M.finish("margin")
    )
    return pareto(totals_df, keys).select(
        *totals_df.columns, "share", "sales_rank", "position"
    )


def level_keys(levels: Levels) -> list[str]:
    """Return the distinct grouping columns across all levels."""
    return list(dict.fromkeys(key for keys in levels.values() for key in keys))


def aggregate_at_levels(
    df: DataFrame, levels: Levels, *aggregates: Column
) -> DataFrame:
    """Aggregate at several levels in one pass. `levels` maps each name to its grouping columns.

    The `level` column distinguishes rolled-up keys from keys that are null in the data. A level
    with no keys is the grand total. An all-null placeholder row ensures it is returned even for
    empty input, so aggregates must count a column rather than `*`.
    """
    keys = level_keys(levels)
    grand_totals = _grand_total_levels(levels)
    level = _level_name(levels)
    flagged_df = df.withColumn("_real", F.lit(True))
    if grand_totals:
        flagged_df = union_by_name([flagged_df, single_row_df(df.sparkSession)])
    grouped = flagged_df.groupingSets(
        [list(columns) for columns in levels.values()], *keys
    )
    totals_df = grouped.agg(
        level.alias("level"), F.max("_real").alias("_real"), *aggregates
    )
    if grand_totals:
        totals_df = totals_df.filter(F.col("_real") | F.col("level").isin(grand_totals))
    return totals_df.select(
        "level", *(c for c in totals_df.columns if c not in ("level", "_real"))
    )


def _grand_total_levels(levels: Levels) -> list[str]:
    return [name for name, columns in levels.items() if not columns]


def _level_name(levels: Levels) -> Column:
    """Map `grouping_id`, which has a bit set for each rolled-up key, to the level name."""
    bits = list(enumerate(reversed(level_keys(levels))))
    masks = {
        n: sum(1 << bit for bit, key in bits if key not in columns)
        for n, columns in levels.items()
    }
    return F.coalesce(
        *(F.when(F.grouping_id() == mask, name) for name, mask in masks.items())
    )


def kpis_at_levels(
    orders_df: DataFrame, levels: Levels, measures: Sequence[str]
) -> DataFrame:
    """Compute `kpis` at several levels, with exact distinct counts at each level."""
    base_measures = M.get_base_measures(measures)
    distinct_measures = [
        name for name in base_measures if name in M.DISTINCT_COUNT_MEASURES
    ]
    if distinct_measures:
        additive_measures = [
            name for name in base_measures if name in M.ADDITIVE_MEASURES
        ]
        totals_df = _count_distinct_at_levels(
            orders_df, levels, additive_measures, distinct_measures
        )
    else:
        totals_df = aggregate_at_levels(
            orders_df, levels, *map(M.aggregate, base_measures)
        )
    return totals_df.select("level", *level_keys(levels), *map(M.finish, measures))


def _count_distinct_at_levels(
    orders_df: DataFrame,
    levels: Levels,
    additive_measures: Sequence[str],
    distinct_measures: Sequence[str],
) -> DataFrame:
    """Compute sums and distinct counts at several levels.

    By default, Spark expands every order once per level and distinct count. To avoid that, orders
    are pre-aggregated to distinct members at the finest grain and then rolled up. Each group's
    additive measures are summed on a separate row, so its many member rows carry no amounts.

    Both stages keep a hash table per task, so the partition count scales with the input size.
    Orders are distributed evenly, and each task emits a hot member once per finest-grain group.
    """
    keys = level_keys(levels)
    measure = F.col("measure")
    members = {
        None: F.lit(None),
        **{name: F.col(M.DISTINCT_COUNT_MEASURES[name]) for name in distinct_measures},
    }
    measure_rows = explode_rows(
        {"measure": F.lit(name).cast("string"), "member": member.cast("string")}
        for name, member in members.items()
    )
    hash_keys = [
        *keys,
        *(M.DISTINCT_COUNT_MEASURES[name] for name in distinct_measures),
        "line_sales",
    ]
    bucketed_df = _repartition_by_bucket(
        orders_df, estimate_task_count(orders_df, len(members)), *hash_keys
    )
    grouped = bucketed_df.select("*", measure_rows).groupBy(
        "_lot", *keys, "measure", "member"
    )
    additive_measures = list(dict.fromkeys(["orders", *additive_measures]))
    sums = sum_columns(additive_measures)
    partial_df = grouped.agg(
        *(M.aggregate(name, "measure IS NULL") for name in additive_measures)
    )

    partition_key = F.coalesce("member", F.xxhash64("_lot", *keys).cast("string"))
    by_member_df = _repartition_by_bucket(
        partial_df, estimate_task_count(orders_df, len(levels)), partition_key
    )
    level_rows = explode_rows(
        {
            "level": F.lit(name),
            **{key: F.when(F.lit(key in columns), F.col(key)) for key in keys},
        }
        for name, columns in levels.items()
    )
    expanded_df = by_member_df.select(
        "_lot", level_rows, "measure", "member", *additive_measures
    )
    distinct_df = expanded_df.groupBy("_lot", "level", *keys, "measure", "member").agg(
        *sums
    )

    counts = [
        F.count(F.when(measure == name, F.col("member"))).alias(name)
        for name in distinct_measures
    ]
    placeholder_df = single_row_df(orders_df.sparkSession)
    grand_total_dfs = [
        placeholder_df.select(F.lit(name).alias("level"))
        for name in _grand_total_levels(levels)
    ]
    return (
        union_by_name([distinct_df, *grand_total_dfs])
        .groupBy("level", *keys)
        .agg(*sums, *counts)
    )


def _repartition_by_bucket(
    df: DataFrame, num_buckets: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition by hash bucket `_lot`, so groupings that include it need no further shuffle."""
    bucket_id = F.pmod(F.xxhash64(*keys), num_buckets).cast("int")
    return df.withColumn("_lot", bucket_id).repartitionById(num_buckets, "_lot")


def member_totals(
    orders_df: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum measures by `dimension` and `member_id` for all four dimensions in a single pass."""
    levels = {name: [*within, key] for name, key in DIMENSION_KEYS.items()}
    return aggregate_at_levels(orders_df, levels, *map(M.aggregate, measures)).select(
        F.col("level").alias("dimension"),
        *within,
        F.coalesce(*DIMENSION_KEYS.values()).alias("member_id"),
        *measures,
    )


def member_profiles(orders_df: DataFrame) -> DataFrame:
    """Return each member's sales, profit, margin, order count and monthly sales `sparkline`."""
    measures = ["sales", "profit", "orders"]
    monthly_df = member_totals(orders_df, measures, within=["month_start"])
    point = F.concat_ws("=", month_label("month_start"), F.col("sales").cast("string"))
    profiles_df = monthly_df.groupBy("dimension", "member_id").agg(
        *sum_columns(measures),
        concat_ordered(point, "month_start", "|").alias("sparkline"),
    )
    return profiles_df.withColumn("margin", money_ratio("profit", "sales"))
