"""Shares, ranks, Pareto curves and top-k lists over aggregates with one row per member.

Ties are always broken by ascending key, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, money_ratio, or_zero, total
from salesmart.operators.frames import explode_literals, explode_rows
from salesmart.operators.ordering import median_from_positions, with_rank_metrics

PARETO_THRESHOLD = 0.8
LOW_MARGIN_THRESHOLD = 0.2
TOP_N_CHOICES = (5, 10, 15, 20, 25)


def rank_by(
    totals_df: DataFrame,
    metric: str,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `<metric>_rank`: the dense rank by descending `metric` within each group."""
    return with_rank_metrics(
        totals_df, metric, keys, {f"{metric}_rank": "dense_rank"}, group_cols
    )


def pareto(
    totals_df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the members of each group by descending `sales` and compute cumulative shares.

    Adds `position`, the dense `sales_rank`, the group size `members`, each member's `share` of the
    group's sales, and `cum_share`, which accumulates row by row and so differs for tied members.
    """
    rank_metrics = {
        "position": "position",
        "sales_rank": "dense_rank",
        "members": "group_rows",
        "_so_far": "cumulative",
        "_all": "group_total",
    }
    share_cols = {
        "share": money_ratio("sales", "_all"),
        "cum_share": money_ratio("_so_far", "_all"),
    }
    ranked_df = with_rank_metrics(totals_df, "sales", keys, rank_metrics, group_cols)
    return ranked_df.withColumns(share_cols).drop("_so_far", "_all")


def pareto_with_ties(
    totals_df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `at_or_above`, `cum_sales` and `cum_share` over members with equal or higher sales."""
    rank_metrics = {
        "at_or_above": "at_or_above",
        "_place": "position",
        "_so_far": "cumulative",
        "_all": "group_total",
    }
    remaining_ties = F.col("at_or_above") - F.col("_place")
    cum_sales = F.col("_so_far") + remaining_ties * F.col("sales")
    ranked_df = with_rank_metrics(totals_df, "sales", keys, rank_metrics, group_cols)
    return ranked_df.withColumns(
        {"cum_sales": cum_sales, "cum_share": money_ratio(cum_sales, "_all")}
    ).drop("_place", "_so_far", "_all")


def pareto_count(threshold: float = PARETO_THRESHOLD) -> Column:
    """Aggregate `pareto` rows into the member count needed for `cum_share` to exceed `threshold`."""
    return F.least(F.count_if(F.col("cum_share") <= threshold) + 1, F.count("*"))


def pareto_top_k_share(k: int) -> Column:
    """Aggregate `pareto` rows into the sales share of the top `k` positions."""
    return money_ratio(total("sales", F.col("position") <= k), total("sales"))


def with_position(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add `position` to a small, bounded DataFrame. Use `number_rows` for unbounded inputs."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.withColumn("position", position.cast("long"))


def first_k(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the first `k` rows with their `position`. Each task keeps only its local first `k`."""
    return with_position(df.orderBy(*order).limit(k), *order)


def top_k(totals_df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the top `k` rows by non-null `metric`, descending. Ties are broken by `key`."""
    non_null_df = totals_df.filter(F.col(metric).isNotNull())
    return first_k(non_null_df, k, F.desc(metric), F.asc_nulls_last(key))


def bottom_k(totals_df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the bottom `k` rows by non-null `metric`, ascending. Ties are broken by `key`."""
    non_null_df = totals_df.filter(F.col(metric).isNotNull())
    return first_k(non_null_df, k, F.asc(metric), F.asc_nulls_last(key))


def tail_k(totals_df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the last `k` rows of the ranking by descending `metric`, preserving that order."""
    tail_df = totals_df.orderBy(F.asc(metric), F.desc_nulls_first(key)).limit(k)
    return top_k(tail_df, metric, key, k)


def is_in_ranked_list(key: str, ranked_df: DataFrame) -> Column:
    """Check whether a row's `key` appears in a top-k or bottom-k result."""
    return F.array_contains(ranked_df.agg(F.collect_list(key)).scalar(), F.col(key))


def top_k_share(totals_df: DataFrame, k: int) -> Column:
    """Return the top `k` members' share of total `sales` as a scalar expression."""
    top_df = totals_df.orderBy(F.desc("sales")).limit(k)
    return money_ratio(
        top_df.agg(total("sales")).scalar(), totals_df.agg(total("sales")).scalar()
    )


def first_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the first `k` rows of each group with their `position`.

    Each task shuffles at most `k` rows per group, so groups may be of any size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_df = df.withColumn("position", position).filter(F.col("position") <= k)
    return top_df.withColumn("position", F.col("position").cast("long"))


def dynamic_top_n(
    totals_df: DataFrame,
    group_cols: Sequence[str] = (),
    choices: Sequence[int] = TOP_N_CHOICES,
) -> DataFrame:
    """For each `top_n` in `choices`, return the members with a dense `sales_rank` up to `top_n`."""
    rank = F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(F.desc("sales")))
    top_df = totals_df.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= max(choices)
    )
    exploded_df = top_df.withColumn("top_n", explode_literals(choices)).filter(
        "sales_rank <= top_n"
    )
    return exploded_df.withColumn("sales_rank", F.col("sales_rank").cast("long"))


def top_k_share_with_ties(
    totals_df: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the sales share of each group's top `k` members, including ties at the cutoff.

    Returns `members`, `sales`, `top_members`, `top_sales` and `top_share`. Members with equal sales
    are first aggregated into one tier, so a tie of any size is one row and only the top `k` tiers
    per group are needed. Group totals are carried in an extra null tier that sorts first.
    """
    tier = F.explode(F.array(F.lit(None), "sales")).alias("tier")
    tiers_df = (
        totals_df.select(*group_cols, "sales", tier)
        .groupBy(*group_cols, "tier")
        .agg(F.count("*").alias("tier_members"), F.sum("sales").alias("tier_sales"))
    )
    tier_order = F.desc_nulls_first("tier")
    top_tiers_df = first_k_per_group(tiers_df, group_cols, k + 1, tier_order)

    is_group_total = F.col("tier").isNull()
    window = Window.partitionBy(*group_cols).orderBy(tier_order)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_count = or_zero(
        F.sum(F.when(~is_group_total, F.col("tier_members"))).over(window)
    )
    flagged_df = top_tiers_df.withColumn(
        "on_top", ~is_group_total & (preceding_count < k)
    )
    summary_df = flagged_df.groupBy(*group_cols).agg(
        total("tier_members", is_group_total).alias("members"),
        total("tier_sales", is_group_total).alias("sales"),
        total("tier_members", F.col("on_top")).alias("top_members"),
        total("tier_sales", F.col("on_top")).alias("top_sales"),
    )
    return summary_df.withColumn("top_share", money_ratio("top_sales", "sales"))


def top_movers(
    growth_df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    num_improvers: int = 3,
    num_decliners: int = 4,
) -> DataFrame:
    """Return rows with the highest (`role` improver) and lowest (decliner) `growth`, of any sign."""
    roles = explode_rows(
        [
            {
                "role": F.lit("improver"),
                "_order": -F.col("growth"),
                "_places": F.lit(num_improvers),
            },
            {
                "role": F.lit("decliner"),
                "_order": F.col("growth"),
                "_places": F.lit(num_decliners),
            },
        ]
    )
    candidates_df = growth_df.filter(F.col("growth").isNotNull()).select("*", roles)
    ranked_df = first_k_per_group(
        candidates_df,
        [*group_cols, "role"],
        max(num_improvers, num_decliners),
        "_order",
        key,
    )
    return ranked_df.filter("position <= _places").drop("_order", "_places")


def above_median_sales(ranked_df: DataFrame) -> DataFrame:
    """Filter an ungrouped `pareto` result to rows with sales strictly above the median."""
    return ranked_df.filter(F.col("sales") > median_from_positions(ranked_df, "sales"))


def high_sales_low_margin(
    ranked_df: DataFrame, max_margin: float | Column = LOW_MARGIN_THRESHOLD
) -> DataFrame:
    """Filter `above_median_sales` to rows with a `margin` strictly below `max_margin`."""
    return above_median_sales(ranked_df).filter(F.col("margin") < max_margin)
