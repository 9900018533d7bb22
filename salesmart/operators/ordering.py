"""Row numbers, ranks and running totals over tables too large to sort in one task.

An unpartitioned window moves every row to a single task, and a window partitioned by year or
state is little better. Instead, the table is range-partitioned into slices with one shuffle.
Windows run within each slice, and its first and last rows provide the offsets for other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, column, or_zero
from salesmart.operators.slices import range_partition_id
from salesmart.session import materialize, shuffle_partitions

# Offsets that turn slice-local metrics into group-wide ones, using the `_slice_offsets` columns.
SLICE_OFFSET_EXPRESSIONS = {
    "position": "_rows_before",
    "dense_rank": "_scores_above",
    "at_or_above": "_rows_before + if(_score = _lowest, _ties_after, 0)",
    "cumulative": "_total_before",
    "group_rows": "_other_rows",
    "group_total": "_other_total",
}


def with_rank_metrics(
    df: DataFrame,
    score: ColumnOrName,
    tie_breakers: Sequence[ColumnOrName],
    metrics: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add rank metrics per group, ordered by descending `score`, then ascending `tie_breakers`.

    The score must be numeric and non-null. `metrics` maps each output column to one of:

    - `position`: the 1-based row number.
    - `dense_rank`: the rank of the row's score among the distinct scores.
    - `at_or_above`: the number of rows whose score is at least as high.
    - `cumulative`: the running total of the scores, including the current row.
    - `group_rows`, `group_total`: the row count and total score of the whole group.

    The range partitioning key includes the tie-breakers, so a dominant score does not cause skew.
    """
    scored = materialize(df.withColumn("_score", column(score)))
    num_slices = shuffle_partitions(df.sparkSession)
    sort_cols = (*map(F.col, within), -F.col("_score"), *map(column, tie_breakers))
    sort_key = F.struct(
        *(sort_col.alias(f"part_{n}") for n, sort_col in enumerate(sort_cols))
    )
    with_slice_id = scored.withColumn(
        "_slice", range_partition_id(scored, sort_key, num_slices)
    )

    slice_window = Window.partitionBy("_slice", *within)
    by_score = slice_window.orderBy(F.desc("_score"))
    by_position = slice_window.orderBy(F.desc("_score"), *tie_breakers)
    local_metrics = {
        "position": F.row_number().over(by_position).cast("long"),
        "dense_rank": F.dense_rank().over(by_score).cast("long"),
        "at_or_above": F.count("*").over(by_score),
        "cumulative": F.sum("_score").over(
            by_position.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "group_rows": F.count("*").over(slice_window),
        "group_total": F.sum("_score").over(slice_window),
    }
    # Only sum the scores when requested, since the sum may overflow.
    if not {"cumulative", "group_total"} & set(metrics.values()):
        local_metrics |= {"cumulative": F.lit(0), "group_total": F.lit(0)}
    local_cols = {f"_{metric}": value for metric, value in local_metrics.items()}
    partitioned = materialize(
        with_slice_id.repartitionById(num_slices, "_slice").withColumns(local_cols)
    )

    # Only groups that span a slice boundary need offsets, and a slice has at most two of those.
    offsets = F.broadcast(_slice_offsets(partitioned, within).filter("_other_rows > 0"))
    join_key = F.struct("_slice", *within)
    joined = partitioned.withColumn("_place", join_key).join(offsets, "_place", "left")
    global_metrics = {
        name: F.col(f"_{metric}") + or_zero(F.expr(SLICE_OFFSET_EXPRESSIONS[metric]))
        for name, metric in metrics.items()
    }
    return joined.withColumns(global_metrics).select(
        *dict.fromkeys([*df.columns, *metrics])
    )


def _slice_offsets(partitioned: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute, per slice and group, the metric offsets contributed by the group's other slices.

    Only the first and last rows of each slice are needed, so each group fits in one task.
    """
    boundary_rows = partitioned.filter("_position IN (1, _group_rows)")
    by_group = (
        boundary_rows.repartition(*within) if within else boundary_rows.repartition(1)
    )
    slice_stats = by_group.groupBy("_slice", *within).agg(
        F.max("_group_rows").alias("rows"),
        F.max("_group_total").alias("total"),
        F.max("_dense_rank").alias("scores"),
        F.max("_score").alias("highest"),
        F.min("_score").alias("_lowest"),
        F.min("_at_or_above").alias("leading_rows"),
    )

    slice_id = F.col("_slice")
    group_window = Window.partitionBy(*within)
    by_slice = group_window.orderBy(slice_id)
    preceding_slices = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    tie_window = Window.partitionBy(*within, "highest").orderBy(slice_id.desc())
    with_ties = slice_stats.withColumns(
        {
            "tie_goes_on": F.col("_lowest").eqNullSafe(
                F.lead("highest").over(by_slice)
            ),
            "tied_onwards": F.sum("leading_rows").over(tie_window),
        }
    )
    scores_ending_in_slice = F.col("scores") - F.col("tie_goes_on").cast("long")
    ties_after = F.when(F.col("tie_goes_on"), F.lead("tied_onwards").over(by_slice))
    return with_ties.select(
        F.struct("_slice", *within).alias("_place"),
        "_lowest",
        or_zero(F.sum("rows").over(preceding_slices)).alias("_rows_before"),
        or_zero(F.sum("total").over(preceding_slices)).alias("_total_before"),
        or_zero(F.sum(scores_ending_in_slice).over(preceding_slices)).alias(
            "_scores_above"
        ),
        or_zero(ties_after).alias("_ties_after"),
        (F.sum("rows").over(group_window) - F.col("rows")).alias("_other_rows"),
        (F.sum("total").over(group_window) - F.col("total")).alias("_other_total"),
    )


def number_rows(
    df: DataFrame, score: ColumnOrName, *tie_breakers: ColumnOrName
) -> DataFrame:
    """Add a 1-based `position`, ordered by descending `score`, then ascending `tie_breakers`."""
    return with_rank_metrics(df, score, tie_breakers, {"position": "position"})


def median(df: DataFrame, name: str, key: str) -> Column:
    """Return the exact, interpolated median of a column's non-null values as a scalar subquery.

    Spark's built-in `median` collects every distinct value in one task. `key` identifies the rows.
    """
    values = df.select(key, name).filter(F.col(name).isNotNull())
    metrics = {"position": "position", "members": "group_rows"}
    return median_from_positions(with_rank_metrics(values, name, [key], metrics), name)


def median_from_positions(ranked: DataFrame, name: str) -> Column:
    """Compute `median` from a precomputed `position` by that column and row count (`members`)."""
    return (
        ranked.filter("abs(2 * position - members - 1) <= 1").agg(F.avg(name)).scalar()
    )
