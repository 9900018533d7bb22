"""Global running totals without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.slices import range_partition_id
from salesmart.session import shuffle_partitions


def prefix_sums(df: DataFrame, order: Column, weight: Column) -> DataFrame:
    """Add each row's zero-based `position` in `order` and `offset`, the total preceding weight.

    Rows are range-partitioned by `order`. Per-partition totals, one row each, give every
    partition's starting offset, and a window computes the running total within the partition. Rows
    are shuffled once. `df` is scanned several times and should be materialized.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    with_partition_id = df.withColumns(
        {"_part": range_partition_id(df, order, n_partitions), "_weight": weight}
    )
    totals = with_partition_id.groupBy("_part").agg(
        F.count("*").alias("rows"), F.sum("_weight").alias("weight")
    )
    totals_window = Window.orderBy("_part")
    offsets = totals.select(
        "_part",
        (F.sum("rows").over(totals_window) - F.col("rows")).alias("_rows_before"),
        (F.sum("weight").over(totals_window) - F.col("weight")).alias("_weight_before"),
    )
    row_window = (
        Window.partitionBy("_part")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "position": F.col("_rows_before") + F.row_number().over(row_window) - 1,
        "offset": F.col("_weight_before")
        + F.sum("_weight").over(row_window)
        - F.col("_weight"),
    }
    partitioned = with_partition_id.repartitionById(n_partitions, "_part").join(
        F.broadcast(offsets), "_part", "left"
    )
    return partitioned.withColumns(running_totals).drop(
        "_part", "_weight", "_rows_before", "_weight_before"
    )
