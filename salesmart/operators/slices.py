"""Range partitioning helpers for parallelising operations that depend on key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_PARTITION = 32


def range_partition_id(df: DataFrame, key: Column, num_partitions: int) -> Column:
    """Return a row's zero-based id among at most `num_partitions` ascending ranges of `key`.

    Equal keys share a partition. Bounds are computed eagerly from a sample whose size depends only
    on `num_partitions`, so later reads of `df` get the same ids without a shuffle. The sample only
    affects partition balance. `df` is scanned twice and should already be stored.
    """
    keys_df = df.select(F.struct(key.alias("value")).alias("key"))
    is_sampled = (
        F.pmod(F.xxhash64("key"), max(df.count(), 1))
        < num_partitions * SAMPLES_PER_PARTITION
    )
    sample_df = keys_df.filter(is_sampled).agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    stride = F.ceil(F.size("keys") / num_partitions)
    bounds_df = sample_df.select(
        F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0)).alias("keys")
    )
    bounds_json, num_bounds = bounds_df.select(
        F.to_json("keys"), F.size("keys")
    ).first()
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), bounds_df.schema["keys"].dataType)
    )
    return search_sorted_bounds(F.struct(key.alias("value")), bounds, num_bounds)


def search_sorted_bounds(key: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the ascending `bounds` that are less than or equal to `key`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    step_sizes = [1 << power for power in range(num_bounds.bit_length(), -1, -1)]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance)
