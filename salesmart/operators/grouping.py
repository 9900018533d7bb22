"""Reduce a large table by a high-cardinality key while keeping task size bounded."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import union_by_name
from salesmart.session import is_large, estimate_task_count

KEY_BUCKETS = 1 << 16


def reduce_by_key(
    df: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn`, an aggregation or row selection that handles each `key` independently.

    Spark partially aggregates every input split before the shuffle. With a high-cardinality key,
    that holds millions of rows in one task and eliminates few. Large inputs are therefore counted
    by hash bucket and then repartitioned into small tasks before reducing. Map-side aggregation
    is kept where it helps: for low-cardinality keys, and for hot keys that would overload a task.
    """
    if not is_large(df):
        return reduce_fn(df)
    num_tasks = estimate_task_count(df)
    bucket = F.pmod(F.xxhash64(*key), KEY_BUCKETS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    if len(bucket_counts) < KEY_BUCKETS / 2:
        return reduce_fn(df)
    rows_per_task = sum(bucket_counts.values()) / num_tasks
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > rows_per_task
    ]
    reduced = reduce_fn(
        df.filter(~bucket.isin(hot_buckets)).repartition(num_tasks, *key)
    )
    return (
        union_by_name([reduced, reduce_fn(df.filter(bucket.isin(hot_buckets)))])
        if hot_buckets
        else reduced
    )
