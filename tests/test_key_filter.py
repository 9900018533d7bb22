"""Test the accuracy and driver memory footprint of the pre-shuffle Bloom filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.joins import bloom_prefilter
from salesmart.session import clone_session


def broadcast_bytes(node):
    if node.nodeName() == "BroadcastExchange":
        return node.metrics().apply("dataSize").value()
    return sum(
        broadcast_bytes(node.children().apply(n)) for n in range(node.children().size())
    )


@pytest.mark.parametrize(("keys", "megabytes"), [(100_000, 2), (5_000_000, 36)])
def test_bloom_is_small_with_no_false_negatives_and_few_false_positives(
    spark, keys, megabytes
):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    df = session.range(keys - 100_000, keys + 100_000)
    filtered_df = bloom_prefilter(df, session.range(keys), ["id"])
    counts_df = filtered_df.agg(
        F.count_if(F.col("id") < keys), F.count_if(F.col("id") >= keys)
    )
    ((true_positives, false_positives),) = counts_df.collect()
    assert true_positives == 100_000
    assert false_positives < 1000
    assert (
        0
        < broadcast_bytes(counts_df._jdf.queryExecution().executedPlan())
        < megabytes * 10**6
    )
