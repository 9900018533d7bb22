"""Tests that large near-duplicate groups are clustered without all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.llm.linking import cluster_posting_lists, pairs_within_lists
from salesmart.llm.scratch import ScratchDir
from tests.support.tables import collect_sorted_rows


def test_unmatched_pivot_preserves_connectivity_with_bounded_comparisons(spark):
    postings_df = spark.range(500).selectExpr(
        "0 AS list_id", "id AS node", "0 AS rank", "0 AS traits"
    )
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("(low > 0 AND high < 499) OR (low = 77 AND high = 499)")

    with ScratchDir(spark) as scratch:
        clusters_df = cluster_posting_lists(
            postings_df, lambda left, right: F.lit(True), verify_pairs, scratch
        )
        assert dict(collect_sorted_rows(clusters_df)) == dict.fromkeys(range(1, 500), 1)
    assert sum(pair_counts) < 20 * 500


def test_short_list_pairs_merge_into_long_list_cluster(spark):
    def is_candidate_pair(left, right):
        return left == right

    long_list_df = spark.range(20).selectExpr(
        "0 AS list_id", "id AS node", "0 AS rank", "1L AS traits"
    )
    short_list_df = spark.range(19, 24).selectExpr(
        "1 AS list_id", "id AS node", "id % 2 AS traits"
    )
    pairs_df = pairs_within_lists(short_list_df, is_candidate_pair)
    assert collect_sorted_rows(pairs_df) == [(19, 21), (19, 23), (20, 22), (21, 23)]
    with ScratchDir(spark) as scratch:
        clusters_df = cluster_posting_lists(
            long_list_df, is_candidate_pair, lambda df: df, scratch, pairs_df
        )
        assert dict(collect_sorted_rows(clusters_df)) == dict.fromkeys(range(24), 0) | {
            20: 20,
            22: 20,
        }
