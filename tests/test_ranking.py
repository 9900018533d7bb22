"""Tests that compare distributed rankings with directly computed reference values."""

from __future__ import annotations

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart.operators import ranking
from salesmart.operators.ordering import (
    SLICE_OFFSET_EXPRESSIONS,
    median,
    number_rows,
    with_rank_metrics,
)
from tests.support.tables import collect_sorted_rows


def make_member_sales(session, *sales):
    return session.range(1).select(
        F.posexplode(F.lit(list(sales))).alias("id", "sales")
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_rank_metrics_match_reference_when_ties_span_slices(request, session):
    rng = Random(3)
    rows = [
        (
            rng.choice(["big", "big", "big", "small", None]),
            n,
            rng.choice([5, 5, n % 23 - 9]),
        )
        for n in range(600)
    ]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "grp string, id int, score long"
    )
    ranked_df = with_rank_metrics(
        df, "score", ["id"], {name: name for name in SLICE_OFFSET_EXPRESSIONS}, ["grp"]
    )

    assert ranked_df.count() == len(rows)
    for row in ranked_df.collect():
        sort_keys = [(-score, n) for group, n, score in rows if group == row.grp]
        prefix_scores = [
            -neg_score
            for neg_score, n in sort_keys
            if (neg_score, n) <= (-row.score, row.id)
        ]
        assert (row.position, row.cumulative) == (
            len(prefix_scores),
            sum(prefix_scores),
        )
        assert row.dense_rank == len(set(prefix_scores))
        assert row.at_or_above == sum(
            -neg_score >= row.score for neg_score, _ in sort_keys
        )
        assert (row.group_rows, row.group_total) == (
            len(sort_keys),
            -sum(s for s, _ in sort_keys),
        )


def test_number_rows_renumbers_large_scores_without_overflow(cluster_like):
    df = cluster_like.range(200).withColumn("position", F.lit(0))
    numbered_df = number_rows(df, 2**62 - F.col("id"), "id")
    assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(200)]


@pytest.mark.parametrize(
    "values", [(4,), (1, 10), (3, 3, 3, 9, None), (8, -2, 5, 5, 7)]
)
def test_median_interpolates_and_skips_nulls(cluster_like, values):
    median_df = cluster_like.range(1).select(
        median(make_member_sales(cluster_like, *values), "sales", "id")
    )
    assert median_df.first()[0] == statistics.median(v for v in values if v is not None)


def test_pareto_count_includes_next_member_at_exact_threshold(spark):
    pareto_df = ranking.pareto(make_member_sales(spark, 40, 20, 20, 10, 10), ["id"])
    assert pareto_df.agg(
        ranking.pareto_count(), ranking.pareto_top_k_share(2)
    ).first() == (4, 0.6)


def test_top_k_variants_break_ties_and_dynamic_top_n_includes_them(spark):
    members_df = make_member_sales(spark, 500, 800, 500, 100, 100)
    assert collect_sorted_rows(
        ranking.top_k(members_df, "sales", "id", 2), "position", "id"
    ) == [(1, 1), (2, 0)]
    assert collect_sorted_rows(
        ranking.bottom_k(members_df, "sales", "id", 1), "id"
    ) == [(3,)]
    assert collect_sorted_rows(ranking.tail_k(members_df, "sales", "id", 1), "id") == [
        (4,)
    ]
    assert collect_sorted_rows(
        ranking.dynamic_top_n(members_df, choices=[2]), "id"
    ) == [(0,), (1,), (2,)]


def test_top_k_share_includes_all_ties_at_cutoff(spark):
    shares_df = ranking.top_k_share_with_ties(
        make_member_sales(spark, 100, *[10] * 50, *[8] * 50), 2
    )
    assert collect_sorted_rows(shares_df) == [(101, 1000, 51, 600, 0.6)]
