"""Tests for query plan properties needed to scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from salesmart import SalesModel, lenient_model, plans, strict_model
from salesmart.operators import ordering
from salesmart.operators.aggregates import sales_by
from salesmart.operators.cleaning import dedup_by_key
from salesmart.operators.joins import Dimension, KeyFrequencies, bloom_prefilter
from salesmart.operators.ranking import pareto
from salesmart.session import materialize, clone_session
from salesmart.sources.sheets import read_sheets
from tests.support.tables import collect_sorted_rows


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_join(session):
    """Build a join where a third of the fact rows share a key and another third have null keys."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 5000) END")
    fact_df = session.range(90_000).select(
        F.col("id").alias("row_id"), join_key.alias("key")
    )
    dimension_df = session.range(5000).selectExpr("string(id) AS key", "id AS number")
    return Dimension(dimension_df, "key", fact_df).join(fact_df, "number")


def test_large_dimension_join_balances_hot_and_null_keys_across_partitions(
    cluster_like, capsys
):
    joined_df = make_skewed_join(cluster_like)
    assert "Broadcast" not in get_explain_output(joined_df, capsys)
    mismatch_count = F.count_if(~F.equal_null(F.col("number").cast("string"), "key"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), mismatch_count)
        .collect()
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 90_000
    assert max(row_count for _, row_count, _ in partition_stats) < 1.25 * 90_000 / 8
    assert not any(mismatches for *_, mismatches in partition_stats)


def test_mark_known_broadcasts_unmatched_keys_for_large_dimension(spark, capsys):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    fact_df = session.range(30_000).selectExpr(
        "id AS row_id", "nullif(id % 10010, 7) AS key"
    )
    marked_df = Dimension(session.range(10_000).toDF("key"), "key", fact_df).mark_known(
        fact_df
    )
    assert "SortMergeJoin" not in get_explain_output(marked_df, capsys)
    assert marked_df.filter("is_known = coalesce(key < 10000, false)").count() == 30_000


def test_validation_only_keys_are_pruned_before_large_shuffle(
    spark, sample_dir, capsys
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    result_df, baseline_df = (
        sales_by(strict_model(s, sample_dir).sales(), "year") for s in (session, spark)
    )
    shuffle_match = re.search(
        r"Input .*\nArguments: hashpartitioning\(order_id",
        get_explain_output(result_df, capsys),
    )
    assert "customer_id" not in shuffle_match[0]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(baseline_df)


def test_small_dimension_is_broadcast(spark, capsys):
    assert "BroadcastHashJoin" in get_explain_output(make_skewed_join(spark), capsys)


def test_dedup_by_key_drops_duplicates_before_shuffle(spark, capsys):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 1, Partial" in get_explain_output(
        dedup_by_key(df, ["key"], "id"), capsys
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    cluster_like, capsys
):
    df = cluster_like.range(200_000).selectExpr("nullif(id, 0) AS key")
    filtered_df = bloom_prefilter(df, df.filter("key IS NULL OR key % 10 = 0"), ["key"])
    assert "SortMergeJoin" not in get_explain_output(filtered_df, capsys)
    row_count, false_positives = filtered_df.agg(
        F.count("*"), F.count_if(F.col("key") % 10 != 0)
    ).first()
    assert row_count - false_positives == 20_000
    assert false_positives < 20


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir, capsys):
    plan = get_explain_output(
        lenient_model(spark, sample_dir).orders.select("line_sales"), capsys
    )
    assert "IsNotNull(price)" in plan
    assert "customer_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        plans.coaching_shortlist,
        plans.drill_through_profiles,
        plans.kpi_cube,
        plans.location_answer_lines,
        plans.model_reconciliation,
        plans.moving_avg_3_months_daily,
        plans.prior_year_sales,
        plans.seasonality_gap,
        plans.sliced_kpis,
        plans.top_customer_share,
    ],
)
def test_plan_scans_orders_once_and_stays_in_jvm(spark, sample_dir, job, capsys):
    plan = get_explain_output(job(spark, sample_dir), capsys)
    assert len(re.findall(r"ReadSchema: struct<row_id", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_four_large_dimensions_share_one_extra_orders_scan(spark, sample_dir):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    sheets = dict(read_sheets(session, sample_dir))
    orders_df = sheets["order_rows"]
    rows_scanned = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    SalesModel(
        sheets | {"order_rows": orders_df.mapInArrow(count_rows, orders_df.schema)}
    ).sales()
    assert rows_scanned.value == orders_df.count()


@pytest.mark.parametrize(("partitions", "hot_keys"), [(8, 0), (1000, 1)])
def test_hot_key_threshold_depends_on_partition_count(spark, partitions, hot_keys):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    df = session.range(0, 20_000, 1, 1).selectExpr("greatest(id, 9) AS key")
    assert len(KeyFrequencies(df, ["key"]).hot_shares("key")) == hot_keys


def test_frequent_value_sketches_are_merged_in_two_levels(spark, sample_dir, capsys):
    plan = get_explain_output(plans.approx_heavy_customers(spark, sample_dir), capsys)
    assert re.search(r"hashpartitioning\(year#\d+L, _merger", plan)
    assert "partial_approx_top_k_combine" in plan


def test_ranking_shuffles_input_once(cluster_like, monkeypatch, capsys):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    ranked_df = pareto(
        cluster_like.range(500).selectExpr("id", "id % 50 AS sales"), ["id"]
    )
    materialized_plans = "".join(
        get_explain_output(df.select("*"), capsys) for df in materialized_dfs
    )
    assert len(re.findall(r"\(\d+\) Exchange", materialized_plans)) == 1
    assert "SortMergeJoin" not in get_explain_output(ranked_df, capsys)
