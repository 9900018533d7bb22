"""Tests that line n-grams are generated and shuffled once per part. Text is synthetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from salesmart.llm import edit_candidates
from salesmart.llm.edit_candidates import (
    GRAM_PARTS,
    EditMatchConfig,
    build_rare_gram_lists,
)
from salesmart.llm.scratch import ScratchDir, materialize_result
from tests.llm.support import documents, get_physical_plan, random_text


def test_finds_shared_grams_without_recomputing_all_grams(spark, monkeypatch):
    docs_df = documents(
        spark,
        enumerate([random_text(1), random_text(2), f"{random_text(1, 59)} other"]),
    )
    lines_df = materialize_result(
        docs_df.selectExpr("doc_id AS node", "60 AS n_words", "text AS line")
    )
    plans, original_store = [], ScratchDir.store

    def record_plan_and_store(scratch, df):
        plans.append(get_physical_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchDir, "store", record_plan_and_store)
    with ScratchDir(spark) as scratch:
        members_df = build_rare_gram_lists(
            lines_df, EditMatchConfig(Fraction(1, 5)), scratch
        )
        assert {row.node for row in members_df.collect()} == {0, 2}
    # Expect one scan of a sample of lines to find the frequent n-grams, plus one scan per part.
    assert sum(plan.count("split(line") for plan in plans) == 1 + GRAM_PARTS


def test_frequent_gram_is_spread_across_partitions_as_one_posting_list(cluster_like):
    gram_expr = "CASE WHEN id < 8000 THEN -7 WHEN id < 8003 THEN 5 WHEN id < 8005 THEN 9 ELSE id END"
    postings_df = cluster_like.range(9000).selectExpr(
        f"xxhash64({gram_expr}) AS gram", "id AS node"
    )
    frequent_df = cluster_like.range(1).selectExpr(
        "xxhash64(-7L) AS gram", "7680L AS estimate"
    )
    shared_df = edit_candidates._find_shared_grams(postings_df, frequent_df)
    list_sizes = shared_df.groupBy("list_id").count().orderBy("list_id").collect()
    assert [count for _, count in list_sizes] == [2, 3, 8000]
    partition_sizes = shared_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 1.25 * 8000 / 8


def no_frequent_grams(spark):
    return spark.range(0).selectExpr("id AS gram", "id AS estimate")


def count_shuffled_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    write_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (write_metric.get().value() if write_metric.isDefined() else 0)


def test_reduces_shuffle_records_without_losing_shared_grams(spark):
    postings_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "xxhash64(id % 199000) gram", "id node"
    )
    shared_df = edit_candidates._find_shared_grams(
        postings_df, no_frequent_grams(spark)
    )
    assert sorted(row.node for row in shared_df.collect()) == [
        *range(1000),
        *range(199_000, 200_000),
    ]
    assert (
        0
        < count_shuffled_rows(shared_df._jdf.queryExecution().executedPlan())
        < 200_000 / 50
    )


def test_grams_shared_by_same_lines_form_one_posting_list(spark):
    nodes_by_gram = [*[(1, 2)] * 50, *[(1, 2, 3)] * 20, (1, 3), (4, 4), (5, 5)]
    rows = [(gram, node) for gram, nodes in enumerate(nodes_by_gram) for node in nodes]
    postings_df = spark.createDataFrame(rows, ["gram", "node"]).withColumn(
        "gram", F.xxhash64("gram")
    )
    shared_df = edit_candidates._find_shared_grams(
        postings_df, no_frequent_grams(spark)
    )
    lists_df = shared_df.groupBy("list_id").agg(
        F.sort_array(F.collect_set("node")), F.count("*")
    )
    actual = sorted((nodes, count) for _, nodes, count in lists_df.collect())
    assert actual == [([1, 2], 100), ([1, 2, 3], 60), ([1, 3], 2), ([4], 2), ([5], 2)]
