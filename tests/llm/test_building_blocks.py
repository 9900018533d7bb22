"""Tests for shared operator primitives: salted joins, prefix sums and connected components."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

from pyspark.sql import functions as F

from salesmart.llm.components import to_edges, connected_components
from salesmart.llm.linking import cluster_posting_lists
from salesmart.llm.prefix_sums import prefix_sums
from salesmart.llm.scratch import ScratchDir, materialize_result
from salesmart.llm.skew import salted_join
from salesmart.llm.text import document_key, select_documents
from tests.llm.support import (
    documents,
    reference_connected_components,
    get_physical_plan,
)
from tests.support.tables import collect_sorted_rows


def test_salted_join_spreads_skewed_key_across_partitions(cluster_like):
    skewed_df = cluster_like.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = salted_join(skewed_df, key_counts_df, ["key"], spread_by="id")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 1.5 * 60_000 / 8


def test_prefix_sums_span_partitions_with_single_repartition(cluster_like):
    df = cluster_like.range(3000).selectExpr("id * 7 % 3000 AS key")
    sums_df = prefix_sums(df, F.col("key"), F.col("key"))
    assert collect_sorted_rows(sums_df) == [
        (n, n, n * (n - 1) // 2) for n in range(3000)
    ]
    assert (
        sums_df.select("position", F.spark_partition_id().alias("task")).tail(1)[0].task
        == 7
    )
    assert get_physical_plan(sums_df).count("REPARTITION") == 1


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = Random(1).sample(range(-500, 500), 700)
    path = nodes[:40]
    star = nodes[40:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(path),
        *((max(star), n) for n in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges_df = to_edges(
        spark.createDataFrame(edges, "a long, b long"), F.col("a"), F.col("b")
    )
    with ScratchDir(spark) as scratch:
        actual = dict(collect_sorted_rows(connected_components(edges_df, scratch)))
    assert actual == {
        node: min(component)
        for node, component in reference_connected_components(nodes, edges).items()
    }


def test_long_posting_list_links_outliers_with_bounded_comparisons(spark):
    postings_df = spark.range(1000).selectExpr(
        "0 AS list_id", "id AS node", "0 AS rank", "0 AS traits"
    )
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("high < 997 OR low = 998")

    with ScratchDir(spark) as scratch:
        clusters_df = cluster_posting_lists(
            postings_df, lambda left, right: F.lit(True), verify_pairs, scratch
        )
        assert dict(collect_sorted_rows(clusters_df)) == dict.fromkeys(
            range(997), 0
        ) | {998: 998, 999: 998}
    assert sum(pair_counts) < 4000


def test_select_documents_shuffles_each_side_once(cluster_like):
    docs_df = documents(cluster_like, [(1, "a"), (1, "a"), (1, "b"), (None, None)])
    keys_df = (
        docs_df.filter("NOT text <=> 'b'")
        .select(document_key().alias("document"))
        .distinct()
    )
    selected_df = select_documents(docs_df, materialize_result(keys_df))
    assert get_physical_plan(selected_df).count("Exchange") == 2
    assert collect_sorted_rows(selected_df, "doc_id", "text") == [
        (None, None),
        (1, "a"),
    ]


def test_scratch_cleanup_deletes_intermediates_and_preserves_results(spark):
    with ScratchDir(spark) as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = materialize_result(intermediate_df)
    assert not Path(urlparse(intermediate_df.inputFiles()[0]).path).exists()
    assert result_df.count() == 3
