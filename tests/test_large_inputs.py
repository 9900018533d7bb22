"""Test that per-task memory and shuffle counts stay bounded as inputs grow."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart import plans, sql_definitions, streaming
from salesmart.operators.aggregates import kpis_at_levels
from salesmart.operators.grid import JoinGrid
from salesmart.operators.joins import Dimension
from salesmart.operators.merging import upsert_changes
from salesmart.session import clone_session
from tests.support.comparison import assert_matches_sql
from tests.support.tables import collect_sorted_rows

STATEMENTS = sql_definitions.load()


def count_plan_nodes(df, node_pattern):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"- {node_pattern}", plan))


def count_partitions(df):
    return df.rdd.getNumPartitions()


@pytest.fixture
def no_broadcasts(spark):
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_tasks(no_broadcasts, monkeypatch):
    """Return a session with a target task size of 1,000 `range` rows."""
    monkeypatch.setattr("salesmart.session.BYTES_PER_TASK", 8000, raising=False)
    return no_broadcasts


@pytest.fixture
def order_sorts(monkeypatch):
    """Count the sorts per write to a stored orders table, including any to partition by sign."""
    sort_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        if "/orders/batch=" in path:
            sort_counts.append(
                count_plan_nodes(writer._df, "Sort ") + ("/sign=" not in path)
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return sort_counts


def test_daily_sales_sorts_backlog_once_before_and_after_shuffle(
    spark, shop_dir, order_sorts
):
    streaming.stream_daily_sales(spark, shop_dir)
    assert order_sorts == [2]


def test_shuffle_join_partitions_scale_with_row_count(small_tasks):
    def build_join(count):
        df = small_tasks.range(count).selectExpr("id AS row_id", "id % 500 AS key")
        return Dimension(small_tasks.range(500).toDF("key"), "key", df).keep_known(df)

    assert [count_partitions(build_join(count)) for count in (50_000, 100_000)] == [
        50,
        100,
    ]


def test_multilevel_distinct_count_partitions_scale_with_row_count(small_tasks):
    levels = {"year": ["year"], "total": []}
    for count in (20_000, 40_000):
        orders_df = small_tasks.range(count).selectExpr(
            "nullif(id % 2, 0) AS year",
            "nullif(id % 1001, 0) AS customer_id",
            "2 AS line_sales",
        )
        kpi_df = kpis_at_levels(orders_df, levels, ["sales", "active_customers"])
        assert (
            count_plan_nodes(
                kpi_df, rf"Exchange .*, {count // 500}\), REPARTITION_BY_NUM"
            )
            == 2
        )
        assert set(collect_sorted_rows(kpi_df)) == {
            ("total", None, 2 * count, 1000),
            ("year", None, count, 1000),
            ("year", 1, count, 1000),
        }


def test_enriched_sales_are_shuffled_once_for_four_large_dimensions(
    no_broadcasts, sample_dir
):
    sales_df = plans.enriched_sales(no_broadcasts, sample_dir)
    # One shuffle for deduplication, one shared by all lookups, and one per dimension table.
    assert count_plan_nodes(sales_df, "Exchange") == 2 + 4
    assert_matches_sql(sales_df.toArrow(), STATEMENTS["enriched_sales"], sample_dir)


def test_grid_join_matches_once_and_balances_skewed_and_null_keys(no_broadcasts):
    df = no_broadcasts.range(60_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 1009) AS c",
        "if(id % 3 = 0, id % 1013, NULL) AS a",
    )
    df = df.withColumn("b", F.col("id") % 1019)
    lookups = {
        k: no_broadcasts.range(1000).selectExpr(f"id {k}", f"id found_{k}")
        for k in "abc"
    }
    hot_keys = {"a": [], "b": [], "c": [0]}
    joined = JoinGrid({"c": 4, "a": 3, "b": 2}).left_join(df, lookups, hot_keys, "id")
    is_valid = F.expr(
        " AND ".join(f"found_{k} <=> if({k} < 1000, {k}, NULL)" for k in "abc")
    )
    stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(is_valid))
        .collect()
    )
    assert (
        sum(count for _, count, _ in stats)
        == sum(count for *_, count in stats)
        == 60_000
    )
    assert max(count for _, count, _ in stats) < 1.25 * 60_000 / 24


def test_upsert_partitions_scale_with_row_count(small_tasks):
    def build_changes(count):
        stored, incoming = (
            small_tasks.range(count).withColumn("place", F.lit(n)) for n in (2, 1)
        )
        return upsert_changes(stored, incoming, ["id"], "place")

    assert [count_partitions(build_changes(count)) for count in (25_000, 50_000)] == [
        50,
        100,
    ]


def test_monthly_summary_sorts_initial_load_only_to_deduplicate(
    spark, shop_dir, order_sorts
):
    plans.monthly_summary_refresh(spark, shop_dir)
    assert order_sorts[0] == 2


def test_budget_tracker_sorts_backlog_only_to_deduplicate(spark, shop_dir, order_sorts):
    streaming.stream_budget_tracker(spark, shop_dir)
    assert order_sorts == [2]


def test_cube_does_not_shuffle_members_per_level(no_broadcasts, sample_dir):
    cube_df = plans.kpi_cube(no_broadcasts, sample_dir)
    assert count_plan_nodes(cube_df, "Exchange hashpartitioning.*member") == 0
    assert_matches_sql(cube_df.toArrow(), STATEMENTS["kpi_cube"], sample_dir)


def test_top_products_sorts_backlog_only_to_deduplicate(spark, shop_dir, order_sorts):
    streaming.stream_top_products(spark, shop_dir)
    assert order_sorts == [2]


def test_micro_batch_is_not_shuffled_per_dimension(
    no_broadcasts, sample_dir, monkeypatch
):
    monkeypatch.delattr("salesmart.operators.joins.salted_join")
    sales_df = streaming.stream_enriched_sales(no_broadcasts, sample_dir)
    assert_matches_sql(
        sales_df.toArrow(), STATEMENTS["stream_enriched_sales"], sample_dir
    )


def test_lenient_lookups_share_one_shuffle_and_keep_unmatched_orders(
    no_broadcasts, sample_dir
):
    orders_df = plans.orders_with_lookups(no_broadcasts, sample_dir)
    assert count_plan_nodes(orders_df, "Exchange") == 2 + 4
    assert_matches_sql(
        orders_df.toArrow(), STATEMENTS["orders_with_lookups"], sample_dir
    )
