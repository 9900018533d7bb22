"""Tests that large tables are reduced in small tasks and full order rows are shuffled only once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart import plans, sql_definitions, streaming
from salesmart.operators import cleaning, merging
from salesmart.session import clone_session
from tests.support.comparison import assert_matches_sql

STATEMENTS = sql_definitions.load()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats a few thousand rows as a large, high-cardinality table."""
    monkeypatch.setattr("salesmart.session.BYTES_PER_TASK", 24_000)
    monkeypatch.setattr("salesmart.operators.grouping.KEY_BUCKETS", 256)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet, keyed by output path."""
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans_by_path[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans_by_path


def test_budget_tracker_sorts_large_backlog_once_in_small_tasks(
    large, sample_dir, written
):
    tracker_df = streaming.stream_budget_tracker(large, sample_dir)
    (plan,) = (plan for path, plan in written.items() if "/orders/batch=" in path)
    assert plan.count("- Sort ") == plan.count("REPARTITION_BY_NUM") == 1
    assert_matches_sql(
        tracker_df.toArrow(), STATEMENTS["stream_budget_tracker"], sample_dir
    )


def test_large_table_hot_and_null_keys_are_deduplicated_before_shuffle(large):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 4 END AS key"
    deduped_df = cleaning.dedup_by_key(
        large.range(60_000).selectExpr(key_expr, "id"), ["key"], F.desc("id")
    )
    assert get_physical_plan(deduped_df).count("row_number(), 1, Partial") == 1
    expected = [(-1, 59_996), (None, 59_997), *((n, 4 * n + 3) for n in range(15_000))]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_kpi_cube_avoids_sorting_input_splits_of_large_table(large, sample_dir):
    cube_df = plans.kpi_cube(large, sample_dir)
    assert "row_number(), 1, Partial" not in get_physical_plan(cube_df)
    assert_matches_sql(cube_df.toArrow(), STATEMENTS["kpi_cube"], sample_dir)


def test_aggregate_changes_scales_partitions_with_input_size(large):
    for row_count in (30_000, 60_000):
        deltas_df = large.range(row_count).selectExpr("id DIV 2 AS key", "1L AS orders")
        changes_df = merging.aggregate_changes(deltas_df.limit(0), deltas_df, ["key"])
        assert changes_df.rdd.getNumPartitions() == row_count // 3000
        assert changes_df.groupBy("sign", "orders").count().collect() == [
            (1, 2, row_count // 2)
        ]


def test_stream_top_products_matches_sql_for_large_backlog(large, sample_dir):
    top_products_df = streaming.stream_top_products(large, sample_dir)
    assert_matches_sql(
        top_products_df.toArrow(), STATEMENTS["stream_top_products"], sample_dir
    )


@pytest.mark.parametrize("job", ["orders_with_lookups", "enriched_sales"])
def test_large_lookups_avoid_extra_shuffle_by_order_id(large, sample_dir, job):
    orders_df = getattr(plans, job)(large, sample_dir)
    assert not re.search(r"hashpartitioning\(order_id", get_physical_plan(orders_df))
    assert_matches_sql(orders_df.toArrow(), STATEMENTS[job], sample_dir)


def test_large_report_groups_only_candidate_duplicate_orders(
    large, sample_dir, written
):
    session = clone_session(large, {"spark.sql.autoBroadcastJoinThreshold": "10m"})
    control_totals_df = plans.sales_report_run(session, sample_dir)
    (plan,) = (plan for path, plan in written.items() if "Fact_Sales" in path)
    assert "LeftSemi" in plan.partition("hashpartitioning(order_id")[2]
    assert_matches_sql(
        control_totals_df.toArrow(), STATEMENTS["sales_report_run"], sample_dir
    )
