"""Test sketches against exact results and fitted models against their expected properties."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from salesmart import plans, sql_definitions
from salesmart.operators.segments import assign_segments
from tests.support.awkward import make_edge_case_tables
from tests.support.comparison import run_sql
from tests.support.tables import (
    add_rows,
    make_minimal_tables,
    order,
    collect_sorted_rows,
    write_inputs,
)


def select(statement, data_dir):
    table = run_sql(sql_definitions.with_model_ctes(statement), data_dir)
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_close_counts(actual, expected):
    """Assert that rows match exactly, except for a tolerance on the count in the last column."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(0.10 * exact, 3) for error, exact in errors)
    assert np.mean([error <= max(0.05 * exact, 2) for error, exact in errors]) >= 0.95


def test_active_customers_merged_from_monthly_sketches(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(state_code) = 1, 'total', 'state'), state_code, grain, period_start,
               count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, date_trunc(nullif(grain, 'all'), order_date)::DATE AS period_start
            FROM lenient_orders, unnest(['month', 'quarter', 'year', 'all']) AS grains (grain)
        )
        GROUP BY grain, period_start, ROLLUP (state_code)
    """
    actual = collect_sorted_rows(plans.approx_active_customers(spark, data_dir))
    assert_close_counts(actual, select(exact_sql, data_dir))


def test_rolling_active_customers(spark, data_dir):
    query = "SELECT order_date, list(customer_id) FROM lenient_orders GROUP BY 1"
    customers_by_day = dict(select(query, data_dir))
    expected = []
    for window_days in (7, 14, 30, 90, 180, 360):
        window = Counter()
        day = min(*customers_by_day, date(2021, 1, 1))
        while day <= max(customers_by_day):
            window.update(customers_by_day.get(day, ()))
            for customer in customers_by_day.get(day - timedelta(window_days), ()):
                window[customer] -= 1
                if not window[customer]:
                    del window[customer]
            if day.year >= 2021:
                expected.append(
                    (day, window_days, window.total(), len(window) - (None in window))
                )
            day += timedelta(1)
    assert_close_counts(
        collect_sorted_rows(plans.approx_rolling_active_customers(spark, data_dir)),
        expected,
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = (
        "SELECT state_code, year, list(line_sales) FROM lenient_orders GROUP BY 1, 2"
    )
    values = {
        (state, year): sorted(amounts)
        for state, year, amounts in select(query, data_dir)
    }
    actual = collect_sorted_rows(plans.approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(values)
    for state, year, percentile, orders, value in actual:
        low_rank, high_rank = (
            fn(values[state, year], value) for fn in (bisect_left, bisect_right)
        )
        assert orders == len(values[state, year])
        assert low_rank < high_rank
        assert low_rank <= (percentile / 100 + 0.001) * orders + 1
        assert high_rank >= (percentile / 100 - 0.001) * orders - 1


def test_quantile_preserves_decimal_beyond_double_precision(spark, tmp_path):
    price = Decimal("12345715949336.7369")
    input_dir = write_inputs(
        tmp_path, order_rows=[order(1, "o1", "2022-01-01", price=price)]
    )
    quantiles_df = plans.approx_order_value_quantiles(spark, input_dir)
    assert set(collect_sorted_rows(quantiles_df, "order_value")) == {(price,)}


def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(
    spark, data_dir
):
    counts_sql = """
        SELECT year, customer_id, count(*), sum(count(*)) OVER (PARTITION BY year)::BIGINT
        FROM lenient_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
    """
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(plans.approx_heavy_customers(spark, data_dir))
    }
    for year, customer, orders, year_orders in select(counts_sql, data_dir):
        if (year, customer) in actual:
            assert orders >= 0.002 * year_orders
            expected_orders = pytest.approx(orders, abs=0.001 * year_orders)
            assert actual.pop((year, customer)) == (expected_orders, year_orders)
        else:
            assert orders <= 0.003 * year_orders
    assert not actual


def assert_balanced(spark, data_dir):
    cells = collect_sorted_rows(plans.budget_rebalance(spark, data_dir))
    annual = select(
        "SELECT * FROM annual_budgets WHERE revenue > 0 ORDER BY 1", data_dir
    )
    phasing = select(
        "SELECT * FROM allocations WHERE allocation > 0 ORDER BY 1", data_dir
    )
    sales_sql = """
        SELECT location_id, month_number, sum(line_sales) FROM facts
        WHERE year IN (2021, 2022) GROUP BY ALL
    """
    sales = {
        (location, month): amount
        for location, month, amount in select(sales_sql, data_dir)
    }
    assert [cell[:3] for cell in cells] == [
        (location, month, max(sales.get((location, month), 1), 1))
        for location, _ in annual
        for month, _ in phasing
    ]

    base, budget = np.array([c[2:] for c in cells], float).T.reshape(
        2, len(annual), len(phasing)
    )
    amounts, weights = (
        np.array([value for _, value in rows], float) for rows in (annual, phasing)
    )
    np.testing.assert_allclose(budget.sum(axis=1), amounts, rtol=1e-10)
    np.testing.assert_allclose(
        budget.sum(axis=0) / amounts.sum(), weights / weights.sum(), 1e-10
    )
    factors = budget / base
    np.testing.assert_allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], 1e-10
    )


def test_rebalancing_scales_sales_to_match_both_marginal_totals(spark, data_dir):
    assert_balanced(spark, data_dir)


def test_rebalancing_converges_when_each_location_sold_in_one_month_only(
    spark, tmp_path
):
    rows = [
        order(
            month, f"o{month}", f"2021-{month:02}-01", location_id=location, price=10**9
        )
        for month, location in ((1, "l1"), (2, "l2"), (3, "l4"))
    ]
    assert_balanced(
        spark, write_inputs(tmp_path, **make_minimal_tables() | {"order_rows": rows})
    )


def test_sales_model_is_null_when_income_and_population_are_collinear(spark, tmp_path):
    tables = make_minimal_tables()
    for location in tables["location_sheet"]:
        location["median_income"] = 3 * location["population"]
    fitted_df = plans.location_sales_model(spark, write_inputs(tmp_path, **tables))
    assert (
        collect_sorted_rows(fitted_df, "expected_sales", "income_coef")
        == [(None, None)] * 4
    )


@pytest.mark.parametrize(("size", "limit"), [("sf0.001", 1.2), ("sf0.1", 0.9)])
def test_forecast_error_relative_to_mean_baseline(
    spark, data_root, tmp_path, size, limit
):
    input_dir = str(data_root / size)
    rows = plans.daily_sales_forecast(spark, input_dir, str(tmp_path)).collect()
    forecast_error, baseline_error = (
        sum(abs(row[column] - float(row.actual)) for row in rows)
        for column in ("forecast", "baseline")
    )
    assert forecast_error <= limit * baseline_error
    metrics_df = spark.read.parquet(str(tmp_path / "held_out_error")).filter(
        "level = 'total'"
    )
    assert metrics_df.first().error_ratio == pytest.approx(
        forecast_error / baseline_error
    )


def test_forecast_is_unbiased_for_intermittent_sales(spark, tmp_path):
    days = (date(2021, 1, 5) + timedelta(5 * i) for i in range(160))
    rows = [order(i, f"o{i}", day.isoformat()) for i, day in enumerate(days)]
    plans.daily_sales_forecast(
        spark, write_inputs(tmp_path, order_rows=rows), str(tmp_path)
    )
    metrics_df = spark.read.parquet(str(tmp_path / "held_out_error")).filter(
        "level = 'total'"
    )
    assert abs(metrics_df.first().forecast_bias) < 0.05


def test_forecast_includes_actual_sales_and_training_mean(spark, awkward_dir):
    query = """
        WITH split AS (SELECT max(day) - 90 AS last_trained FROM lenient_calendar)
        SELECT state_code, day, sum(if(order_date = day, line_sales, 0)),
               sum(line_sales) FILTER (year >= 2021 AND order_date <= last_trained)
                   / (last_trained - DATE '2020-12-31') AS baseline
        FROM lenient_orders, lenient_calendar JOIN split ON day > last_trained
        GROUP BY state_code, day, last_trained HAVING baseline IS NOT NULL
        ORDER BY state_code NULLS FIRST, day
    """
    rows = collect_sorted_rows(
        plans.daily_sales_forecast(spark, awkward_dir).drop("forecast")
    )
    assert rows == [
        (*row[:3], pytest.approx(row[3])) for row in select(query, awkward_dir)
    ]


def test_holdout_orders_do_not_leak_into_forecast(spark, tmp_path):
    tables = make_edge_case_tables(5, date(2021, 9, 30), orders=4000)
    before_df = plans.daily_sales_forecast(spark, write_inputs(tmp_path, **tables))
    holdout = [
        order(10**6 + n, f"x{n}", "2021-07-03", location_id="LOC-1") for n in range(500)
    ]
    add_rows(tmp_path, "order_rows", holdout)
    after_df = plans.daily_sales_forecast(spark, str(tmp_path))
    assert collect_sorted_rows(before_df.drop("actual")) == collect_sorted_rows(
        after_df.drop("actual")
    )
    assert collect_sorted_rows(before_df) != collect_sorted_rows(after_df)
    assert not before_df.filter("forecast > 0").isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_are_compact_ordered_and_stable(
    spark, cluster_like, data_root, tmp_path, size
):
    input_dir = str(data_root / size)
    actual = collect_sorted_rows(
        plans.customer_segments(spark, input_dir, str(tmp_path))
    )
    customers_sql = """
        SELECT member_id, sales, orders, margin FROM members
        WHERE dimension = 'customer' AND sales > 0 ORDER BY 1
    """
    assert [row[:4] for row in actual] == select(customers_sql, input_dir)

    sales, orders, margin, segment = np.array([row[1:] for row in actual], float).T
    features = np.column_stack([np.log(sales), np.log(orders), margin.clip(0, 1)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    masks = [segment == segment_id for segment_id in range(1, 6)]
    inertia = sum(
        ((features[mask] - features[mask].mean(axis=0)) ** 2).sum() for mask in masks
    )
    assert inertia <= 0.4 * (features**2).sum()
    assert np.all(np.diff([sales[mask].mean() for mask in masks]) < 0)

    sizes = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "segments")), "segment", "customers"
    )
    assert sizes == [
        (segment_id, mask.sum()) for segment_id, mask in enumerate(masks, start=1)
    ]
    assert (
        collect_sorted_rows(plans.customer_segments(cluster_like, input_dir)) == actual
    )


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    amounts = [Decimal(10**9), *(100 + Decimal(n) / 10_000 for n in range(kinds - 1))]
    rows = [(amount, 2, 0.3) for amount in amounts for _ in range(40)]
    customers_df = spark.createDataFrame(
        rows, "sales decimal(38,4), orders long, margin double"
    )
    segments = [
        s
        for _, s in collect_sorted_rows(
            assign_segments(customers_df, 5).distinct(), "sales", "segment"
        )
    ]
    assert len(segments) == kinds
    assert segments == sorted(segments, reverse=True)
    assert set(segments) == set(range(1, min(kinds, 5) + 1))
