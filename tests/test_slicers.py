"""Slicer tests for reports, budgets and drill-throughs, with hand-computed shop dataset results."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from salesmart import SlicedModel, Slicers, plans, sql_definitions, strict_model
from salesmart.plans.budgeting.tracking import DateRange
from salesmart.plans.reporting.pages import DATASETS
from tests.support.comparison import assert_matches_sql
from tests.support.tables import (
    make_minimal_tables,
    order,
    collect_sorted_rows,
    write_inputs,
)


def test_slicers_apply_to_shares_ranks_and_budget(spark, shop_dir, tmp_path):
    slicers = Slicers(years=[2022], months=[3, 12], products=["p1", "p2"])
    pages_df = plans.sliced_report_run(spark, shop_dir, str(tmp_path), slicers=slicers)
    assert collect_sorted_rows(
        pages_df.filter("page IN ('budget', 'executive', 'team')")
    ) == [
        ("budget", "l1", 0, 0, 3, None, approx(33)),
        ("budget", "l2", 300, 1 / 3, 2, None, approx(30)),
        ("budget", "l3", 600, 2 / 3, 1, None, 0),
        ("budget", "l4", 0, 0, 3, None, approx(15)),
        ("executive", "all", 900, 1, 1, None, None),
        ("team", "e1", 300, 1 / 3, 2, None, None),
        ("team", "e2", 600, 2 / 3, 1, 200, None),
    ]
    answers_df = spark.read.parquet(str(tmp_path / "management_answers"))
    sales_answers_df = answers_df.filter(
        "item IN ('sales', 'sales_growth', 'year_sales')"
    )
    assert collect_sorted_rows(sales_answers_df, "item", "label", "value") == [
        ("sales", None, 900),
        ("sales_growth", "2021", 3.5),
        ("year_sales", "2022", 900),
    ]


def test_empty_slicers_publish_unfiltered_dashboard(spark, awkward_dir, tmp_path):
    plans.sliced_report_run(spark, awkward_dir, str(tmp_path), slicers=Slicers())
    statements = sql_definitions.load()
    for name in DATASETS:
        published = spark.read.parquet(str(tmp_path / "dashboard" / name)).toArrow()
        assert_matches_sql(published, statements[f"dashboard_{name}"], awkward_dir)


@pytest.mark.parametrize(
    ("slicers", "title"),
    [
        (Slicers(cities=["Town 3"]), "All years"),
        (Slicers(cities=["Town 3"], years=[2021]), "2021"),
    ],
)
def test_title_uses_selected_dates_not_sales_dates(spark, shop_dir, slicers, title):
    assert (
        plans.headline_kpis(spark, shop_dir, slicers).first().title
        == f"Sales trend | {title}"
    )


def test_partial_month_uses_same_prior_year_days_and_prorated_budget(spark, tmp_path):
    tables = make_minimal_tables()
    tables["order_rows"].append(order(11, "o10", "2022-03-16"))
    slicers = Slicers(years=[2023], states=["XB"])
    kpis_df = plans.sliced_kpis(spark, write_inputs(tmp_path, **tables), slicers)
    assert collect_sorted_rows(
        kpis_df, "month_number", "sales", "py_sales", "budget"
    ) == [
        (1, 0, 0, approx(21)),
        (2, 0, 0, approx(21)),
        (3, 300, 300, approx(42 * 15 / 31)),
    ]


def test_date_range_budget_is_prorated_by_day(spark, shop_dir):
    year_end_range = DateRange(date(2022, 12, 31), date(2023, 1, 31))
    future_range = DateRange(date(2030, 1, 1))
    budget_df = plans.budget_for_selected_dates(
        spark, shop_dir, {"turn": year_end_range, "later": future_range}
    )
    year_end_df = budget_df.filter("selection = 'turn'")
    weight = 0.05 * 32 / 31
    assert collect_sorted_rows(
        year_end_df, "location_id", "actual", "budget", "status"
    ) == [
        (None, 600, approx(520 * weight), "Met / Exceeded"),
        ("l1", 0, approx(220 * weight), "Missed"),
        ("l2", 0, approx(200 * weight), "Missed"),
        ("l3", 600, None, "No budget"),
        ("l4", 0, approx(100 * weight), "Missed"),
    ]
    assert (
        collect_sorted_rows(budget_df.filter("selection = 'later'"), "actual", "status")
        == [(0, "No budget")] * 5
    )


def test_only_date_and_location_slicers_apply_to_budget(spark, shop_dir):
    slicers = Slicers(years=[2021], states=["XB"], customers=["c3"], products=["p10"])
    selections = {"marches": DateRange(months=[3])}
    march_df = plans.budget_for_selected_dates(
        spark, shop_dir, selections, slicers=slicers
    )
    assert collect_sorted_rows(march_df, "location_id", "actual", "variance") == [
        (None, 200, approx(158)),
        ("l1", 200, approx(178)),
        ("l2", 0, approx(-20)),
    ]
    yearly_df = plans.budget_status(spark, shop_dir, slicers=slicers)
    assert collect_sorted_rows(
        yearly_df, "location_id", "year", "actual", "budget", "status"
    ) == [
        ("l1", 2021, 200, 220, "Near target"),
        ("l2", 2021, 0, 200, "Missed"),
    ]


def test_prior_year_sales_bypass_year_slicer_but_keep_month_slicer(spark, shop_dir):
    result_df = plans.prior_year_sales(
        spark, shop_dir, slicers=Slicers(years=[2022], months=[3])
    )
    assert collect_sorted_rows(
        result_df.filter("grain = 'year'"), "product_id", "cy_sales", "py_sales"
    ) == [
        ("p1", 300, None),
        ("p10", None, 200),
        ("p2", None, 200),
    ]


def test_drill_through_returns_breakdowns_for_requested_member(spark, shop_dir):
    page_df = plans.member_drill_through(
        spark, shop_dir, [("location", "l2")], Slicers()
    )
    assert collect_sorted_rows(
        page_df, "breakdown", "item", "sales", "profit", "share", "sales_rank"
    ) == [
        ("customer", "c1", 300, 120, 0.6, 1),
        ("customer", "c2", 200, 30, 0.4, 2),
        ("month", "2021-03", 200, 30, 0.4, 2),
        ("month", "2022-03", 300, 120, 0.6, 1),
        ("product", "p1", 300, 120, 0.6, 1),
        ("product", "p2", 200, 30, 0.4, 2),
        ("salesperson", "e1", 300, 120, 0.6, 1),
        ("salesperson", "e2", 200, 30, 0.4, 2),
        ("total", "all", 500, 150, 1, 1),
    ]


def test_slicers_apply_to_star_schema_tables(spark, shop_dir):
    slicers = Slicers(years=[2021], months=[3], cities=["Town 1"])
    tables = SlicedModel(strict_model(spark, shop_dir), slicers).tables()
    assert collect_sorted_rows(tables["Fact_Sales"], "order_id") == [("o3",)]
    assert collect_sorted_rows(tables["Fact_Budget"]) == [("l1", 2021, 3, 22)]
    assert tables["Dim_Date"].count() == 31
