"""Test the star schema and its measures against hand-calculated values for the minimal dataset."""

from __future__ import annotations

from datetime import date

import pytest

from salesmart import (
    ReportYears,
    SlicedModel,
    Slicers,
    Where,
    lenient_model,
    plans,
    strict_model,
)
from salesmart.operators import cleaning
from salesmart.operators.aggregates import kpis, kpis_at_levels, summarise_by
from salesmart.schemas import DATE, LONG, SchemaMismatchError, schema_of
from tests.support.tables import (
    add_rows,
    make_minimal_tables,
    order,
    collect_sorted_rows,
    write_inputs,
)

TOTALS = ["sales", "cost", "profit", "quantity", "orders", "active_customers"]


def test_strict_model_drops_incomplete_duplicate_and_unmatched_rows(spark, shop_dir):
    model = strict_model(spark, shop_dir)
    sales_df = model.sales(product=["unit_cost"])
    assert [t.count() for t in (model.rows, model.entries, model.orders, sales_df)] == [
        10,
        8,
        7,
        6,
    ]
    assert collect_sorted_rows(kpis(sales_df, [], TOTALS)) == [
        (1800, 1330, 470, 19, 6, 3)
    ]


def test_lenient_model_keeps_orders_with_missing_or_unknown_ids(spark, shop_dir):
    sales_df = lenient_model(spark, shop_dir).sales(product=["unit_cost"])
    assert collect_sorted_rows(kpis(sales_df, [], TOTALS)) == [
        (1970, 1390, 580, 21, 8, 3)
    ]


def test_unknown_dimension_column_raises(spark, shop_dir):
    with pytest.raises(ValueError, match="county"):
        strict_model(spark, shop_dir).sales(product=["county"])


def test_star_schema_views_can_be_queried_in_sql(spark, shop_dir):
    session = spark.newSession()
    strict_model(session, shop_dir).create_views()
    query = "SELECT county, sum(line_sales) FROM Fact_Sales NATURAL JOIN Dim_Location GROUP BY 1"
    assert collect_sorted_rows(session.sql(query)) == [("North", 1270), ("South", 600)]


def test_distinct_counts_are_exact_when_grouping_by_counted_columns(spark, shop_dir):
    levels = {
        "both": ["location_id", "customer_id"],
        "place": ["location_id"],
        "all": [],
    }
    sales_df = strict_model(spark, shop_dir).sales().filter("location_id != 'l2'")
    assert collect_sorted_rows(
        kpis_at_levels(sales_df, levels, ["active_customers", "locations_sold_in"])
    ) == [
        ("all", None, None, 3, 2),
        ("both", "l1", "c1", 1, 1),
        ("both", "l1", "c3", 1, 1),
        ("both", "l3", "c2", 1, 1),
        ("place", "l1", None, 2, 1),
        ("place", "l3", None, 1, 1),
    ]


def test_summary_ties_share_rank_but_have_distinct_positions(spark, shop_dir):
    summary_df = summarise_by(
        strict_model(spark, shop_dir).sales(product=["unit_cost"]), ["product_id"]
    )
    assert collect_sorted_rows(
        summary_df, "position", "product_id", "sales", "sales_rank"
    ) == [
        (1, "p2", 800, 1),
        (2, "p1", 500, 2),
        (3, "p10", 500, 2),
    ]


def test_ytd_growth_compares_same_period_of_prior_year(spark, shop_dir):
    growth_df = plans.answers_business(spark, shop_dir).filter("item LIKE '%growth'")
    assert collect_sorted_rows(growth_df) == [
        ("orders_growth", 2021, -1 / 3),
        ("sales_growth", 2021, 0.5),
        ("ytd_growth", 2021, -0.25),
        ("ytd_growth", 2022, 0.0),
    ]


def test_customer_pivot_uses_custom_report_years(spark, shop_dir):
    pivot_df = plans.customer_year_pivot(
        spark, shop_dir, ReportYears(current=2024, first=2022)
    )
    assert collect_sorted_rows(
        pivot_df, "customer_label", "sales_2022", "sales_2023", "sales_2024"
    ) == [
        ("Ash (c1)", 300, None, None),
        ("Ash (c2)", 600, None, None),
        ("Birch (c3)", None, 300, None),
    ]


def test_daily_and_monthly_budgets_reconcile_and_prorate_last_month(spark, shop_dir):
    monthly = (
        plans.budget_monthly(spark, shop_dir).filter("location_id = 'l1'").collect()
    )
    daily = plans.budget_daily(spark, shop_dir).filter("location_id = 'l1'").collect()
    assert (len(monthly), len(daily)) == (27, 804)
    assert sum(row.budget for row in monthly if row.year == 2022) == pytest.approx(220)
    assert max(monthly).budget == pytest.approx(220 * 0.10 * 15 / 31)
    assert sum(row.daily_budget for row in daily) == pytest.approx(
        sum(r.budget for r in monthly)
    )


def test_full_year_budget_equals_annual_budget(spark, shop_dir):
    status_df = plans.budget_status(spark, shop_dir).filter("year = 2021")
    assert collect_sorted_rows(status_df, "location_id", "budget", "status") == [
        ("l1", 220, "Met / Exceeded"),
        ("l2", 200, "Met / Exceeded"),
        ("l3", None, "No budget"),
        ("l4", 100, "Missed"),
    ]


def test_locations_without_budget_are_excluded_from_above_and_below_counts(
    spark, shop_dir
):
    metrics_df = plans.answers_budget(spark, shop_dir).filter("month_number IS NULL")
    assert dict(collect_sorted_rows(metrics_df, "item", "value")) == {
        "achievement": pytest.approx(1500 / 1040),
        "locations_above": 1,
        "locations_below": 2,
        "locations_no_budget": 1,
        "min_achievement": 0,
    }


def test_calendar_end_ignores_duplicates_with_later_dates(spark, tmp_path):
    rows = [order(0, "old", "2021-01-05"), order(1, "last", "2021-02-01")]
    rows += [order(2 + n, "old", "2022-06-01") for n in range(128)]
    add_rows(tmp_path, "order_rows", rows)
    assert strict_model(spark, str(tmp_path)).calendar.end == date(2021, 2, 1)


def test_last_sale_skips_orders_with_unknown_ids(spark, tmp_path):
    tables = make_minimal_tables()
    tables["order_rows"].append(order(11, "o10", "2023-06-01", customer_id="nobody"))
    model = strict_model(spark, write_inputs(tmp_path, **tables))
    assert (model.last_sale_date(), model.calendar.end) == (
        date(2023, 3, 15),
        date(2023, 6, 1),
    )


@pytest.mark.parametrize(
    ("slicers", "title", "sales"),
    [
        (Slicers(years=[2022]), "2022", 900),
        (Slicers(months=[3], counties=["North"], salespeople=["e2"]), "All years", 500),
        (
            Slicers(cities=["Town 1"], customers=["c3"], products=["p10"]),
            "All years",
            500,
        ),
        (Slicers(states=["XD"], products=Where("list_price < 200")), "All years", 0),
    ],
)
def test_each_slicer_filters_sales(spark, shop_dir, slicers, title, sales):
    kpi_df = plans.headline_kpis(spark, shop_dir, slicers)
    assert collect_sorted_rows(kpi_df, "title", "sales") == [
        (f"Sales trend | {title}", sales)
    ]


def test_slicers_filter_lenient_model(spark, shop_dir):
    model = SlicedModel(
        lenient_model(spark, shop_dir), Slicers(salespeople=["e2"], years=[2023])
    )
    assert collect_sorted_rows(model.sales(), "order_id") == [("o8",), ("o9",)]


def test_budget_ignores_product_slicer_and_time_measures_ignore_date_slicers(
    spark, shop_dir
):
    slicers = Slicers(
        years=[2021, 2022], months=[3], counties=["North"], products=["p1", "p2"]
    )
    kpi_df = plans.sliced_kpis(spark, shop_dir, slicers)
    assert collect_sorted_rows(
        kpi_df, "year", "sales", "py_sales", "ytd_sales", "budget", "sales_per_1k"
    ) == [
        (2021, 200, 0, 400, pytest.approx(42), 200 / 650),
        (2022, 300, 200, 300, pytest.approx(42), 300 / 650),
    ]


@pytest.mark.parametrize(
    ("slicers", "rows"),
    [(Slicers(), 2 * 27), (Slicers(states=[]), 0), (Slicers(years=[]), 0)],
)
def test_unset_slicer_matches_all_and_empty_slicer_matches_none(
    spark, shop_dir, slicers, rows
):
    assert len(plans.sliced_kpis(spark, shop_dir, slicers).collect()) == rows


def test_slicer_rejects_bare_string(spark):
    with pytest.raises(TypeError, match="state_code"):
        Slicers(states="XB").condition("location")


def test_customer_concentration_ignores_customer_slicer(spark, shop_dir):
    shares = plans.top_customer_share(
        spark, shop_dir, Slicers(cities=["Town 1"], customers=["c1"])
    )
    assert collect_sorted_rows(shares, "location_id", "customers", "sales") == [
        ("l1", 2, 700)
    ]


def test_append_tables_preserves_order_and_rejects_schema_mismatch(spark):
    first_df, second_df = (
        spark.sql(f"SELECT 'o1' AS order_id, {n} AS quantity") for n in (1, 2)
    )
    appended_df = cleaning.append_tables({"2021": first_df, "2022": second_df})
    deduplicated_df = cleaning.dedup_by_key(appended_df, ["order_id"], "part_no")
    assert collect_sorted_rows(deduplicated_df, "quantity", "part_name") == [
        (1, "2021")
    ]
    with pytest.raises(SchemaMismatchError, match="2022"):
        cleaning.append_tables(
            {"2021": first_df, "2022": second_df.select("quantity", "order_id")}
        )


def test_invalid_casts_return_null(spark):
    raw_df = spark.sql("SELECT '3' AS quantity, 'soon' AS order_date, 'x' AS remark")
    typed_df = cleaning.cast_columns(raw_df, schema_of(order_date=DATE, quantity=LONG))
    assert collect_sorted_rows(typed_df) == [(None, 3)]
