"""Check jobs against hand-calculated rows to catch logic errors shared with their reference SQL.

The minimal dataset is extended with a product without a cost, a return, a city without a county
and several ties. These orders are valid under the strict rules:

    order  date        product  location  seller  customer  units  sales  cost
    o1     2021-01-01  p1       l1        e1      c1         2      200    120
    o2     2021-03-15  p2       l2        e2      c2         1      200    170
    o3     2021-03-16  p10      l1        e1      c3         4      200    140
    o4     2022-03-15  p1       l2        e1      c1         3      300    180
    o10    2022-03-16  p3       l3        e1      c3         4      400    unknown
    o11    2022-06-03  p1       l1        e1      c1        -1     -100    -60
    o5     2022-12-31  p2       l3        e2      c2         3      600    510
    o9     2023-03-15  p10      l1        e2      c3         6      300    210

The lenient rules accept two more:

    o6     2022-06-01  p1       l1        e1      missing    1      100    60
    o8     2023-02-01  unknown  l1        e2      c3         1      70     unknown
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pytest import approx

from salesmart.cli import JOBS
from tests.support.tables import (
    make_minimal_tables,
    order,
    collect_sorted_rows,
    write_inputs,
)

GOOD, CAUTION = "#1D9A8A", "#F2A541"
LOCATION_MARGINS = [("l1", approx(190 / 600), 2), ("l2", 0.3, 3), ("l3", 0.09, 1)]
OPTIONS = {
    "bundle_candidates": {"weakest": 2},
    "promotion_candidates": {"min_margin": 0.3},
}

# Job name -> (filter condition, selected columns, expected rows).
EXAMPLES = {
    "answers_customers": (
        "item IN ('most_orders', 'top_profit')",
        "item position label value",
        [
            ("most_orders", 1, "Ash (c1)", 3),
            ("top_profit", 1, "Ash (c1)", 160),
            ("top_profit", 2, "Birch (c3)", 150),
            ("top_profit", 3, "Ash (c2)", 120),
        ],
    ),
    "answers_geography": (
        "item IN ('top_counties', 'underpenetrated')",
        "item position label value",
        [
            ("top_counties", 1, "North", 1100),
            ("top_counties", 2, None, 1000),
            ("underpenetrated", 1, "Town 1", 1),
        ],
    ),
    "answers_products": (
        "item IN ('high_sales_low_margin', 'pareto_count', 'top_quantity')",
        "item position member_id value",
        [
            ("high_sales_low_margin", 1, "p2", 0.15),
            ("pareto_count", 1, None, 3),
            ("top_quantity", 1, "p10", 10),
            ("top_quantity", 2, "p1", 4),
            ("top_quantity", 3, "p2", 4),
            ("top_quantity", 4, "p3", 4),
        ],
    ),
    "answers_seasonality": (
        "position = 3",
        "item label sales",
        [
            ("best_months", "1", 200),
            ("biggest_days", "15-Mar-2022", 300),
            ("quarters", "Q4", 600),
            ("weakest_months", "12", 600),
        ],
    ),
    "answers_strategic": (
        "true",
        "loss_orders loss_products max_customer_share max_team_margin growers avg_annual_budget",
        [(1, 0, approx(9 / 21), 0.22, 2, approx(520 / 3))],
    ),
    "answers_team": (
        "position = 1",
        "item member_id value",
        [
            ("decliners", "e1", 0.5),
            ("improvers", "e2", 2),
            ("most_orders", "e1", 5),
            ("top_profit", "e1", 220),
            ("top_sales", "e2", 1100),
        ],
    ),
    "management_answers": (
        "detail IS NOT NULL",
        "question member_id display detail",
        [(8, "p2", "15.0%", 800), (18, "l1", "$1", 600_000)],
    ),
    "location_answer_lines": (
        "location_id = 'l1'",
        "revenue top_products biggest_days",
        [
            (
                "$600",
                "Item 10 ($500), Item 1 ($100)",
                "15-Mar-2023 ($300), 01-Jan-2021 ($200), 16-Mar-2021 ($200)",
            )
        ],
    ),
    "dashboard_executive_cards": (
        "card NOT IN ('sales', 'profit')",
        "display",
        [("$262",), ("+0.0%",), ("173%",), ("22",), ("39.5%",), ("8",)],
    ),
    "dashboard_executive_charts": (
        "position IN (3, 4) AND dataset != 'years'",
        "label sales margin moving_avg",
        [
            ("2022-03", 700, approx(12 / 70), approx(1300 / 3)),
            ("2022-06", -100, 0.4, approx(1000 / 3)),
            ("p1", 400, 0.4, None),
            ("p3", 400, 0, None),
        ],
    ),
    "dashboard_trends": (
        "sales >= 300",
        "running_total is_spike month_sales quarter_sales",
        [
            (900, False, 700, 700),
            (1300, False, 700, 700),
            (1800, True, 600, 600),
            (2100, False, 300, None),
        ],
    ),
    "dashboard_products": (
        "true",
        "position product_id sales_rank profit cum_share needs_review",
        [
            (1, "p2", 1, 120, approx(8 / 21), True),
            (2, "p10", 2, 150, approx(13 / 21), False),
            (3, "p1", 3, 160, approx(17 / 21), False),
            (4, "p3", 3, 0, 1, False),
        ],
    ),
    "dashboard_customers": (
        "true",
        "customer_label sales profit quantity sales_rank",
        [
            ("Ash (c1)", 400, 160, 4, 3),
            ("Ash (c2)", 800, 120, 4, 2),
            ("Birch (c3)", 900, 150, 14, 1),
        ],
    ),
    "dashboard_team": (
        "true",
        "salesperson_id sales profit sales_2021 sales_2022 growth",
        [("e1", 1000, 220, 400, 600, 0.5), ("e2", 1100, 210, 200, 600, 2)],
    ),
    "dashboard_territory": ("true", "location_id margin sales_rank", LOCATION_MARGINS),
    "location_summary": ("true", "location_id margin sales_rank", LOCATION_MARGINS),
    "customer_sales_histogram": (
        "customers > 0",
        "bin sales",
        [(1, 400), (25, 800), (30, 900)],
    ),
    "drill_through_profiles": (
        "member_id = 'l3'",
        "member_name profit orders sparkline",
        [("Town 3", 490, 2, "2022-03=400.0000|2022-12=600.0000")],
    ),
    "kpi_card_labels": (
        "state_code = 'XB'",
        "year margin_colour arrow",
        [
            (None, CAUTION, "▲ 41.1%"),
            (2021, CAUTION, None),
            (2022, GOOD, "▼ 50.0%"),
            (2023, GOOD, "▲ 23.3%"),
        ],
    ),
    "repricing_candidates": (
        "true",
        "product_id price_rise cost_cut extra_profit",
        [("p2", approx(680 / 640 - 1), approx(40 / 680), approx(50))],
    ),
    "promotion_candidates": ("true", "product_id profit position", [("p10", 150, 1)]),
    "bundle_candidates": (
        "true",
        "product_id buyers partner_id shared_customers",
        [("p1", 1, None, 0), ("p3", 1, "p10", 1)],
    ),
    "metro_growth_targets": (
        "true",
        "location_id sales target_per_1k shortfall",
        [("l1", -100, approx(1.2), approx(820))],
    ),
    "coaching_shortlist": (
        "true",
        "state_code role salesperson_id growth",
        [("XB", "decliner", "e1", -0.5), ("XB", "improver", "e1", -0.5)],
    ),
    "kpi_cube": (
        "level = 'state'",
        "sales cost quantity orders active_customers locations_sold_in daily_avg_sales",
        [(1000, 510, 7, 2, 2, 1, 500), (1270, 820, 17, 8, 3, 2, 1270 / 8)],
    ),
    "date_drilldown": (
        "level IN ('year', 'total')",
        "year sales profit active_customers",
        [
            (None, 2270, 940, 3),
            (2021, 600, 170, 3),
            (2022, 1300, 610, 3),
            (2023, 370, 160, 1),
        ],
    ),
    "last_n_days_kpis": (
        "days IN (30, 90)",
        "days state_code sales",
        [(30, "XB", 300), (90, "XB", 370), (90, "XD", 600)],
    ),
    "geography_rollup": (
        "level = 'county'",
        "county sales locations_sold_in population",
        [
            (None, 1000, 1, 149_999),
            ("North", 1270, 2, 750_000),
            ("South", 0, 0, 100_001),
        ],
    ),
    "demographic_correlation": (
        "level = 'state' AND factor = 'population'",
        "state_code points correlation",
        [("XB", 2, approx(1)), ("XD", 1, None)],
    ),
    "monthly_sales_by_year": (
        "month_number = 3",
        "sales_2021 sales_2022 sales_2023 growth",
        [(400, 700, 300, 0.75)],
    ),
    "like_for_like_by_location": (
        "true",
        "location_id sales_now sales_1y_ago growth_1y growth_2y",
        [("l1", 300, 0, None, 0.5), ("l2", 0, 300, -1, -1)],
    ),
    "to_date_sales": (
        "state_code = 'XB' AND calendar_date = '2023-03-15'",
        "mtd_sales ytd_sales running_total py_ytd_sales",
        [(300, 370, 1270, 300)],
    ),
    "moving_avg_30_days": (
        "county = 'North' AND calendar_date BETWEEN '2021-04-13' AND '2021-04-15'",
        "selling_days moving_avg",
        [(0, None), (1, 200), (2, 200)],
    ),
    "moving_avg_3_months_daily": (
        "location_id = 'l1' AND anchor_date IN ('2021-03-31', '2021-04-30', '2023-03-15')",
        "window_sales selling_days moving_avg",
        [(200, 1, 200), (370, 2, 185), (400, 2, 200)],
    ),
    "location_spike_days": ("true", "*", [("l1", date(2022, 6, 1), 100, 0, None)]),
    "yearly_shares_and_ranks": (
        "dimension = 'product' AND year = 2021",
        "member_id share sales_rank profit_rank",
        [("p1", 1 / 3, 1, 1), ("p10", 1 / 3, 1, 2), ("p2", 1 / 3, 1, 3)],
    ),
    "sales_concentration": (
        "true",
        "dimension members head_members",
        [
            ("customer", 3, 2),
            ("location", 3, 3),
            ("product", 4, 3),
            ("salesperson", 2, 2),
        ],
    ),
    "product_pareto_with_ties": (
        "state_code = 'XB'",
        "product_id products_at_or_above cum_sales",
        [("p1", 2, 900), ("p10", 1, 500), ("p2", 3, 1100)],
    ),
    "dynamic_top_n_products": (
        "top_n = 5 AND county IS NULL",
        "product_id sales_rank title",
        [("p2", 1, "Top 5 products by sales"), ("p3", 2, "Top 5 products by sales")],
    ),
    "budget_sheet_split": (
        "target != 'season'",
        "location_id target",
        [("l1", "annual"), ("l2", "annual"), ("l4", "annual"), ("l9", "orphan")],
    ),
    "budget_vs_actual": (
        "year = 2022 AND month_number = 3 AND location_id != 'l4'",
        "location_id actual budget variance",
        [("l1", None, 22, None), ("l2", 300, 20, 280), ("l3", 400, None, None)],
    ),
    "seasonality_gap": (
        "level = 'total' AND month_number IN (2, 3)",
        "sales gap",
        [(0, approx(-0.05)), (1100, approx(11 / 18 - 0.1))],
    ),
    "budget_rebuild": (
        "month_number = 12 AND location_id != 'l2'",
        "annual_budget proposed_budget current_budget",
        [(0, 0, 5), (150, approx(50), 11), (500, approx(500 / 3), None)],
    ),
    "enriched_sales": (
        "order_id IN ('o10', 'o11')",
        "county customer_label line_sales total_cost profit quarter",
        [
            (None, "Birch (c3)", 400, None, None, 1),
            ("North", "Ash (c1)", -100, -60, -40, 2),
        ],
    ),
    "orders_with_lookups": (
        "unmatched_ids = 1",
        "order_id total_cost product_name customer_name",
        [("o6", 60, "Item 1", None), ("o8", None, None, "Birch")],
    ),
    "product_dimension": (
        "true",
        "position product_id unit_margin",
        [(1, "p1", 0.4), (2, "p2", 0.15), (3, "p3", None), (4, "p10", 0.3)],
    ),
    "location_dimension": (
        "location_id != 'l4'",
        "population population_tier",
        [
            (149_999, "Small (<150K)"),
            (150_000, "Mid (150-500K)"),
            (600_000, "Large (500K+)"),
        ],
    ),
    "date_dimension": (
        "calendar_date IN ('2021-01-01', '2023-03-15', '2023-03-16')",
        "year_quarter day_name iso_week week_of_year",
        [("2021-Q1", "Fri", 53, 1), ("2023-Q1", "Wed", 11, 12)],
    ),
    "star_csv_export": (
        "table_name IN ('Budget_Annual', 'Dim_Location', 'Fact_Sales')",
        "row_count total",
        [(3, 520), (4, 1_000_000), (9, 2170)],
    ),
    "stored_model_answers": (
        "state_code = 'XB' AND period = '2022'",
        "basis orders sales cost active_customers unmatched_orders",
        [("facts", 2, 200, 120, 1, 0), ("orders", 3, 300, 180, 1, 1)],
    ),
    "row_audit": (
        "true",
        "raw_rows null_rows repeat_rows orphan_rows kept_rows kept_sales",
        [(2, 0, 0, 1, 1, 300), (3, 0, 0, 0, 3, 600), (7, 2, 1, 0, 4, 1200)],
    ),
    "repeated_order_conflicts": (
        "true",
        "*",
        [("o1", 2, 2, 2, "order_date,quantity", 1, 200, 900)],
    ),
    "date_coverage": (
        "location_id IS NULL",
        "year orders span_days is_partial_year",
        [(2021, 3, 365, False), (2022, 4, 365, False), (2023, 2, 74, True)],
    ),
    "model_reconciliation": (
        "lenient_sales != strict_sales",
        "*",
        [(date(2022, 6, 1), 0, 100, 0, 0, -100), (date(2023, 2, 1), 70, 0, 70, 0, 0)],
    ),
    "quality_log": (
        "true",
        "*",
        [(12, 9, date(2021, 1, 1), date(2023, 3, 15), True, 3, 2, 4, 0, 2, 4, 1, 1)],
    ),
    "column_profile": (
        "column_name IN ('discount', 'unit_cost')",
        "column_name null_count distinct_count is_empty",
        [("discount", 4, 0, True), ("unit_cost", 1, 3, False)],
    ),
    "redundant_price_columns": (
        "check_name != 'original_equals_current'",
        "rows_compared rows_skipped max_difference holds",
        [(0, 4, None, True), (11, 0, 0, True)],
    ),
    "budget_location_audit": (
        "location_id IN ('l1', 'l3', 'l9')",
        "annual_budget finding",
        [(None, "no_budget_row"), (220, "name_differs"), (500, "orphan")],
    ),
    "customer_name_collisions": (
        "true",
        "*",
        [("Ash", 2, 2, 1200, "c2", "Ash (c2)", 800, 1.5)],
    ),
}


def make_extended_tables():
    tables = make_minimal_tables()
    tables["order_rows"] += [
        order(11, "o10", "2022-03-16", quantity=4, product_id="p3", location_id="l3")
        | {"customer_id": "c3"},
        order(12, "o11", "2022-06-03", quantity=-1),
    ]
    product_without_cost = {
        "product_id": "p3",
        "product_name": "Item 3",
        "current_price": 100,
    }
    tables["product_sheet"].append(product_without_cost)
    l1_row, _, l3_row, l4_row = tables["location_sheet"]
    l1_row["population"], l3_row["county"], l4_row["population"] = (
        600_000,
        None,
        100_001,
    )
    return tables


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because one small job leaves most cores idle."""
    data_dir = write_inputs(tmp_path_factory.mktemp("town"), **make_extended_tables())

    def run_job(name):
        condition, columns, _ = EXAMPLES[name]
        result_df = JOBS[name](spark, data_dir, **OPTIONS.get(name, {}))
        return collect_sorted_rows(result_df.filter(condition), *columns.split())

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(results, job):
    assert results[job].result() == EXAMPLES[job][2]
