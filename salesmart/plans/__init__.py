"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from salesmart.plans.advice.shortlists import (
    bundle_candidates,
    coaching_shortlist,
    metro_growth_targets,
    promotion_candidates,
    repricing_candidates,
)
from salesmart.plans.analysis.measures import (
    date_drilldown,
    headline_kpis,
    kpi_cube,
    last_n_days_kpis,
    sliced_kpis,
)
from salesmart.plans.analysis.over_time import (
    customer_year_pivot,
    like_for_like_by_location,
    monthly_sales_by_year,
    location_spike_days,
    moving_avg_30_days,
    moving_avg_3_months_daily,
    prior_year_sales,
    to_date_sales,
)
from salesmart.plans.analysis.places import (
    demographic_correlation,
    geography_rollup,
    location_summary,
)
from salesmart.plans.analysis.rankings import (
    dynamic_top_n_products,
    product_pareto_with_ties,
    sales_concentration,
    top_customer_share,
    yearly_shares_and_ranks,
)
from salesmart.plans.audits.orders import (
    date_coverage,
    model_reconciliation,
    repeated_order_conflicts,
    row_audit,
)
from salesmart.plans.audits.sheets import (
    budget_location_audit,
    column_profile,
    customer_name_collisions,
    key_integrity,
    quality_log,
    redundant_price_columns,
)
from salesmart.plans.budgeting.planning import (
    budget_rebalance,
    budget_rebuild,
    seasonality_gap,
)
from salesmart.plans.budgeting.tracking import (
    budget_daily,
    budget_for_selected_dates,
    budget_monthly,
    budget_sheet_split,
    budget_status,
    budget_vs_actual,
)
from salesmart.plans.estimates.learned import (
    customer_segments,
    daily_sales_forecast,
    location_sales_model,
)
from salesmart.plans.estimates.sketched import (
    approx_active_customers,
    approx_heavy_customers,
    approx_order_value_quantiles,
    approx_rolling_active_customers,
)
from salesmart.plans.intake.combined import combined_sales_load
from salesmart.plans.intake.consolidation import workbook_consolidation
from salesmart.plans.intake.extracts import csv_extract_load
from salesmart.plans.intake.merges import (
    fact_incremental_merge,
    monthly_summary_refresh,
)
from salesmart.plans.intake.product_master import product_master_upsert
from salesmart.plans.intake.workbook_loading import workbook_star_load
from salesmart.plans.intake.workbook_reading import (
    workbook_cells,
    workbook_sales_append,
    workbook_schema_check,
)
from salesmart.plans.modelling.publishing import bi_model_refresh, star_csv_export
from salesmart.plans.modelling.stored import (
    product_change_restatement,
    stored_model_answers,
)
from salesmart.plans.modelling.tables import (
    date_dimension,
    enriched_sales,
    location_dimension,
    orders_with_lookups,
    product_dimension,
)
from salesmart.plans.reporting.answers import (
    answers_budget,
    answers_business,
    answers_customers,
    answers_geography,
    answers_products,
    answers_seasonality,
    answers_strategic,
    answers_team,
    location_answer_lines,
    management_answers,
)
from salesmart.plans.reporting.dashboards import (
    customer_sales_histogram,
    dashboard_budget,
    dashboard_customers,
    dashboard_executive_cards,
    dashboard_executive_charts,
    dashboard_products,
    dashboard_team,
    dashboard_territory,
    dashboard_trends,
    drill_through_profiles,
    kpi_card_labels,
)
from salesmart.plans.reporting.drill_through import member_drill_through
from salesmart.plans.reporting.run import sales_report_run, sliced_report_run

__all__ = [
    "answers_budget",
    "answers_business",
    "answers_customers",
    "answers_geography",
    "answers_products",
    "answers_seasonality",
    "answers_strategic",
    "answers_team",
    "approx_active_customers",
    "approx_heavy_customers",
    "approx_order_value_quantiles",
    "approx_rolling_active_customers",
    "bi_model_refresh",
    "budget_daily",
    "budget_for_selected_dates",
    "budget_location_audit",
    "budget_monthly",
    "budget_rebalance",
    "budget_rebuild",
    "budget_sheet_split",
    "budget_status",
    "budget_vs_actual",
    "bundle_candidates",
    "coaching_shortlist",
    "column_profile",
    "combined_sales_load",
    "csv_extract_load",
    "customer_name_collisions",
    "customer_sales_histogram",
    "customer_segments",
    "customer_year_pivot",
    "daily_sales_forecast",
    "dashboard_budget",
    "dashboard_customers",
    "dashboard_executive_cards",
    "dashboard_executive_charts",
    "dashboard_products",
    "dashboard_team",
    "dashboard_territory",
    "dashboard_trends",
    "date_coverage",
    "date_dimension",
    "date_drilldown",
    "demographic_correlation",
    "drill_through_profiles",
    "dynamic_top_n_products",
    "enriched_sales",
    "fact_incremental_merge",
    "geography_rollup",
    "headline_kpis",
    "key_integrity",
    "kpi_card_labels",
    "kpi_cube",
    "last_n_days_kpis",
    "like_for_like_by_location",
    "location_answer_lines",
    "location_dimension",
    "location_sales_model",
    "location_spike_days",
    "location_summary",
    "management_answers",
    "member_drill_through",
    "metro_growth_targets",
    "model_reconciliation",
    "monthly_sales_by_year",
    "monthly_summary_refresh",
    "moving_avg_30_days",
    "moving_avg_3_months_daily",
    "orders_with_lookups",
    "prior_year_sales",
    "product_change_restatement",
    "product_dimension",
    "product_master_upsert",
    "product_pareto_with_ties",
    "promotion_candidates",
    "quality_log",
    "redundant_price_columns",
    "repeated_order_conflicts",
    "repricing_candidates",
    "row_audit",
    "sales_concentration",
    "sales_report_run",
    "seasonality_gap",
    "sliced_kpis",
    "sliced_report_run",
    "star_csv_export",
    "stored_model_answers",
    "to_date_sales",
    "top_customer_share",
    "workbook_cells",
    "workbook_consolidation",
    "workbook_sales_append",
    "workbook_schema_check",
    "workbook_star_load",
    "yearly_shares_and_ranks",
]
