"""The sections of the management answer sheet, each computed from `ReportTotals`.

Most sections are in long format, where each `item` is a ranked list or a single metric. Some lists
include a secondary metric in `detail`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import correlation, money_ratio, total
from salesmart.functions.formatting import day_label, quarter_label
from salesmart.operators import ranking
from salesmart.operators.aggregates import aggregate_by_period
from salesmart.operators.budget import summarise_location_achievement
from salesmart.operators.cleaning import distinct_values
from salesmart.operators.frames import explode_rows, combine_single_rows, union_by_name
from salesmart.operators.geography import find_underpenetrated_cities
from salesmart.operators.ordering import number_rows
from salesmart.operators.periods import filter_years, filter_like_for_like, year_growth
from salesmart.operators.ranking import bottom_k, tail_k, top_k
from salesmart.operators.statistics import summary_stats
from salesmart.plans.reporting.totals import ReportTotals
from salesmart.schemas import DIMENSION_KEYS

ANSWER_COLUMNS = ("item", "position", "member_id", "label", "value")


def _to_answer_rows(
    item: str, ranked: DataFrame, metric: str, *columns: str | Column
) -> DataFrame:
    """Convert a ranked DataFrame to answer rows for `item`."""
    return ranked.select(
        F.lit(item).alias("item"),
        "position",
        *columns,
        F.col(metric).cast("double").alias("value"),
    )


def _detail_column(name: str) -> Column:
    return F.col(name).cast("double").alias("detail")


def _top_k_answer_rows(
    item: str, members: DataFrame, metric: str, key: str, k: int
) -> DataFrame:
    return _to_answer_rows(item, top_k(members, metric, key, k), metric, key)


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one answer row per column."""
    position = F.lit(1).cast("long")
    return metrics.select(
        explode_rows(
            {
                "item": F.lit(name),
                "position": position,
                "value": F.col(name).cast("double"),
            }
            for name in metrics.columns
        )
    )


def _join_member_labels(
    totals: ReportTotals, dimension: str, label: str, rankings: list[DataFrame]
) -> DataFrame:
    """Union the rankings and join member labels, after top-k filtering has reduced the rows."""
    labelled = totals.described(union_by_name(rankings), dimension, label)
    return labelled.withColumnsRenamed(
        {DIMENSION_KEYS[dimension]: "member_id", label: "label"}
    )


def business(totals: ReportTotals) -> DataFrame:
    """Return sales, profit, margin, yearly totals and growth against each base `year`."""
    days, years = totals.days(), totals.years

    def to_rows(
        df: DataFrame, *answers: tuple[str, int | Column | None, Column]
    ) -> DataFrame:
        structs = [
            F.struct(
                F.lit(item).alias("item"),
                F.lit(year).cast("long").alias("year"),
                value.cast("double").alias("value"),
            )
            for item, year, value in answers
        ]
        return df.select(F.array(*structs).alias("answers")).select(F.inline("answers"))

    overall = to_rows(
        days,
        ("sales", None, total("sales")),
        ("profit", None, total("profit")),
        ("margin", None, money_ratio(total("profit"), total("sales"))),
    )
    full_year_growth = to_rows(
        totals.days_of_any_year(),
        ("sales_growth", years.base, year_growth("sales", years.last, years.base)),
        ("orders_growth", years.base, year_growth("orders", years.last, years.base)),
    )
    ytd_growth = to_rows(
        filter_like_for_like(totals.days_of_any_year()),
        *(
            ("ytd_growth", y, year_growth("sales", years.current, y))
            for y in years.complete
        ),
    )
    yearly = to_rows(
        aggregate_by_period(days, "year", ["sales", "orders"]),
        ("year_sales", F.col("year"), F.col("sales")),
        ("year_orders", F.col("year"), F.col("orders")),
    )
    return union_by_name([overall, full_year_growth, ytd_growth, yearly])


def products(totals: ReportTotals) -> DataFrame:
    """Return product rankings by sales, profit, quantity and low margin, and sales concentration."""
    members = totals.members("product")
    key = "product_id"
    ranked = totals.ranked("product")
    low_margin = ranking.high_sales_low_margin(ranked).select(key, "sales", "margin")
    low_margin = number_rows(low_margin, "sales", key)
    rankings = [
        _top_k_answer_rows("top_sales", members, "sales", key, 10),
        _top_k_answer_rows("top_profit", members, "profit", key, 10),
        _top_k_answer_rows("top_quantity", members, "quantity", key, 5),
        _to_answer_rows(
            "lowest_margin", bottom_k(members, "margin", key, 8), "margin", key
        ),
        _to_answer_rows(
            "high_sales_low_margin", low_margin, "margin", key, _detail_column("sales")
        ),
    ]
    concentration = ranked.agg(
        F.count("*").alias("product_count"),
        ranking.pareto_top_k_share(10).alias("top10_share"),
        ranking.pareto_count().alias("pareto_count"),
    )
    labelled = _join_member_labels(totals, "product", "product_name", rankings)
    return union_by_name([labelled, _unpivot_metrics(concentration)]).select(
        *ANSWER_COLUMNS, "detail"
    )


def customers(totals: ReportTotals) -> DataFrame:
    """Return the top customers by sales, profit and orders, and the top ten's sales share."""
    members = totals.members("customer")
    key = "customer_id"
    rankings = [
        _top_k_answer_rows("top_sales", members, "sales", key, 10),
        _top_k_answer_rows("top_profit", members, "profit", key, 5),
        _top_k_answer_rows("most_orders", members, "orders", key, 1),
    ]
    concentration = members.agg(F.count("*").alias("customer_count"))
    concentration = concentration.withColumn(
        "top10_share", ranking.top_k_share(members, 10)
    )
    labelled = _join_member_labels(totals, "customer", "customer_label", rankings)
    return union_by_name([labelled, _unpivot_metrics(concentration)]).select(
        *ANSWER_COLUMNS
    )


def team(totals: ReportTotals) -> DataFrame:
    """Return the top salespeople and those with the highest and lowest growth."""
    members = totals.members("salesperson")
    key = "salesperson_id"
    rankings = [
        _top_k_answer_rows("top_sales", members, "sales", key, 1),
        _top_k_answer_rows("top_profit", members, "profit", key, 3),
        _top_k_answer_rows("most_orders", members, "orders", key, 3),
        _top_k_answer_rows("improvers", members, "growth", key, 3),
        _to_answer_rows(
            "decliners", bottom_k(members, "growth", key, 4), "growth", key
        ),
    ]
    return _join_member_labels(
        totals, "salesperson", "salesperson_name", rankings
    ).select(*ANSWER_COLUMNS)


def geography(totals: ReportTotals) -> DataFrame:
    """Return the states, top counties, lowest-selling cities and underpenetrated large cities."""
    members = totals.members("location")
    key = "location_id"
    locations = totals.described(members, "location", "population")
    underpenetrated = find_underpenetrated_cities(locations, 4)
    city_rankings = [
        _to_answer_rows(
            "lowest_locations", tail_k(members, "sales", key, 5), "sales", key
        ),
        _to_answer_rows(
            "underpenetrated",
            underpenetrated,
            "sales_per_1k",
            key,
            _detail_column("population"),
        ),
    ]
    counties = top_k(totals.counties("sales"), "sales", "county", 5)
    states = distinct_values(totals.model.master("location"), "state_name").toDF(
        "label"
    )
    corr = locations.agg(
        correlation("sales", "population").alias("population_correlation")
    )
    answers = [
        _join_member_labels(totals, "location", "city", city_rankings),
        _to_answer_rows(
            "top_counties", counties, "sales", F.col("county").alias("label")
        ),
        ranking.with_position(states, "label").withColumn("item", F.lit("states")),
        _unpivot_metrics(corr),
    ]
    return union_by_name(answers).select(*ANSWER_COLUMNS, "detail")


def budget(totals: ReportTotals) -> DataFrame:
    """Return achievement, location counts above and below budget, and top monthly variances."""
    month_number = F.month("month_start").cast("long").alias("month_number")
    variances = totals.budget_by_month().groupBy(month_number)
    variances = variances.agg(F.abs(total("actual") - total("budget")).alias("miss"))
    top_months = _top_k_answer_rows(
        "largest_variance", variances, "miss", "month_number", 3
    )
    metrics = _unpivot_metrics(
        summarise_location_achievement(totals.budget_by_location())
    )
    return union_by_name([metrics, top_months]).select(
        "item", "position", "month_number", "value"
    )


def seasonality(totals: ReportTotals) -> DataFrame:
    """Return top and bottom months and quarterly sales for `whole_years`, plus top sales days."""
    daily = filter_years(totals.days(), totals.whole_years)
    months = aggregate_by_period(daily, "month_number")
    quarters = aggregate_by_period(daily, "quarter")
    month = F.col("month_number").cast("string")
    rankings = {
        "best_months": (top_k(months, "sales", "month_number", 3), month),
        "weakest_months": (bottom_k(months, "sales", "month_number", 3), month),
        "quarters": (
            ranking.with_position(quarters, "quarter"),
            quarter_label("quarter"),
        ),
        "biggest_days": (
            top_k(totals.days(), "sales", "order_date", 3),
            day_label("order_date"),
        ),
    }
    return union_by_name(
        periods.select(
            F.lit(item).alias("item"), "position", label.alias("label"), "sales"
        )
        for item, (periods, label) in rankings.items()
    )


def strategic(totals: ReportTotals) -> DataFrame:
    """Return one row of loss, sales concentration, team performance and average budget metrics."""
    base_year_col, last_year_col = totals.year_columns
    salespeople = totals.members("salesperson").withColumnRenamed(
        "margin", "team_margin"
    )
    losses = totals.members("product").agg(
        total("loss_orders").alias("loss_orders"),
        F.count_if(F.col("profit") < 0).alias("loss_products"),
        F.min("sales").alias("min_product_sales"),
    )
    concentration = {
        "max_customer_share": ranking.top_k_share(totals.members("customer"), 1),
        "top10_location_share": ranking.top_k_share(totals.members("location"), 10),
    }
    mean_budget = money_ratio(F.sum("annual_budget"), F.count("annual_budget"))
    return combine_single_rows(
        losses.withColumns(concentration),
        summary_stats(salespeople, "team_margin").drop(
            "above_team_margin", "below_team_margin"
        ),
        salespeople.agg(
            F.count_if(F.col(last_year_col) > F.col(base_year_col)).alias("growers")
        ),
        totals.model.budget.per_location().agg(mean_budget.alias("avg_annual_budget")),
    )
