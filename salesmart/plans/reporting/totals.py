"""Aggregates that back every report query and dashboard page."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero
from salesmart.functions.measures import aggregate, sales_in_year, year_column
from salesmart.model import strict_model
from salesmart.operators.aggregates import (
    aggregate_at_levels,
    aggregate_by_period,
    sum_columns,
)
from salesmart.operators.budget import align_sales_with_budget, with_achievement
from salesmart.operators.joins import attach_attributes
from salesmart.operators.periods import filter_years, with_yearly_growth
from salesmart.operators.ranking import pareto
from salesmart.schemas import AMOUNT, DIMENSION_KEYS
from salesmart.session import materialize, store
from salesmart.slicing import SlicedModel, Slicers
from salesmart.years import ReportYears

GRAIN_KEYS = {"day": "order_date", **DIMENSION_KEYS}
VOLUME_MEASURES = ("sales", "quantity", "orders")
COST_MEASURES = ("profit", "costed_profit", "loss_orders")


class ReportTotals:
    """Sales aggregated by day, product, location, salesperson and customer, or a subset of these.

    All grains are computed in a single pass and materialized, so a report scans the orders once
    regardless of how many tables and charts it has. Profit is omitted when `costs` is False.

    The model's slicers apply throughout, except that year-over-year comparisons ignore the year
    filter. Budget and seasonality cover `whole_years`: the selected years, or the complete years
    if there is no year filter.
    """

    def __init__(
        self,
        model: SlicedModel,
        grains: Sequence[str] = tuple(GRAIN_KEYS),
        *,
        costs: bool = True,
    ) -> None:
        self.model = model
        self.years = model.years
        self.year_columns = tuple(map(year_column, self.years.complete))
        selected_years = model.slicers.years
        self.whole_years = (
            self.years.complete if selected_years is None else selected_years
        )
        self._costs = costs

        prior_years = [year - 1 for year in selected_years or ()]
        scan_years = {
            *self.whole_years,
            *prior_years,
            *self.years.complete,
            self.years.current,
        }
        scan_slicers = replace(
            model.slicers, years=None if selected_years is None else scan_years
        )
        sales = model.sales_of_all_dates(product=["unit_cost"] if costs else [])
        sales = sales.filter(scan_slicers.selects("month_start"))
        measures = VOLUME_MEASURES + (COST_MEASURES if costs else ())
        # With no year filter, a literal predicate lets Spark deduplicate most of these aggregates.
        selection_predicate = "true" if selected_years is None else "is_selected"
        totals = aggregate_at_levels(
            sales.withColumn("is_selected", model.slicers.selects("month_start")),
            {grain: [GRAIN_KEYS[grain]] for grain in grains},
            *(aggregate(name, selection_predicate) for name in measures),
            *(
                aggregate(name).alias(f"any_year_{name}")
                for name in ("sales", "orders")
            ),
            *map(sales_in_year, self.years.complete),
            _sales_in_years(prior_years).alias("py_sales"),
            _sales_in_years(self.whole_years).alias("whole_year_sales"),
        )
        self._measures = totals.columns[1 + len(grains) :]
        materialized = (
            store(totals, "level") if len(grains) > 1 else materialize(totals)
        )
        self._grains = {
            grain: materialized.filter(F.col("level") == grain) for grain in grains
        }

    def _at(self, grain: str) -> DataFrame:
        return (
            self._grains[grain]
            .filter("orders > 0")
            .select(GRAIN_KEYS[grain], *self._measures)
        )

    def days(self) -> DataFrame:
        """Return one row per `order_date` that has sales."""
        return self._at("day")

    def days_of_any_year(self) -> DataFrame:
        """Return daily `sales` and `orders` without the year filter, for comparing years."""
        columns = ("order_date", "any_year_sales AS sales", "any_year_orders AS orders")
        return self._grains["day"].selectExpr(*columns)

    def members(self, dimension: str) -> DataFrame:
        """Return one row per member that has sales, with `growth` between the two complete years.

        Member `profit` is the costed profit, which only includes orders with a known cost.
        """
        members = with_yearly_growth(
            self._at(dimension), self.years.last, self.years.base
        )
        return with_costed_margin(members) if self._costs else members

    def ranked(self, dimension: str) -> DataFrame:
        """Return `members` with position, rank and share columns based on descending sales."""
        return pareto(self.members(dimension), [DIMENSION_KEYS[dimension]])

    def described(self, df: DataFrame, dimension: str, *attributes: str) -> DataFrame:
        """Join the given dimension attributes onto a DataFrame of members."""
        return attach_attributes(df, self.model.dimension(dimension), *attributes)

    def counties(self, *measures: str) -> DataFrame:
        """Roll up location totals by county name."""
        locations = self.described(self._at("location"), "location", "county")
        return locations.groupBy("county").agg(*sum_columns(measures))

    def budget_by_location(self) -> DataFrame:
        """Compare sales to budget over `whole_years` for each location that has either."""
        sales = (
            self._at("location")
            .selectExpr("location_id", "whole_year_sales AS sales")
            .dropna()
        )
        budgets = self.model.budget.for_span(self.model.calendar_of(self.whole_years))
        aligned = align_sales_with_budget(sales, budgets, ["location_id"])
        return with_achievement(
            aligned.withColumn("has_sales", F.col("actual").isNotNull())
        )

    def budget_by_month(self) -> DataFrame:
        """Compare total sales to total budget for each selected `month_start` in `whole_years`."""
        sales = aggregate_by_period(
            filter_years(self.days(), self.whole_years), "month_start"
        )
        budgets = self.model.budget.company_monthly(
            self.model.calendar_of(self.whole_years)
        )
        return with_achievement(
            align_sales_with_budget(sales, budgets, ["month_start"])
        )


def _sales_in_years(years: Collection[int]) -> Column:
    """Build an aggregate that sums sales over `years`, or is null if none of them has orders."""
    yearly_sales = [F.lit(None).cast(AMOUNT), *map(sales_in_year, set(years))]
    return F.when(
        F.coalesce(*yearly_sales).isNotNull(), sum(map(or_zero, yearly_sales))
    )


def with_costed_margin(totals: DataFrame) -> DataFrame:
    """Set `profit` to `costed_profit` and add the corresponding `margin`."""
    profit = F.col("costed_profit")
    return totals.withColumns(
        {"profit": profit, "margin": money_ratio(profit, "sales")}
    )


def read_totals(
    spark: SparkSession,
    data_dir: str,
    years: ReportYears,
    slicers: Slicers,
    *grains: str,
    costs: bool = True,
) -> ReportTotals:
    """Load the strict model from `data_dir`, apply the slicers and compute its totals."""
    model = SlicedModel(strict_model(spark, data_dir, years), slicers)
    return ReportTotals(model, grains, costs=costs)
