"""Recommendations for repricing, promotions, bundles, market growth and sales coaching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import year_column
from salesmart.model import SalesModel, strict_model
from salesmart.operators import ranking
from salesmart.operators.aggregates import kpis, sales_by
from salesmart.operators.geography import growth_targets, with_location_sales
from salesmart.operators.joins import attach_attributes
from salesmart.operators.ordering import number_rows
from salesmart.operators.periods import filter_years, pivot_years, with_yearly_growth
from salesmart.operators.products import find_bundle_partners, with_repricing_scenarios
from salesmart.session import materialize
from salesmart.years import DEFAULT_YEARS, ReportYears


def repricing_candidates(
    spark: SparkSession,
    data_dir: str,
    max_margin: float = ranking.LOW_MARGIN_THRESHOLD,
    margin_gain: float = 0.05,
) -> DataFrame:
    """Return high-sales, low-margin products with the price or cost change to add `margin_gain`."""
    low_margin = _above_median_products(strict_model(spark, data_dir)).filter(
        F.col("margin") < max_margin
    )
    columns = ("product_id", "product_name", "sales", "cost", "margin")
    return with_repricing_scenarios(low_margin.select(*columns), margin_gain)


def promotion_candidates(
    spark: SparkSession, data_dir: str, min_margin: float = 0.4
) -> DataFrame:
    """Rank high-sales, high-margin products by profit to prioritise promotions."""
    high_margin = _above_median_products(strict_model(spark, data_dir)).filter(
        F.col("margin") >= min_margin
    )
    columns = ("product_id", "product_name", "sales", "profit", "margin")
    return number_rows(high_margin.select(*columns), "profit", "product_id")


def _above_median_products(model: SalesModel) -> DataFrame:
    """Return products with positive, above-median sales and a known cost (required for margin)."""
    measures = ["sales", "cost", "profit", "margin"]
    products = kpis(model.sales(product=["unit_cost"]), ["product_id"], measures)
    above_median = ranking.above_median_sales(
        ranking.pareto(products, ["product_id"])
    ).filter("sales > 0")
    enriched = attach_attributes(
        above_median, model.dimension("product"), "product_name", "unit_cost"
    )
    return enriched.filter(F.col("unit_cost").isNotNull())


def bundle_candidates(
    spark: SparkSession, data_dir: str, bottom_n: int = 10, max_partners: int = 3
) -> DataFrame:
    """Find co-purchases for the lowest-selling products to inform bundling or delisting."""
    return find_bundle_partners(
        strict_model(spark, data_dir).sales(), bottom_n, max_partners
    )


def metro_growth_targets(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Rank large cities by shortfall against the per-capita sales rate in the last complete year."""
    model = strict_model(spark, data_dir)
    sales = sales_by(filter_years(model.sales(), [years.last]), "location_id")
    locations = with_location_sales(model.master("location"), sales)
    return growth_targets(
        materialize(locations.select("location_id", "city", "population", "sales"))
    )


def coaching_shortlist(
    spark: SparkSession, data_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Return each state's four salespeople who declined most and three improvers to coach them."""
    model = strict_model(spark, data_dir)
    sales = model.sales(location=["state_code"])
    salespeople = pivot_years(sales, ["state_code", "salesperson_id"], years.complete)
    salespeople = with_yearly_growth(salespeople, years.last, years.base)
    movers = ranking.top_movers(salespeople, "salesperson_id", ["state_code"])
    return attach_attributes(
        movers, model.dimension("salesperson"), "salesperson_name"
    ).select(
        "state_code",
        "role",
        "position",
        "salesperson_id",
        "salesperson_name",
        *map(year_column, years.complete),
        "growth",
    )
