"""Geographic sales analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import lenient_model, strict_model
from salesmart.operators.aggregates import sales_by, summarise_by
from salesmart.operators.geography import (
    STATE_AND_TOTAL,
    sales_per_capita,
    with_location_sales,
)
from salesmart.operators.joins import attach_attributes
from salesmart.operators.statistics import correlations
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers

CENSUS_FACTORS = ("population", "households", "median_income")


def location_summary(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Summarise sales and margin by location."""
    model = SlicedModel(strict_model(spark, data_dir), slicers)
    summary = summarise_by(model.sales(product=["unit_cost"]), ["location_id"])
    enriched = attach_attributes(summary, model.dimension("location"), "city", "county")
    return enriched.select("location_id", "city", "county", *summary.columns[1:])


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per thousand residents and per household by city, county and state."""
    model = lenient_model(spark, data_dir)
    sales = sales_by(model.orders, "location_id")
    return sales_per_capita(with_location_sales(model.master("location"), sales))


def demographic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate city sales with population, households and median income, overall and by state."""
    model = strict_model(spark, data_dir)
    sales = sales_by(model.sales(), "location_id")
    cities = attach_attributes(
        sales, model.dimension("location"), "state_code", *CENSUS_FACTORS
    )
    return correlations(cities, "sales", CENSUS_FACTORS, STATE_AND_TOTAL)
