"""Per-capita sales and market penetration by location.

Census figures are always summed over the location dimension, never over orders, where a city's
population would be counted once per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero, per_thousand, total
from salesmart.operators.aggregates import Levels, aggregate_at_levels
from salesmart.operators.ordering import number_rows
from salesmart.operators.ranking import bottom_k

BIG_CITY_POPULATION = 500_000

GEOGRAPHY_LEVELS = {
    "location": ["state_code", "county", "location_id"],
    "county": ["state_code", "county"],
    "state": ["state_code"],
    "total": [],
}
STATE_AND_TOTAL = {"state": ["state_code"], "total": []}


def with_location_sales(locations: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `sales` (0 if there are no orders) and a `has_sales` flag to every location."""
    joined = locations.join(sales, "location_id", "left")
    return joined.withColumns(
        {"has_sales": F.col("sales").isNotNull(), "sales": or_zero("sales")}
    )


def sales_per_capita(places: DataFrame, levels: Levels = GEOGRAPHY_LEVELS) -> DataFrame:
    """Compute sales per thousand residents and per household at each aggregation level.

    `places` is the output of `with_location_sales`.
    """
    totals = aggregate_at_levels(
        places,
        levels,
        total("sales").alias("sales"),
        F.count_if("has_sales").alias("locations_sold_in"),
        F.sum("population").alias("population"),
        F.sum("households").alias("households"),
    )
    return totals.withColumns(
        {
            "sales_per_1k": per_thousand("sales", "population"),
            "sales_per_household": money_ratio("sales", "households"),
        }
    )


def filter_big_cities(
    places: DataFrame, min_population: int = BIG_CITY_POPULATION
) -> DataFrame:
    """Keep locations with a population strictly above `min_population` and add `sales_per_1k`."""
    big_cities = places.filter(F.col("population") > min_population)
    return big_cities.withColumn("sales_per_1k", per_thousand("sales", "population"))


def find_underpenetrated_cities(
    places: DataFrame, k: int, min_population: int = BIG_CITY_POPULATION
) -> DataFrame:
    """Return the `k` big cities with the lowest sales per capita."""
    return bottom_k(
        filter_big_cities(places, min_population), "sales_per_1k", "location_id", k
    )


def growth_targets(
    places: DataFrame, min_population: int = BIG_CITY_POPULATION
) -> DataFrame:
    """Rank big cities by their sales `shortfall` against the overall per-capita rate."""
    populated = places.filter(F.col("population") > 0)
    overall_totals = populated.agg(
        F.struct(F.sum("sales").alias("sales"), F.sum("population").alias("population"))
    )
    total_sales = F.col("_all.sales")
    total_pop = F.col("_all.population")
    # Use a single exact numerator so that a city on target has a shortfall of exactly zero.
    sales_gap = money_ratio(
        total_sales * F.col("population") - F.col("sales") * total_pop, total_pop
    )
    targets = (
        filter_big_cities(places, min_population)
        .withColumn("_all", overall_totals.scalar())
        .withColumns(
            {
                "target_per_1k": per_thousand(total_sales, total_pop),
                "shortfall": F.greatest(sales_gap, F.lit(0.0)),
            }
        )
    )
    return number_rows(targets.drop("_all"), "shortfall", "location_id")
