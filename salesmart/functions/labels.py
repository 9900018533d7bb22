"""Business labels: tiers, statuses, colours, arrows and titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, column, to_rounded_decimal
from salesmart.functions.formatting import annotate_label, percent

# Report status colours.
GOOD, CAUTION, BAD = "#1D9A8A", "#F2A541", "#E4572E"

# Bands are (inclusive lower bound, label) pairs in descending order.
POPULATION_TIERS = ((500_000, "Large (500K+)"), (150_000, "Mid (150-500K)"))
BUDGET_STATUSES = ((1.0, "Met / Exceeded"), (0.9, "Near target"))
MARGIN_COLOURS = ((0.40, GOOD), (0.25, CAUTION))


def band_label(
    value: ColumnOrName, bands: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the highest band that `value` reaches, else `default`. Nulls propagate."""
    label = F.when(column(value).isNull(), F.lit(None))
    for lower_bound, name in bands:
        label = label.when(column(value) >= lower_bound, name)
    return label.otherwise(default)


def population_tier(population: ColumnOrName) -> Column:
    """Classify a city by population size."""
    return band_label(population, POPULATION_TIERS, "Small (<150K)")


def product_sort_key(name: ColumnOrName) -> Column:
    """Extract the numeric suffix of a name such as `Product 12`, so that 2 sorts before 10."""
    return F.regexp_extract(name, r"\A[^ ]* +([0-9]{1,18}) *\z", 1).try_cast("long")


def customer_label(name: ColumnOrName, customer_id: ColumnOrName) -> Column:
    """Return `name (id)` to distinguish customers with the same name, or null if `name` is null."""
    return annotate_label(name, customer_id)


def budget_status(budget: ColumnOrName, achievement: ColumnOrName) -> Column:
    """Label the target as met, nearly met or missed. A zero budget counts as missed."""
    status = F.coalesce(
        band_label(to_rounded_decimal(achievement), BUDGET_STATUSES, "Missed"),
        F.lit("Missed"),
    )
    return F.when(column(budget).isNull(), "No budget").otherwise(status)


def growth_colour(growth: ColumnOrName) -> Column:
    """Return the `GOOD` colour for non-negative growth and `BAD` for negative growth."""
    return band_label(growth, ((0, GOOD),), BAD)


def margin_colour(margin: ColumnOrName) -> Column:
    """Map a margin to the `GOOD`, `CAUTION` or `BAD` colour."""
    return band_label(margin, MARGIN_COLOURS, BAD)


def kpi_arrow(growth: ColumnOrName) -> Column:
    """Format growth with a direction arrow, e.g. `▲ 3.7%` or `▼ 1.1%`."""
    return F.concat(
        band_label(growth, ((0, "▲ "),), "▼ "), percent(F.abs(growth), half_up=True)
    )


def trend_title(year: ColumnOrName) -> Column:
    """Build the trend chart title. A null year means that no single year is selected."""
    year_label = F.coalesce(column(year).cast("string"), F.lit("All years"))
    return F.concat(F.lit("Sales trend | "), year_label)


def product_title(top_n: ColumnOrName) -> Column:
    """Build the top-N product chart title."""
    return F.concat(
        F.lit("Top "), column(top_n).cast("string"), F.lit(" products by sales")
    )


def budget_title(achievement: ColumnOrName) -> Column:
    """Build the budget gauge title."""
    return F.concat(
        F.lit("Budget achievement: "), percent(achievement, 0, half_up=True)
    )
