"""Allocate the sales budget over time and compare it with actual sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import or_zero, safe_divide, to_rounded_decimal
from salesmart.functions.dates import date_parts, days_in_month
from salesmart.functions.labels import budget_status
from salesmart.operators.calendars import Calendar
from salesmart.operators.cleaning import select_rename, split_sheet_lists
from salesmart.operators.frames import single_row_df
from salesmart.session import shuffle_partitions

MONTH_NUMBERS = range(1, 13)
# The month list should have twelve rows, but its row count is checked before broadcasting.
MAX_SHORT_MONTH_LIST_SIZE = 10_000
DAILY_ROWS_PER_TASK = 250_000

# Columns of the budget sheet's two lists, keyed by the column that must be non-null in each.
BUDGET_LISTS = {
    "location_id": ("location_id", "budget_label", "annual_budget"),
    "month_number": ("month_short", "month_number", "allocation"),
}


class Budget:
    """Annual budgets per location and monthly allocation weights, parsed from the budget sheet.

    The sheet has no year column, so the same annual amount applies to every year. Duplicate
    locations and months are summed. `carry` lists passthrough columns, and `within` lists extra key
    columns that distinguish multiple budgets and their locations. `selects_month` is a predicate
    on a date column; amounts are allocated only to months that match it.
    """

    def __init__(
        self,
        sheet: DataFrame,
        locations_df: DataFrame,
        carry: Sequence[str] = (),
        within: Sequence[str] = (),
        selects_month: Callable[[str], Column] = F.isnotnull,
    ) -> None:
        self._selects_month = selects_month
        budget_dfs = split_sheet_lists(
            select_rename(sheet), BUDGET_LISTS, [*within, *carry]
        )
        self.listed, self.season = budget_dfs
        self._key = [*within, "location_id"]
        self._locations = locations_df.select(*self._key)

    @property
    def annual(self) -> DataFrame:
        """The `listed` rows with a match in the location dimension."""
        return self._checked(self.listed, "left_semi")

    @property
    def orphans(self) -> DataFrame:
        """The `listed` rows with no matching location. They are excluded from all budgets."""
        return self._checked(self.listed, "left_anti")

    def _checked(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._locations, self._key, how).select(*df.columns)

    def per_location(self) -> DataFrame:
        """Sum `annual_budget` per matched, budgeted location; null if all its amounts are null."""
        totals_df = self.listed.groupBy(*self._key).agg(
            F.sum("annual_budget").alias("annual_budget")
        )
        return self._checked(totals_df, "left_semi")

    def allocations(self) -> DataFrame:
        """Sum `allocation` per valid `month_number`. At most twelve rows, so safe to broadcast."""
        months_df = self.season.filter(F.col("month_number").isin(list(MONTH_NUMBERS)))
        return months_df.groupBy("month_number").agg(
            F.sum("allocation").alias("allocation")
        )

    def weights(self, calendar: Calendar) -> DataFrame:
        """Return each calendar month's `weight`: its prorated share of the annual budget."""
        months_df = self._for_each_month(
            single_row_df(self.season.sparkSession), calendar
        )
        joined_df = months_df.join(
            F.broadcast(self.allocations()), "month_number", "left"
        )
        return joined_df.withColumn("weight", _prorate(F.col("allocation")))

    def for_span(self, calendar: Calendar) -> DataFrame:
        """Return each budgeted location's total `budget` over the calendar's date range."""
        weight = self.weights(calendar).agg(sum_weights()).scalar()
        budget = F.col("annual_budget") * weight
        return self.per_location().select("location_id", budget.alias("budget"))

    def yearly(self, calendar: Calendar) -> DataFrame:
        """Return each budgeted location's `budget` per `year`, prorating partial years."""
        weights_df = self.weights(calendar).groupBy("year").agg(sum_weights())
        yearly_df = expand_by_year(self.per_location(), calendar).join(
            F.broadcast(weights_df), "year"
        )
        budget = F.col("annual_budget") * F.col("weight")
        return yearly_df.select("location_id", "year", budget.alias("budget"))

    def company_monthly(self, calendar: Calendar) -> DataFrame:
        """Return the total `budget` across all locations for each calendar month."""
        annual_total = self.annual.agg(F.sum("annual_budget")).scalar()
        budget = (annual_total * F.col("weight")).alias("budget")
        return self.weights(calendar).select("month_start", "month_number", budget)

    def monthly(self, calendar: Calendar, *, merge_repeats: bool = True) -> DataFrame:
        """Return the `budget` per location and month, prorating partial months by `days_covered`.

        Months missing from the sheet are omitted. If `merge_repeats` is false, each pair of annual
        and allocation rows stays separate, so every amount can be traced back to the sheet.
        """
        annual_df = self.per_location() if merge_repeats else self.annual
        allocations_df = (
            self.allocations() if merge_repeats else self.season.drop("month_short")
        )
        if merge_repeats or allocations_df.count() <= MAX_SHORT_MONTH_LIST_SIZE:
            allocations_df = F.broadcast(allocations_df)
        joined_df = self._for_each_month(annual_df, calendar).join(
            allocations_df, "month_number"
        )
        budget = _prorate(monthly_amount())
        return joined_df.select(
            "location_id",
            "year",
            "month_number",
            "days_covered",
            budget.alias("budget"),
        )

    def daily(self, calendar: Calendar) -> DataFrame:
        """Return the `daily_budget` per location and `budget_date`, for summing over any dates."""
        # Each row explodes into hundreds, which Spark cannot account for when sizing partitions.
        full_partitions = self.listed.count() * calendar.days // DAILY_ROWS_PER_TASK
        num_partitions = min(
            full_partitions + 1, shuffle_partitions(self.listed.sparkSession)
        )
        annual_df = self.per_location().repartition(
            num_partitions, F.xxhash64("location_id")
        )
        daily_df = annual_df.withColumn("budget_date", calendar.each("day"))
        daily_df = daily_df.filter(self._selects_month("budget_date"))
        daily_df = daily_df.withColumn(
            "month_number", date_parts("budget_date")["month_number"]
        )
        joined_df = daily_df.join(
            F.broadcast(self.allocations()), "month_number", "left"
        )
        monthly_budget = F.col("annual_budget").cast("double") * F.col("allocation")
        daily_budget = monthly_budget / days_in_month("budget_date")
        return joined_df.select(
            "location_id", "budget_date", daily_budget.alias("daily_budget")
        )

    def _for_each_month(self, df: DataFrame, calendar: Calendar) -> DataFrame:
        parts = date_parts("month_start")
        months_df = df.withColumn("month_start", calendar.each("month"))
        return months_df.filter(self._selects_month("month_start")).withColumns(
            {
                "year": parts["year"],
                "month_number": parts["month_number"],
                "days_covered": calendar.days_covered("month_start"),
            }
        )


def monthly_amount() -> Column:
    """Multiply `annual_budget` by `allocation`, reducing precision first to keep a scale of 10."""
    amount = F.col("annual_budget").cast("decimal(23,4)") * F.col("allocation").cast(
        "decimal(14,6)"
    )
    return amount.cast("double")


def expand_by_year(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each row into one row per calendar `year`."""
    yearly_df = df.withColumn("year", calendar.each("year"))
    return yearly_df.withColumn("year", F.year("year").cast("long"))


def sum_weights() -> Column:
    """Sum weights as decimals, so that a full year yields exactly the annual amount."""
    return F.sum(F.col("weight").cast("decimal(38,20)")).cast("double").alias("weight")


def _prorate(amount: Column) -> Column:
    return amount.cast("double") * (
        F.col("days_covered") / days_in_month("month_start")
    )


def align_sales_with_budget(
    sales_df: DataFrame, budget_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join sales (as `actual`) and `budget`, both already aggregated by `keys`."""
    actuals_df = sales_df.select(*keys, F.col("sales").alias("actual"))
    return actuals_df.join(budget_df.select(*keys, "budget"), list(keys), "full")


def with_achievement(df: DataFrame) -> DataFrame:
    """Add `variance`, `variance_pct`, `achievement` and `status`. Missing sales count as 0."""
    actual = or_zero("actual")
    variance = actual - or_zero("budget")
    achievement = safe_divide(actual, "budget")
    return df.withColumns(
        {
            "actual": actual,
            "variance": variance,
            "variance_pct": safe_divide(variance, "budget"),
            "achievement": achievement,
            "status": budget_status("budget", achievement),
        }
    )


def summarise_location_achievement(achievement_df: DataFrame) -> DataFrame:
    """Summarise budget achievement across all locations in a single row.

    A location with sales but no usable budget counts as neither above nor below budget.
    `has_sales` distinguishes it from a location with a zero budget and no sales.
    """
    met_budget = to_rounded_decimal("achievement") >= 1
    return achievement_df.agg(
        safe_divide(F.sum("actual"), F.sum("budget")).alias("achievement"),
        F.count_if(met_budget).alias("locations_above"),
        F.count_if(~met_budget).alias("locations_below"),
        F.count_if(met_budget.isNull() & F.col("has_sales")).alias(
            "locations_no_budget"
        ),
        F.min("achievement").alias("min_achievement"),
    )
