"""Report slicers and the filtered view of the model that they produce."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName
from salesmart.functions.dates import in_years
from salesmart.model import SalesModel
from salesmart.operators.budget import Budget
from salesmart.operators.calendars import Calendar
from salesmart.operators.joins import Dimension, KeyFrequencies, star_join
from salesmart.operators.orders import month_column
from salesmart.schemas import DIMENSION_KEYS


@dataclass(frozen=True)
class Where:
    """A SQL predicate on a dimension's columns, such as `list_price >= 100`."""

    condition: str


Selection = Collection[str] | Where | None


@dataclass(frozen=True)
class Slicers:
    """User-selected report filters. Each slicer takes a list of values; None selects everything.

    States are identified by code, counties and cities by name, and other dimensions by ID.
    """

    years: Collection[int] | None = None
    months: Collection[int] | None = None
    states: Selection = None
    counties: Selection = None
    cities: Selection = None
    products: Selection = None
    customers: Selection = None
    salespeople: Selection = None

    def condition(self, dimension: str) -> Column | None:
        """Return the filter predicate for a dimension, or None if it is unfiltered."""
        selections = {
            "location": {
                "state_code": self.states,
                "county": self.counties,
                "city": self.cities,
            },
            "product": {"product_id": self.products},
            "customer": {"customer_id": self.customers},
            "salesperson": {"salesperson_id": self.salespeople},
        }[dimension]
        predicates = [
            _build_predicate(name, selection)
            for name, selection in selections.items()
            if selection is not None
        ]
        return reduce(and_, predicates) if predicates else None

    def selects(self, date: ColumnOrName) -> Column:
        """Return a predicate that matches dates in the selected years and months."""
        in_year = F.lit(True) if self.years is None else in_years(date, self.years)
        return (
            in_year
            if self.months is None
            else in_year & F.month(date).isin(list(self.months))
        )


NO_SLICERS = Slicers()


def _build_predicate(name: str, selection: Collection | Where) -> Column:
    if isinstance(selection, Where):
        return F.expr(selection.condition)
    if isinstance(selection, str):
        raise TypeError(
            f"Select {name} with a list of values or a Where, not the text {selection!r}."
        )
    return F.col(name).isin(list(selection))


def apply_filter(df: DataFrame, condition: Column | None) -> DataFrame:
    """Filter `df` by a slicer condition, or return it unchanged if the condition is None."""
    return df if condition is None else df.filter(condition)


class SlicedModel(SalesModel):
    """A model whose dimensions are filtered to the selected members.

    Filters propagate only from a dimension to the facts that reference it. Location filters apply
    to sales, budget and population; date filters to sales and budget; and product, customer and
    salesperson filters to sales only. The calendar keeps the end date of the unfiltered model.
    """

    def __init__(self, model: SalesModel, slicers: Slicers) -> None:
        super().__init__(model.sheets, strict=model.strict, years=model.years)
        self.whole = model
        self.slicers = slicers

    @cached_property
    def orders_of_all_dates(self) -> DataFrame:
        """`orders` without the date filter."""
        return star_join(
            self.whole.orders, map(self.dimension, self.narrowed_dimensions())
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Orders matching all slicers. Keys of unfiltered dimensions are not yet validated."""
        orders = self.orders_of_all_dates
        return orders.filter(self.slicers.selects(month_column(orders)))

    @cached_property
    def key_usage(self) -> KeyFrequencies:
        """The key frequencies of the unfiltered model."""
        return self.whole.key_usage

    def _build(self, name: str) -> DataFrame:
        return apply_filter(self.whole.master(name), self.slicers.condition(name))

    def sales_of_all_dates(self, **attributes: list[str]) -> DataFrame:
        """Return `sales` without the date filter, for measures that need prior periods."""
        return super().sales(**attributes)

    def sales(self, **attributes: list[str]) -> DataFrame:
        """Return the valid orders that match all slicers."""
        return self.sales_of_all_dates(**attributes).filter(
            self.slicers.selects("month_start")
        )

    def narrowed_dimensions(self) -> list[str]:
        """Return the names of the dimensions that have an active filter."""
        return [
            name for name in DIMENSION_KEYS if self.slicers.condition(name) is not None
        ]

    def checked_dimensions(self) -> list[str]:
        """Return the dimensions that the unfiltered model validates."""
        return self.whole.checked_dimensions()

    def look_up(
        self,
        dimensions: Sequence[Dimension],
        filtered: Sequence[Dimension],
        columns: Sequence[str],
    ) -> DataFrame:
        """Join the unfiltered model's orders, raw or materialized, to this model's dimensions."""
        return self.whole.look_up(dimensions, filtered, columns)

    @cached_property
    def calendar(self) -> Calendar:
        """The calendar of the unfiltered model."""
        return self.whole.calendar

    def dates(self) -> DataFrame:
        """Return the date dimension filtered to the selected dates."""
        return super().dates().filter(self.slicers.selects("calendar_date"))

    @cached_property
    def budget(self) -> Budget:
        """The budget for the selected locations and dates."""
        sheet = self.whole.budget_sheet()
        return Budget(
            sheet, self.master("location"), selects_month=self.slicers.selects
        )
