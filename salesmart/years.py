"""Reporting years for year-over-year comparisons."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportYears:
    """The current reporting year and the first year of the calendar.

    The two years before `current` are complete, so they support full-year comparisons. The
    current year is partial and is only compared with the same period of prior years.
    """

    current: int = 2023
    first: int = 2021

    @property
    def last(self) -> int:
        """The latest complete year."""
        return self.current - 1

    @property
    def base(self) -> int:
        """The complete year used as the baseline for `last`."""
        return self.current - 2

    @property
    def complete(self) -> tuple[int, int]:
        """The two complete years, in chronological order."""
        return self.base, self.last

    @property
    def calendar_start(self) -> date:
        """The start date of the calendar."""
        return date(self.first, 1, 1)


DEFAULT_YEARS = ReportYears()
