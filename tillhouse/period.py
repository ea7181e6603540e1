"""Reporting periods: half-open ranges of calendar days."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a quarter such as '2025Q1' or an end-exclusive date range such as '2025-01-01/2025-02-01'."""
        if quarter_match := re.fullmatch(r"(\d{4})Q([1-4])", text):
            return cls.quarter(*map(int, quarter_match.groups()))
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def quarter(cls, year: int, quarter: int) -> Self:
        """Return the period for calendar `quarter` (1 to 4) of `year`."""
        return cls(
            date(year, 3 * quarter - 2, 1),
            date(year + quarter // 4, 3 * quarter % 12 + 1, 1),
        )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def months(self) -> range:
        """The range of yyyymm keys from the first month to the last, inclusive."""
        return range(
            self.start.year * 100 + self.start.month,
            self.last_day.year * 100 + self.last_day.month + 1,
        )

    def covers(self, column: str) -> str:
        """Return a SQL predicate that checks whether a TIMESTAMP_NTZ column falls within the period."""
        return f"{column} >= TIMESTAMP_NTZ '{self.start}' AND {column} < TIMESTAMP_NTZ '{self.end}'"

    def covers_day(self, column: str) -> str:
        """Return a SQL predicate that checks whether a DATE column falls within the period."""
        return f"{column} BETWEEN DATE '{self.start}' AND DATE '{self.last_day}'"

    def days(self) -> str:
        """Return a SQL expression for the array of all dates in the period."""
        return f"sequence(DATE '{self.start}', DATE '{self.last_day}')"


DEFAULT_PERIOD = Period.quarter(2025, 1)
