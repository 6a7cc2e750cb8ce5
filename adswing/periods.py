"""The two date ranges that a report compares."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Periods:
    """The previous and current date ranges. All four bounds are inclusive."""

    prev_start: date
    prev_end: date
    curr_start: date
    curr_end: date

    def __post_init__(self) -> None:
        if not self.prev_start <= self.prev_end < self.curr_start <= self.curr_end:
            raise ValueError(f"periods must be in order and must not overlap: {self}")

    @classmethod
    def ending(cls, curr_end: date, days: int) -> Periods:
        """Return two consecutive periods of ``days`` days each, with the current one ending on ``curr_end``."""
        length, one_day = timedelta(days), timedelta(1)
        curr_start = curr_end - length + one_day
        return cls(curr_start - length, curr_start - one_day, curr_start, curr_end)

    @classmethod
    def weeks_before(cls, run_date: date) -> Periods:
        """Return the last two complete Sunday-to-Saturday weeks before ``run_date``."""
        days_since_saturday = run_date.isoweekday() % 7 + 1
        return cls.ending(run_date - timedelta(days_since_saturday), days=7)

    def through(self, later: Periods) -> Periods:
        """Return a copy with the current period extended to the end of ``later``."""
        return replace(self, curr_end=later.curr_end)
