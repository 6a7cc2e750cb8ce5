from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adswing import CohortTokens, Periods, Rules


def test_monday_run_covers_week_ending_previous_saturday():
    assert Periods.weeks_before(date(2026, 7, 13)) == Periods(
        date(2026, 6, 28), date(2026, 7, 4), date(2026, 7, 5), date(2026, 7, 11)
    )


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)))
def test_weeks_before_returns_last_complete_sunday_to_saturday_week(run_date):
    periods = Periods.weeks_before(run_date)
    assert (periods.curr_start.isoweekday(), periods.curr_end.isoweekday()) == (7, 6)
    assert timedelta(1) <= run_date - periods.curr_end <= timedelta(7)
    assert (
        periods.curr_start - periods.prev_start
        == periods.curr_end - periods.prev_end
        == timedelta(7)
    )


def test_rejects_overlapping_periods():
    with pytest.raises(ValueError, match="overlap"):
        Periods(date(2026, 1, 1), date(2026, 1, 8), date(2026, 1, 8), date(2026, 1, 14))


@pytest.mark.parametrize(
    "change",
    [
        {"members_kept": 0},
        {"top_segments": 2.5},
        {"move_pct": -1},
        {"move_pct": float("nan")},
    ],
)
def test_invalid_threshold_error_includes_field_name(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Rules(**change)


def test_rejects_empty_cohort_token():
    with pytest.raises(ValueError):
        CohortTokens(test="")
