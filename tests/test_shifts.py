"""Test spend change point detection against brute force, noisy synthetic shifts and hand-calculated job output."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from adswing import Rules, cli
from adswing.operators.shifts import detect_level_changes, detect_spend_levels
from adswing.relational.levels import detect_change_points
from adswing.sources.reports import ReportStore
from tests.builders import PERIODS, InputBuilder, make_df, values

DAYS = [PERIODS.prev_start + timedelta(offset) for offset in range(28)]


def run_shift_detection(spark, series):
    rows = [
        (name, day, spend)
        for name, spends in series.items()
        for day, spend in zip(DAYS, spends)
        if spend
    ]
    daily_df = make_df(
        spark, "campaign_name string, date_utc date, spend decimal(18,6)", rows
    )
    changes_df = detect_level_changes(
        detect_spend_levels(daily_df, PERIODS, Rules()), Rules()
    )
    shifts_by_campaign = {name: [] for name in series}
    for name, day, change in values(
        changes_df, "campaign_name", "shift_date", "change"
    ):
        shifts_by_campaign[name].append((DAYS.index(day), change))
    return shifts_by_campaign


def brute_force_change_points(series, penalty, min_length):
    def split_series(starts):
        return [series[start:stop] for start, stop in pairwise([*starts, len(series)])]

    def squared_error(segment):
        return math.ceil(
            sum(x * x for x in segment) - Fraction(sum(segment) ** 2, len(segment))
        )

    candidates = (
        [0, *splits]
        for count in range(len(series))
        for splits in combinations(range(1, len(series)), count)
    )
    valid = (
        starts
        for starts in candidates
        if starts == [0] or min(map(len, split_series(starts))) >= min_length
    )
    return min(
        valid,
        key=lambda starts: (
            sum(squared_error(segment) + penalty for segment in split_series(starts)),
            starts[::-1],
        ),
    )


@pytest.mark.parametrize("shortest", [1, 2, 3])
def test_change_points_match_brute_force_optimum(spark, shortest):
    rng = random.Random(41)
    samples = (
        rng.choices([-4, 0, 0, 1, 3, 3, 9], k=rng.randint(1, 9)) for _ in range(300)
    )
    rows = [
        (series_id, series, rng.choice([0, 2, 20]))
        for series_id, series in enumerate(samples)
    ]
    result_df = detect_change_points(
        make_df(spark, "id int, numbers array<long>, price long", rows),
        "numbers",
        "price",
        shortest,
    )
    assert values(result_df, "id", "starts") == [
        (series_id, brute_force_change_points(*args, shortest))
        for series_id, *args in rows
    ]


def test_detects_injected_shifts_in_noisy_series_with_few_false_positives(spark):
    rng, series, expected = random.Random(42), {}, {}
    for i in range(200):
        baseline, rise_day, fall_day = (
            rng.choice([20, 300, 50_000]),
            rng.randint(6, 10),
            rng.randint(17, 22),
        )
        for name, factor in ((f"raised {i}", 2), (f"steady {i}", 1)):
            means = (
                baseline * (factor if rise_day <= day < fall_day else 1)
                for day in range(28)
            )
            series[name] = [
                round(mean * rng.lognormvariate(0, 0.1), 2) for mean in means
            ]
        expected[f"raised {i}"] = [(rise_day, "scaled_up"), (fall_day, "scaled_down")]
    actual = run_shift_detection(spark, series)
    assert sum(actual[name] == changes for name, changes in expected.items()) >= 190
    assert sum(bool(actual[name]) for name in series.keys() - expected.keys()) <= 4


def test_ignores_weekend_seasonality_shared_by_all_campaigns(spark):
    baseline = [150 if day.isoweekday() > 5 else 100 for day in DAYS]
    series = {
        str(scale): [scale * spend for spend in baseline] for scale in range(1, 6)
    }
    reduced = [spend * (0.7 if day >= 13 else 1) for day, spend in enumerate(baseline)]
    assert run_shift_detection(spark, series | {"cut": reduced}) == dict.fromkeys(
        series, []
    ) | {"cut": [(13, "scaled_down")]}


def test_shift_rules_at_boundary_values(spark):
    cases = {
        "paused and resumed": (
            [50] * 10 + [0] * 10 + [50] * 8,
            [(10, "stopped"), (20, "started")],
        ),
        "one missing day": ([50] * 10 + [0] + [50] * 17, []),
        "two missing days": (
            [50] * 10 + [0] * 2 + [50] * 16,
            [(10, "stopped"), (12, "started")],
        ),
        "a spike and a refund": ([50] * 5 + [900] + [50] * 5 + [-900] + [50] * 16, []),
        "a twentieth": ([100] * 14 + [5] * 14, [(14, "stopped")]),
        "over a twentieth": ([100] * 14 + [5.000001] * 14, [(14, "scaled_down")]),
        "a move": ([100] * 14 + [110] * 14, [(14, "scaled_up")]),
        "under a move": ([100] * 14 + [109.999999] * 14, []),
        "enough spend": ([3] * 10, [(10, "stopped")]),
        "too little spend": ([2.999999] * 10, []),
        "a late start": ([0] * 20 + [50] * 8, [(20, "started")]),
        "the last day only": ([0] * 27 + [50], []),
        "refunds only": ([-50] * 28, []),
    }
    actual = run_shift_detection(
        spark, {name: spends for name, (spends, _) in cases.items()}
    )
    assert actual == {name: expected for name, (_, expected) in cases.items()}
    assert run_shift_detection(spark, {}) == {}


def test_date_shifts_job_matches_shifts_to_logged_edits_and_reports_date_agreement(
    spark, tmp_path, capsys
):
    inputs = InputBuilder()
    for campaign, spends in {
        "a": [100] * 8 + [200] * 10 + [50] * 10,
        "b": [80] * 28,
    }.items():
        inputs.rows["delivery_core"] += [
            (day, {"title": campaign}, "x", spend) for day, spend in zip(DAYS, spends)
        ]
    inputs.edit(
        f"{DAYS[5]} 00:00:00", "US", "ad_group", "g", "budget", "10", "20", campaign="a"
    )
    inputs.edit(f"{DAYS[7]} 23:59:59", "US", "campaign", "a", "budget", "100", "200")
    inputs.edit(
        f"{DAYS[18]} 08:00:00", "US", "campaign", "a", "budget", "200", "unlimited"
    )
    inputs.edit(
        f"{DAYS[18]} 08:00:00", "US", "campaign", "b", "status", "active", "paused"
    )

    options = [
        "--input",
        inputs.write(tmp_path / "in"),
        "--output",
        str(tmp_path),
        "--run-date",
        "2026-07-13",
    ]
    assert cli.main(["date-shifts", *options]) == 0
    assert capsys.readouterr().out.startswith("scaled_down=1 scaled_up=1\n")
    report = ReportStore(spark, str(tmp_path), "spend_shifts").find(PERIODS)
    levels = [
        ("a", DAYS[0], 8, 800),
        ("a", DAYS[8], 10, 2000),
        ("a", DAYS[18], 10, 500),
        ("b", DAYS[0], 28, 2240),
    ]
    assert values(report.unstamped("levels")) == levels
    assert values(report.unstamped("shifts")) == [
        ("a", DAYS[8], "scaled_up", 100, 200, 10, 1),
        ("a", DAYS[18], "scaled_down", 200, 50, 10, None),
    ]
    assert values(report.unstamped("agreement")) == [
        ("ad_group", "budget", "up", 1, 1, 0),
        ("campaign", "budget", "up", 2, 1, 1),
        ("campaign", "status", "down", 1, 0, 0),
    ]
