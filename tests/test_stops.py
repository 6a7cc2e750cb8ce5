"""Tests for stop date detection: injected stops in noisy series, rule boundaries and edit log reconciliation."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction
from itertools import dropwhile
from statistics import mean

from adswing import Rules, cli
from adswing.operators.stops import find_stops
from adswing.queries.reports import stop_timeline
from adswing.sources.reports import ReportStore
from tests.builders import PERIODS, InputBuilder, make_df, values

DAYS = [PERIODS.prev_start + timedelta(offset) for offset in range(28)]


def run_stop_detection(spark, series):
    rows = [
        (name, day, spend)
        for name, spends in series.items()
        for day, spend in zip(DAYS, spends)
        if spend
    ]
    daily_df = make_df(spark, "name string, date_utc date, spend decimal(18,6)", rows)
    stops = values(
        find_stops(daily_df, ["name"], DAYS[-1], Rules()), "name", "stop_date"
    )
    return {name: DAYS.index(day) for name, day in stops}


def brute_force_stop_day(spends):
    start_day = next(
        (day for day, spend in enumerate(spends) if spend > 0), len(spends)
    )
    series = [Fraction(spend) for spend in spends[start_day:]]
    candidates = [
        (sum(series[:day]) - day * mean(series), -start_day - day)
        for day in range(1, len(series) - 2)
        if series[day - 1] > 0
        and sum(series[:day]) >= 30
        and 20 * mean(series[day:]) <= mean(series[:day])
    ]
    return -max(candidates)[1] if candidates else None


def test_detects_injected_stops_despite_noise_gaps_and_residual_spend(spark):
    rng, series, expected = random.Random(32), {}, {}
    for series_id in range(300):
        start, stop = rng.randint(0, 5), rng.choice([rng.randint(10, 25), 28])
        active_spends = [round(rng.uniform(40, 200), 2) for _ in range(start, stop)]
        active_spends[rng.randrange(1, len(active_spends) - 3)] = 0
        series[str(series_id)] = (
            [0] * start
            + active_spends
            + [rng.choice([0, 0, 0.5]) for _ in range(stop, 28)]
        )
        expected |= {str(series_id): stop} if stop < 28 else {}
    detected = run_stop_detection(spark, series)
    assert detected.keys() == expected.keys()
    for name, day in detected.items():
        # A last active day below the series mean is indistinguishable from the start of residual spend.
        is_below_mean = series[name][day] < mean(
            dropwhile(lambda spend: not spend, series[name])
        )
        assert day == expected[name] or (day == expected[name] - 1 and is_below_mean)


def test_stop_detection_matches_brute_force(spark):
    rng = random.Random(33)
    amounts = [[0, 0, 10, 30, 30, 600, -30], [0, 0, 0, 0, 1, 1, 30, -1]]
    cutoffs = {str(series_id): rng.randrange(28) for series_id in range(1500)}
    series = {
        name: [rng.choice(amounts[day >= cutoff]) for day in range(28)]
        for name, cutoff in cutoffs.items()
    }
    expected = {
        name: day
        for name, spends in series.items()
        if (day := brute_force_stop_day(spends))
    }
    assert len(expected) > 300
    assert run_stop_detection(spark, series) == expected


def test_stop_rule_boundary_conditions(spark):
    series = {
        "enough spend": [30],
        "too little spend": [29.999999],
        "a twentieth": [100] * 14 + [5] * 14,
        "over a twentieth": [100] * 14 + [5] * 13 + [5.000001],
        "three days ago": [10] * 25,
        "two days ago": [10] * 26,
        "refund before the start": [-500, 0, 40],
        "paused and resumed": [50] * 10 + [0] * 10 + [50] * 8,
        "tied": [270, 10],
    }
    expected = {
        "enough spend": 1,
        "a twentieth": 14,
        "three days ago": 25,
        "refund before the start": 3,
        "tied": 1,
    }
    assert run_stop_detection(spark, series) == expected


def test_sums_duplicate_refund_and_unnamed_facts_by_day_before_stop_detection(
    spark, tmp_path
):
    inputs, campaign = InputBuilder(), {"title": "c"}
    spends = [
        (DAYS[0], 50),
        (DAYS[0], -50),
        (DAYS[1], 20),
        (DAYS[1], 20),
        (DAYS[2], None),
        (None, 99),
    ]
    for table_name in ("delivery_core", "delivery_creative", "delivery_publisher"):
        inputs.rows[table_name] += [
            (day, campaign, None, spend) for day, spend in spends
        ]
        inputs.rows[table_name] += [
            (DAYS[5], untitled, None, 99) for untitled in (None, {"title": None})
        ]
    inputs.rows["delivery_core"].append((DAYS[1], campaign, "", 30))

    stops_df = stop_timeline(spark, inputs.write(tmp_path))
    assert values(
        stops_df, "detail_type", "dim_name", "stop_date", "before_daily", "after_daily"
    ) == [
        ("bundle", "(unknown)", DAYS[2], 40, 0),
        ("campaign", "c", DAYS[2], 70, 0),
        ("creative", "(unknown)", DAYS[2], 40, 0),
        ("media", "", DAYS[2], 30, 0),
        ("media", None, DAYS[2], 40, 0),
    ]


def test_empty_tables_yield_no_stops_and_do_not_affect_other_tables(spark, tmp_path):
    inputs = InputBuilder()
    assert values(stop_timeline(spark, inputs.write(tmp_path / "none"))) == []
    inputs.publisher("c", "app", (30, 0))
    stops_df = stop_timeline(spark, inputs.write(tmp_path / "one"))
    assert values(stops_df, "dim_name", "stop_date", "source") == [
        ("app", DAYS[14], "unlogged")
    ]


def test_job_classifies_stops_and_reports_date_agreement_with_edit_log(
    spark, tmp_path, capsys
):
    inputs = InputBuilder()
    durations = {
        ("off", "follows"): 12,
        ("on", "blocked"): 10,
        ("on", "late"): 20,
        ("on", "quiet"): 8,
        ("on", "x"): 28,
    }
    for (campaign, exchange), days in durations.items():
        inputs.rows["delivery_core"] += [
            (day, {"title": campaign}, exchange, 100) for day in DAYS[:days]
        ]
    inputs.edit(
        f"{DAYS[11]} 23:59:59", "US", "campaign", "off", "status", "active", "paused"
    )
    for name, day in (("blocked", 13), ("late", 15), ("x", 5)):
        inputs.edit(
            f"{DAYS[day]} 23:59:59",
            "US",
            "media",
            name,
            "status",
            "active",
            "blocked",
            campaign="on",
        )

    options = [
        "--input",
        inputs.write(tmp_path / "in"),
        "--output",
        str(tmp_path),
        "--run-date",
        "2026-07-13",
    ]
    assert cli.main(["date-stops", *options]) == 0
    assert capsys.readouterr().out.startswith("logged=2 unlogged=2 with_campaign=1\n")
    report = ReportStore(spark, str(tmp_path), "stop_timeline").find(PERIODS)
    assert values(
        report.table("stops"),
        "dim_name",
        "stop_date",
        "before_daily",
        "edit_id",
        "source",
    ) == [
        ("blocked", DAYS[10], 100, 1, "logged"),
        ("follows", DAYS[12], 100, None, "with_campaign"),
        ("late", DAYS[20], 100, None, "unlogged"),
        ("off", DAYS[12], 100, 0, "logged"),
        ("quiet", DAYS[8], 100, None, "unlogged"),
    ]
    assert values(report.unstamped("agreement")) == [
        ("campaign", 1, 1, 1, 1, 0),
        ("media", 3, 2, 1, 0, 3.5),
    ]
