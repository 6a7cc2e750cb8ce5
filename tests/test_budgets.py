"""Test budget moves against a sequential reference, and the plan and briefing against hand-calculated results."""

from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import pytest

from adswing import Periods, Rules, cli
from adswing.operators.budgets import plan_budget_moves, compute_event_budgets
from adswing.plans.briefing import run_weekly_briefing
from adswing.plans.budget import run_budget_plan
from adswing.plans.weekly import run_weekly_report
from adswing.queries.settings import DEFAULTS
from adswing.sources.reports import ReportStore
from tests.builders import InputBuilder, make_df, values

EVENTS_SCHEMA = "region string, os string, app_id string, event_name string, spend decimal(20,2), cpi double, to_cut boolean"
MONDAY = date(2026, 7, 13)
EXPECTED_STEPS = {
    "US": "cut the budget of event purchase and move $80 to event signup and $40 to other cheaper ones",
    "JP": "confirm the spend cut, which was mainly deliberate "
    "($400 cut by logged edits, $100 lost otherwise, $50 gained by other campaigns)",
}


def reference_budget_moves(events, percent):
    cpi_by_event = {
        name: math.inf if cpi is None else cpi for name, _, cpi, _ in events
    }
    remaining = {
        name: Fraction(str(spend)) * Fraction(str(percent)) / 100
        for name, spend, *_ in events
    }
    ranked = sorted(cpi_by_event, key=lambda name: (cpi_by_event[name], name))
    cut_events = {name for name, *_, to_cut in events if to_cut}
    while targets := [
        name for name in ranked if remaining[name] and name not in cut_events
    ]:
        source = [name for name in ranked if remaining[name]][-1]
        target = targets[0]
        if cpi_by_event[target] >= cpi_by_event[source]:
            return
        amount = min(remaining[source], remaining[target])
        remaining[source] -= amount
        remaining[target] -= amount
        yield source, target, amount


@pytest.mark.parametrize("percent", [20, 12.5, 0])
def test_moves_match_sequential_reference_and_preserve_total_spend(spark, percent):
    rng, segments = random.Random(31), {}
    for i in range(400):
        names, cut_event = rng.sample("abcdefGÉ", rng.randint(1, 8)), rng.choice(
            "abcxyz"
        )
        event_metrics = (
            (
                rng.choice([0.01, 10, 10, 20, 33.33, 500]),
                rng.choice([None, 1.0, 2.0, 2.5]),
            )
            for _ in names
        )
        segments[f"{i:03}"] = [
            (name, *metrics, name == cut_event)
            for name, metrics in zip(names, event_metrics)
        ]
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            ("US", "iOS", app, *event)
            for app, events in segments.items()
            for event in events
        ],
    )
    moves_df = plan_budget_moves(events_df, Rules(budget_move_pct=percent))

    moves_by_app = (
        (app, enumerate(reference_budget_moves(events, percent), start=1))
        for app, events in segments.items()
    )
    expected = [
        (app, position, *move)
        for app, moves in moves_by_app
        for position, move in moves
    ]
    assert (
        values(moves_df, "app_id", "position", "from_event", "to_event", "amount")
        == expected
    )
    net_changes_df = (
        compute_event_budgets(events_df, moves_df).groupBy("app_id").sum("change")
    )
    assert values(net_changes_df, "sum(change)") == pytest.approx(
        [0] * len(segments), abs=1e-9
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write inputs where the purchase event raises US CPI, Brazil grows at stable CPI and Japan pauses a campaign."""
    inputs = InputBuilder(DEFAULTS.weeks)
    inputs.segment(
        "US",
        spend=(1800, 1800),
        dnu=(1000, 700),
        campaigns=["buy", "get", "join", "dud"],
    )
    inputs.segment("BR", spend=(1000, 2000), dnu=(500, 1000), campaigns=["buy", "get"])
    inputs.core("buy", "purchase", "x1", (1000, 1000), (500, 200))
    inputs.core("get", "install", "x1", (300, 300), (300, 300))
    inputs.core("join", "signup", "x1", (400, 400), (200, 200))
    inputs.core("dud", "level", "x1", (100, 100), (0, 0))
    inputs.segment("JP", spend=(1000, 550), dnu=(100, 55))
    for campaign, spends in (
        ("paused", (400, 0)),
        ("faded", (500, 400)),
        ("grown", (100, 150)),
    ):
        daily_spend = zip(inputs.days, spends)
        inputs.rows["android_campaign_daily"] += [
            (1, "JP", day, campaign, spend, spend // 10) for day, spend in daily_spend
        ]
    inputs.edit("2026-07-05", "JP", "campaign", "paused", "status", "active", "paused")
    return inputs.write(tmp_path_factory.mktemp("budgets"))


def test_plan_lists_events_and_amounts_and_is_overwritten_on_rerun(
    spark, data_dir, tmp_path
):
    run_budget_plan(spark, data_dir, str(tmp_path), MONDAY, Rules(budget_move_pct=50))
    plan = run_budget_plan(spark, data_dir, str(tmp_path), MONDAY)
    stored_df = ReportStore(spark, str(tmp_path), "budget_plan").read("moves")
    assert values(
        stored_df,
        "region",
        "position",
        "from_event",
        "to_event",
        "amount",
        "from_cpi",
        "extra_installs",
    ) == [
        ("US", 1, "level", "install", 20, None, 20),
        ("US", 2, "purchase", "install", 40, 5, 32),
        ("US", 3, "purchase", "signup", 80, 5, 24),
    ]
    planned_spend = dict(values(plan.table("budgets"), "event_name", "planned_spend"))
    assert planned_spend == {
        "install": 360,
        "level": 80,
        "purchase": 880,
        "signup": 480,
    }


def test_client_summaries_include_budget_moves_and_deliberate_cuts(
    spark, data_dir, tmp_path
):
    summaries_df = run_weekly_report(spark, data_dir, str(tmp_path), MONDAY).table(
        "client_summaries"
    )
    summaries = dict(values(summaries_df, "region", "summary"))
    assert [
        f"Next steps: {step}" in summaries[region]
        for region, step in EXPECTED_STEPS.items()
    ] == [True, True]


def test_country_briefing_includes_budget_moves_and_deliberate_cuts(
    spark, data_dir, tmp_path
):
    briefing = run_weekly_briefing(spark, data_dir, str(tmp_path), MONDAY)
    opening_lines = values(
        briefing.table("lines").filter("line_no <= 2 AND region != 'BR'"),
        "region",
        "line_html",
    )
    assert [EXPECTED_STEPS[region] in line for region, line in opening_lines] == [
        True
    ] * 4


def test_review_evaluates_previous_week_moves_at_actual_cpi(spark, tmp_path, capsys):
    inputs = InputBuilder(Periods.weeks_before(date(2026, 7, 6)))
    weeks = Periods.weeks_before(MONDAY)
    # The following week's (spend, installs) for each move's source and target events.
    next_week_metrics = {
        "BR": [(0, 0), (400, 400)],
        "DE": [(600, 300), (400, 100)],
        "US": [(500, 100), (480, 240)],
    }
    for region in next_week_metrics:
        inputs.segment(
            region, (800, 1000), (400, 250), [f"{region} purchase", f"{region} signup"]
        )
        inputs.core(f"{region} purchase", "purchase", "x", (400, 600), (200, 60))
        inputs.core(f"{region} signup", "signup", "x", (400, 400), (400, 400))
    command = [
        "budget-review",
        "--output",
        str(tmp_path / "out"),
        "--run-date",
        str(MONDAY),
        "--input",
    ]
    assert cli.main([*command, inputs.write(tmp_path / "stale")]) == cli.EXIT_RETRYABLE
    assert not (tmp_path / "out").exists()

    for feed in ("android_region_daily", "ios_region_daily"):
        inputs.rows[feed].append({"p_date": weeks.curr_end})
    for region, event_metrics in next_week_metrics.items():
        for event, metrics in zip(("purchase", "signup"), event_metrics):
            campaign = {"title": f"{region} {event}", "payout_event": event}
            inputs.rows["delivery_core"].append(
                (weeks.curr_end, campaign, "x", *metrics)
            )
    assert cli.main([*command, inputs.write(tmp_path / "in")]) == 0
    assert capsys.readouterr().out == "failed=1 held=1 unknown=1\n"
    moves_df = (
        ReportStore(spark, str(tmp_path / "out"), "budget_review")
        .find(weeks)
        .unstamped("moves")
    )
    assert values(
        moves_df.drop("os", "app_id", "position", "from_event", "to_event")
    ) == [
        ("BR", 80, 72, -600, 0, None, 1, None, "unknown"),
        ("DE", 80, 72, 0, 0, 2, 4, -20, "failed"),
        ("US", 80, 72, -100, 80, 5, 2, 24, "held"),
    ]
