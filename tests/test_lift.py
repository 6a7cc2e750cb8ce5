"""Tests that check control matching against brute force and lift estimates against a simulated effect."""

from __future__ import annotations

import random
from datetime import date, timedelta
from statistics import mean

import pytest

from adswing.queries.advice import matched_control_lift, placebo_lift
from adswing.relational.nearest import find_nearest_neighbours
from tests.builders import CURR, InputBuilder, configured, make_df, values

EDIT_DAY = date(2026, 7, 1)


def add_campaign(inputs, name, region, daily_metrics, edited=None):
    """Add a campaign with daily delivery rows and an optional budget edit.

    ``daily_metrics`` maps day offsets from ``EDIT_DAY`` to (spend, installs). ``edited`` is the edit's day offset.
    """
    inputs.rows["android_campaign_daily"].append((None, region, CURR, name, 1, 1))
    for offset, (spend, installs) in daily_metrics.items():
        inputs.rows["delivery_core"].append(
            (EDIT_DAY + timedelta(offset), {"title": name}, "x1", spend, installs)
        )
    if edited is not None:
        inputs.edit(
            f"{EDIT_DAY + timedelta(edited)} 23:00",
            region,
            "campaign",
            name,
            "budget",
            "1",
            "2",
        )


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(35)
    teams = ["hot"] * 20 + ["small", "other"]
    candidates = [
        (rng.choice(teams), rng.choice([50, rng.randrange(99)]), f"c{n}")
        for n in range(400)
    ]
    query_rows = [
        (team, points)
        for team in ("hot", "small", "empty")
        for points in range(-2, 102)
    ] * 2
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        input_dfs = (
            make_df(spark, "team string, points int, name string", rows)
            for rows in (query_rows, candidates)
        )
        actual = values(
            find_nearest_neighbours(*input_dfs, ["team"], "points", "name", 5),
            "team",
            "points",
            "neighbour.name",
        )

    def find_nearest(team, points):
        return sorted(
            (abs(other_points - points), name)
            for other_team, other_points, name in candidates
            if other_team == team
        )[:5]

    assert actual == sorted(
        (*row, name) for row in set(query_rows) for _, name in find_nearest(*row)
    )


def test_lift_recovers_simulated_effect_under_common_trend_and_placebo_finds_none(
    spark, tmp_path
):
    rng, inputs = random.Random(36), InputBuilder()
    for i in range(200):
        # CPI rises 3% per day for all campaigns. Every fifth campaign is edited and then gets 25% more installs.
        base_spend = rng.uniform(500, 5000)
        cpi = rng.uniform(1, 4)
        is_edited = i % 5 == 0
        daily_metrics = {}
        for offset in range(-15, 8):
            spend = round(base_spend * rng.uniform(0.9, 1.1))
            lift_factor = 1.25 if is_edited and offset > 0 else 1
            daily_metrics[offset] = spend, round(
                lift_factor * spend / (cpi * 1.03**offset) * rng.uniform(0.95, 1.05)
            )
        add_campaign(inputs, f"c{i}", "US", daily_metrics, 0 if is_edited else None)
    data_dir = inputs.write(tmp_path)

    def summarize(query):
        rows = values(
            query(spark, data_dir),
            "controls",
            "cpi_ratio",
            "net_cpi_pct",
            "net_installs_pct",
        )
        return [len(rows), *map(mean, zip(*rows))]

    # The trend masks the effect: without controls, the edited campaigns' CPI would show no improvement.
    treated_ratio = pytest.approx(1.03**8 / 1.25, abs=0.01)
    trend_ratio = pytest.approx(1.03**8, abs=0.01)
    assert summarize(matched_control_lift) == [
        40,
        5,
        treated_ratio,
        pytest.approx(-20, abs=1),
        pytest.approx(25, abs=2),
    ]
    assert summarize(placebo_lift) == [
        40,
        5,
        trend_ratio,
        pytest.approx(0, abs=1),
        pytest.approx(0, abs=2),
    ]


def test_controls_are_limited_to_measurable_unedited_campaigns_in_same_market(
    spark, tmp_path
):
    inputs = InputBuilder()
    doubled_cpi_metrics = {-7: (100, 50), 0: (999, 1), 7: (400, 100), 8: (999, 1)}
    add_campaign(inputs, "edited", "US", {-1: (100, 100), 1: (300, 100)}, edited=0)
    add_campaign(inputs, "stopped", "US", {-1: (100, 100)}, edited=0)
    add_campaign(inputs, "nowhere", None, {-1: (100, 100), 1: (300, 100)}, edited=0)
    add_campaign(inputs, "edited eight days later", "US", doubled_cpi_metrics, edited=8)
    add_campaign(
        inputs, "edited seven days before", "US", doubled_cpi_metrics, edited=-7
    )
    add_campaign(inputs, "no installs after", "US", {-1: (100, 100), 1: (100, 0)})
    for region in ("JP", None):
        add_campaign(inputs, f"in {region}", region, doubled_cpi_metrics)

    lift_df = matched_control_lift(spark, inputs.write(tmp_path)).filter(
        f"edit_date = '{EDIT_DAY}'"
    )
    assert values(lift_df.drop("edit_date", "os")) == [
        ("edited", "US", 1, 3, 2, 50, 1, 2, -50),
        ("nowhere", None, 0, 3, None, None, 1, None, None),
        ("stopped", "US", 0, None, None, None, 0, None, None),
    ]


def test_placebo_excludes_controls_edited_near_actual_or_placebo_date(spark, tmp_path):
    inputs = InputBuilder()
    constant_metrics = {-9: (100, 100), -7: (100, 100)}
    # The placebo date is eight days before the edit. Each market is named after its only candidate's edit offset.
    expected_controls = {-16: 1, -15: 0, -1: 0, 7: 0, 8: 1}
    for offset in expected_controls:
        add_campaign(
            inputs, f"edited {offset}", str(offset), constant_metrics, edited=0
        )
        add_campaign(
            inputs, f"candidate {offset}", str(offset), constant_metrics, edited=offset
        )
    lift_df = placebo_lift(spark, inputs.write(tmp_path)).filter(
        "campaign_name LIKE 'edited%'"
    )
    assert dict(values(lift_df, "region", "controls")) == {
        str(offset): count for offset, count in expected_controls.items()
    }
