"""Tests for time-aware edit log analysis, using hand-computed expected values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from adswing.operators import edits, timeline
from adswing.plans.reviews import StopAudit
from adswing.queries import advice, reports
from adswing.queries.settings import DEFAULTS, Settings
from tests.builders import (
    CURR,
    PREV,
    InputBuilder,
    add_file,
    make_df,
    table,
    parse_utc,
    values,
)


def july(day):
    return date(2026, 7, day)


def test_intent_expr_classifies_edit_direction(spark):
    cases = {
        ("status", "active", "blocked"): "down",
        ("status", "paused", "active"): "up",
        ("status", "paused", "removed"): None,
        ("budget", "9", "10"): "up",
        ("budget", "0.5", "0.45"): "down",
        ("budget", "010.50", "10.5"): None,
        ("budget", "unlimited", "9" * 400): "down",
        ("budget", "1" * 40, "1" * 39 + "2"): "up",
        ("budget", "unlimited", "unlimited"): None,
        **{
            ("budget", "5", invalid): None
            for invalid in ("1e3", "-1", "7.", " 7", "7\n", "٧", "", None, "paused")
        },
        (None, "active", "paused"): None,
    }
    df = make_df(spark, "field string, old_value string, new_value string", cases)
    assert {
        row[:3]: row[3]
        for row in values(df.selectExpr("*", f"{edits.intent_expr()} AS intent"))
    } == cases


@pytest.mark.parametrize("versions_per_page", [1, 2, 4096])
def test_setting_history_orders_versions_by_time_and_flags_gaps_across_pages(
    spark, versions_per_page
):
    changes = [
        (9, 1, "1", "2"),
        (3, 2, "2", "3"),
        (4, 2, "7", None),
        (1, 3, "8", "9"),
        (9, 1, "1", "2"),
    ]
    setting = (None, "iOS", 1, "campaign", "c", "c", "budget")
    edit_rows = [
        (edit_id, parse_utc(str(july(day))), *setting, old, new)
        for edit_id, day, old, new in changes
    ] + [{"edit_id": 5}]
    history_df = timeline.setting_history(
        table(spark, "edit_history", edit_rows), versions_per_page
    )
    assert values(history_df, "version", "edit_id", "valid_to", "broken_chain") == [
        (1, 9, parse_utc("2026-07-02"), False),
        (2, 3, parse_utc("2026-07-02"), False),
        (3, 4, parse_utc("2026-07-03"), True),
        (4, 1, None, False),
    ]


def test_stop_audit_counts_only_fully_stopped_days_and_overwrites_on_rerun(
    spark, tmp_path
):
    inputs = InputBuilder()
    inputs.edit(
        "2026-07-01 23:59",
        "US",
        "campaign",
        "c",
        "status",
        None,
        "paused",
        campaign="ignored",
    )
    inputs.edit(
        "2026-07-05 00:00",
        "US",
        "campaign",
        "c",
        "status",
        "paused",
        "active",
        campaign="ignored",
    )
    inputs.edit(
        "2026-07-05 12:00",
        "US",
        "media",
        "x",
        "status",
        "active",
        "blocked",
        campaign="c",
    )
    inputs.edit(
        "2026-07-01 12:00",
        "US",
        "media",
        "x",
        "status",
        "active",
        "blocked",
        campaign="other",
    )
    spends = [(1, 100), (2, 7), (2, 7), (3, 5), (3, -5), (4, -1), (5, 100)]
    inputs.rows["delivery_core"] = [
        (july(day), {"title": "c"}, "x", spend, 1) for day, spend in spends
    ]
    data_dir = inputs.write(tmp_path / "in")
    audit = StopAudit(spark, str(tmp_path / "out"))

    columns = (
        "edit_id",
        "leaked_spend",
        "leaked_installs",
        "leak_days",
        "last_leak_date",
        "verdict",
    )
    assert values(audit.run(data_dir), *columns) == [
        (0, 13, 5, 1, july(2), "leaking"),
        (2, 0, 0, 0, None, "held"),
        (3, 0, 0, 0, None, "unmatched"),
    ]
    del inputs.rows["edit_history"][3]
    add_file(
        updated_dir := inputs.write(tmp_path / "later"),
        "delivery_core",
        [(july(30), {"title": "c"}, "x", 1)],
    )
    audit.run(updated_dir)
    assert values(audit.read(), "edit_id", "verdict") == [
        (0, "leaking"),
        (2, "leaking"),
    ]


def test_edit_confirmation_requires_ten_percent_daily_spend_change_in_intended_direction(
    spark, tmp_path
):
    inputs = InputBuilder()
    inputs.segment(
        "US", spend=(1000, 1500), dnu=(500, 500), campaigns=["tenth", "less", "raised"]
    )
    for name, spend_after, budget in (
        ("tenth", 90, "5"),
        ("less", 90.000001, "5"),
        ("raised", 90, "20"),
    ):
        for days_ago, metrics in enumerate([(spend_after, 5)] * 3 + [(100, 10)] * 25):
            inputs.rows["delivery_core"].append(
                (CURR - timedelta(days_ago), {"title": name}, "x", *metrics)
            )
        inputs.edit("2026-07-08 12:00", "US", "campaign", name, "budget", "10", budget)
    inputs.edit("2026-07-11 23:59:59", "US", "campaign", "tenth", "budget", "5", "1")
    inputs.edit("2026-06-14 00:00", "US", "campaign", "tenth", "budget", "1", "10")

    columns = (
        "edit_id",
        "before_days",
        "after_days",
        "before_spend",
        "after_spend",
        "took_effect",
        "explains",
    )
    assert values(
        advice.edit_confirmation(spark, inputs.write(tmp_path)), *columns
    ) == [
        (0, 7, 3, 700, 270, True, True),
        (1, 7, 3, 700, 270.000003, False, False),
        (2, 7, 3, 700, 270, False, False),
        (3, 7, 0, 680, 0, False, False),
        (4, 0, 7, 0, 700, False, False),
    ]


def test_spend_cut_cause_prioritizes_deliberate_cuts_over_cost(spark, tmp_path):
    inputs = InputBuilder()
    for region in ("US", None):
        inputs.segment(region, spend=(1000, 500), dnu=(100, 50))
    campaigns = {
        "cut": (300, 100, 1),
        "dear": (300, 100, 1),
        None: (200, 150, 100),
        "grown": (0, 70, 7),
    }
    for name, (prev_spend, curr_spend, curr_dnu) in campaigns.items():
        daily_rows = [(PREV, name, prev_spend, 30), (CURR, name, curr_spend, curr_dnu)]
        inputs.rows["android_campaign_daily"] += [
            (InputBuilder.APP, region, *row)
            for row in daily_rows
            for region in ("US", None)
        ]
    inputs.edit(
        "2026-07-01 09:00",
        "US",
        "ad_group",
        "g",
        "status",
        "active",
        "paused",
        campaign="cut",
    )
    inputs.edit("2026-07-01 09:00", "US", "campaign", "dear", "budget", "1", "2")

    assert values(
        advice.spend_cut_cause(spark, inputs.write(tmp_path)).drop("os", "app_id")
    ) == [
        ("US", 200, 200, 50, 70, "deliberate"),
        (None, 0, 0, 0, 0, None),
    ]


def test_follow_up_counts_only_cuts_logged_since_the_recommendation(spark, tmp_path):
    inputs = InputBuilder(Settings(DEFAULTS.run_date - timedelta(7)).weeks)
    inputs.segment("US", spend=(1000, 1500), dnu=(500, 500), campaigns=["c"])
    inputs.core("c", "install", "x", (500, 1000), (100, 100))
    inputs.publisher("c", "app", (500, 1000), (100, 100))
    inputs.rows["android_region_daily"].append(
        (InputBuilder.APP, "US", CURR, 1200, 500)
    )
    inputs.rows["ios_region_daily"].append({"p_date": CURR})
    inputs.rows["delivery_core"] += [
        (CURR, {"title": "c"}, "x", 900),
        (CURR, {"title": "c"}, "y", 1),
    ]
    inputs.edit("2026-07-06 00:00", "US", "media", "x", "status", "active", "blocked")
    inputs.edit("2026-07-11 23:59", "US", "campaign", "c", "budget", "2", "1")
    inputs.edit(
        "2026-07-05 23:59", "US", "bundle", "app", "status", "active", "blocked"
    )

    outcomes_df = reports.action_follow_up(spark, inputs.write(tmp_path))
    assert values(
        outcomes_df, "target", "before_spend", "after_spend", "logged_cuts", "outcome"
    ) == [
        ("app", 1000, 0, 0, "fell_only"),
        ("c", 1000, 901, 1, "logged_only"),
        ("x", 1000, 900, 1, "logged_and_fell"),
    ]
    assert values(outcomes_df, "seg_cpi_chg_pct") == pytest.approx([-20] * 3)
