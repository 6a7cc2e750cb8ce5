"""Test country-level rollups against hand-calculated results.

In the US, the largest segment gained DNU at a lower CPI, but a smaller one lost enough that the country's DNU
fell and its CPI rose. A third app is newly launched and isn't flagged.
"""

from __future__ import annotations

from datetime import date

import pytest

from adswing.plans.briefing import run_weekly_briefing
from adswing.queries import advice
from adswing.queries.settings import Settings
from tests.builders import InputBuilder, values

WEEKLY_SETTINGS = Settings(period_days=7)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    inputs = InputBuilder(WEEKLY_SETTINGS.periods)
    inputs.segment("US", spend=(3000, 3000), dnu=(1000, 1200), app=1)
    inputs.segment("US", spend=(1000, 1000), dnu=(1000, 250), campaigns=["A&B"], app=2)
    inputs.segment("US", spend=(0, 200), dnu=(0, 50), app=3)
    for app, spend in ((4, 100), (5, 300)):
        inputs.segment("<JP>", spend=(2 * spend, spend), dnu=(100, 50), app=app)
    inputs.segment(None, spend=(100, 100), dnu=(10, 20))
    inputs.core("A&B", "install", "x1", (1000, 1000), (1000, 250), (100_000, 100_000))
    return inputs.write(tmp_path_factory.mktemp("countries"))


@pytest.fixture(scope="module")
def briefing(spark, data_dir, tmp_path_factory):
    return run_weekly_briefing(
        spark, data_dir, str(tmp_path_factory.mktemp("briefing")), date(2026, 7, 13)
    )


def test_segment_contributions_sum_to_country_change(spark, data_dir):
    us_df = advice.country_contribution(spark, data_dir, WEEKLY_SETTINGS).filter(
        "region = 'US'"
    )
    _, flagged, dnu_points, cpi_points = zip(
        *values(us_df, "app_id", "flagged", "dnu_points", "cpi_points")
    )
    assert (flagged, dnu_points) == ((True, True, False), (10, -37.5, 2.5))
    assert cpi_points == pytest.approx((-5, 125 / 3, 10 / 3))
    assert sum(cpi_points) == pytest.approx(40)


def test_summary_reports_country_trend_and_top_contributing_segment(briefing):
    assert values(
        briefing.table("country_summaries").filter("region = 'US'"), "summary"
    ) == [
        "US: DNU fell (-25.0%), driven mainly by the change in CPI, "
        "with the largest part from US · Android · app 2 (-37.5pp). "
        "CPI rose (+40.0%), with the largest part from US · Android · app 2 (+41.7pp), "
        "where the main cause is a change in media cost. "
        "For that segment: Event install, 100.0% of spend, CPI +300.0%. "
        "Media x1, 100.0% of spend, CPI +300.0%, CPM 0.0%. "
        "Next steps: cut the budget of event install or move it to a cheaper event; cut the budget of campaign A&B; "
        "reduce costly traffic first."
    ]


def test_actions_are_merged_and_monitor_is_kept_only_as_sole_action(briefing):
    columns = (
        "region",
        "action",
        "priority",
        "segments",
        "first_app_id",
        "segment_spend",
        "spend_share_pct",
    )
    assert values(
        briefing.table("country_actions").filter("target IS NULL"), *columns
    ) == [
        ("<JP>", "review_spend_cut", 1, 2, "5", 400, 100),
        ("US", "reduce_costly_traffic", 3, 1, "2", 1000, 1000 / 4200 * 100),
        (None, "monitor", 1, 1, "1", 100, 100),
    ]


def test_briefing_lists_country_first_then_segments_by_size(briefing):
    line_numbers, *columns = zip(
        *values(
            briefing.table("lines").filter("region = '<JP>'"),
            "line_no",
            "section",
            "app_id",
        )
    )
    segment_sections = (
        "headline",
        "reasons",
        "evidence",
        "campaign",
        "media",
        "creative",
        "bundle",
    )
    assert columns == [
        ("country", "action", *segment_sections, *segment_sections),
        (None, None, *"5" * 7, *"4" * 7),
    ]
    assert line_numbers == tuple(range(1, 17))


def test_display_text_is_html_escaped_exactly_once(briefing):
    lines_df = briefing.table("lines")
    display_texts = values(lines_df, "line_html") + values(
        briefing.table("overview"), "anchor"
    )
    assert not any(
        "<" in text or "A&B" in text or "&amp;amp;" in text for text in display_texts
    )
    assert "seg-&lt;JP&gt;-Android-4" in display_texts
    matching_sections = values(
        lines_df.filter("subject = 'A&amp;B' AND line_html LIKE '%A&amp;B%'"), "section"
    )
    assert matching_sections == ["action", "campaign", "evidence"]
