"""End-to-end tests of one segment, from delivery facts to client summary, against hand-computed values.

In the US, BI CPI rose from $2 to $3. The main campaign became more expensive and a low-cost one stopped.
Japan is also flagged but has no delivery data.
"""

from __future__ import annotations

import html

import pytest

from adswing import Rules
from adswing.operators import (
    advice,
    diagnosis,
    display,
    drilldown,
    drivers,
    edits,
    segments,
    summary,
    traffic,
)
from adswing.operators.display import EscapeMode
from adswing.queries.settings import DEFAULTS
from adswing.relational.frames import derive
from tests.builders import InputBuilder, values

RULES = Rules()


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    inputs = InputBuilder()
    inputs.segment(
        "US",
        spend=(1000, 1500),
        dnu=(500, 500),
        campaigns=["c1", "c1", "c2", "c3", "c4", "c5"],
    )
    inputs.segment("JP", spend=(2000, 1200), dnu=(400, 300))
    inputs.core("c1", "install", "x1", (600, 1200), (300, 300), (100_000, 150_000))
    inputs.core("c2", "install", "x2", (200, 0), (200, 0), (50_000, 0))
    inputs.core("c3", "purchase", "x2", (200, 200), (50, 50), (20_000, 20_000))
    inputs.core("c4", None, None, (0, 100), (0, 20), (0, 10_000))
    inputs.core("c5", "install", "x3", (29, 29), (5, 5), (1000, 1000))
    inputs.creative("c1", "A&B <new>", (600, 1200), (300, 300), (100_000, 200_000))
    inputs.publisher("c1", "app.big", (600, 1200), (300, 300), (100_000, 150_000))
    inputs.publisher("c2", "app.cheap", (200, 0), (200, 0), (50_000, 0))
    inputs.publisher("c3", "app.dud", (0, 40), (0, 0), (0, 1000))
    inputs.market("US", (1000, 1060), (100, 100), (10_000, 5000))
    inputs.edit("2026-06-20 10:00", "US", "campaign", "c1", "budget", "50", "80")
    inputs.edit(
        "2026-07-11 23:59:59", "US", "campaign", "c1", "budget", "80", "unlimited"
    )
    inputs.edit("2026-07-12 00:00", "US", "campaign", "c1", "budget", "unlimited", "1")
    inputs.edit(
        "2026-06-28 09:00", "US", "ad_group", "g1", "budget", "1", "2", campaign="c3"
    )
    inputs.edit(
        "2026-06-28 09:00", "US", "bundle", "app.cheap", "status", "active", "blocked"
    )
    inputs.edit("2026-06-28 09:00", "US", "campaign", "c2", "status", None, "paused")
    data_dir = inputs.write(tmp_path_factory.mktemp("example"))
    return DEFAULTS.attribution(
        spark, data_dir, store={"triggered", "details", "findings", "assessment"}
    )


def test_campaign_breakdown_excludes_campaigns_below_min_spend(run):
    columns = (
        "rank",
        "dim_name",
        "dim_sub",
        "curr_share",
        "share_chg_pp",
        "cpi_chg_pct",
        "cpm_chg_pct",
        "ipm_chg_pct",
    )
    assert values(run.details.filter("detail_type = 'campaign'"), *columns) == [
        (1, "c1", "install", 80.0, 20.0, 100.0, 33.3, -33.3),
        (2, "c2", "install", 0.0, -20.0, None, None, None),
        (3, "c3", "purchase", 13.33, -6.67, 0.0, 0.0, 0.0),
        (4, "c4", "n/a", 6.67, 6.67, None, None, None),
    ]


def test_event_rollup(run):
    columns = (
        "rank",
        "event_name",
        "prev_spend",
        "curr_spend",
        "prev_cpi",
        "curr_cpi",
        "cpi_chg_pct",
        "prev_share",
    )
    assert values(drilldown.roll_up_by_event(run.details), *columns) == [
        (1, "install", 800, 1200, 1.6, 4.0, 150.0, 80.0),
        (3, "purchase", 200, 200, 4.0, 4.0, 0.0, 20.0),
        (4, "n/a", 0, 100, 0.0, 5.0, None, 0.0),
    ]


def test_campaign_scores(run):
    scores = dict(
        values(run.scores.filter("detail_type = 'campaign'"), "dim_name", "score")
    )
    assert scores == pytest.approx({"c1": 288.31, "c2": 0, "c3": 26.66, "c4": 33.35})


def test_suspected_operations(run):
    assert values(
        diagnosis.build_operation_evidence(run.findings, RULES),
        "position",
        "dim_name",
        "prev_cpi",
        "effect",
    ) == [
        (1, "app.cheap", 1.0, "low_cost_exit"),
        (2, "c2", 1.0, "low_cost_exit"),
    ]


def test_segment_diagnosis(run):
    japan, us = (
        diagnosis.build_segment_diagnosis(run.conclusions).orderBy("region").collect()
    )
    assert (japan.has_details, japan.reason_kinds, japan.evidence_kinds) == (
        False,
        "overall",
        "scale",
    )
    assert [us[name] for name in diagnosis.DRIVER_COLUMNS] == [
        "install",
        "c1",
        "x1",
        "A&B <new>",
        "app.big",
    ]
    assert us.reason_text == (
        "Main reasons: campaign c1 (event install); price, efficiency or share of exchange x1; creative A&B <new>. "
        "Spend and CPI rose together: scaling up raised the marginal cost."
    )
    # Truncation drops the eighth evidence line, which covers the publisher app.
    assert us.evidence_text.splitlines() == [
        "Scale: spend $1.0K → $1.5K (+50.0%), DNU 500 → 500 (0.0%), BI CPI $2.00 → $3.00 (+50.0%).",
        "Suspected exit, unconfirmed: bundle app.cheap all but stopped after spending $200 (share 25.0%, CPI $1.00); "
        "losing cheap traffic fits the rise in CPI.",
        "Suspected exit, unconfirmed: campaign c2 all but stopped after spending $200 (share 20.0%, CPI $1.00); "
        "losing cheap traffic fits the rise in CPI.",
        "Event install: share 80.0% (0.0pp), CPI $4.00 (+150.0%).",
        "Campaign c1 (event install): spend $1.2K, share 80.0% (+20.0pp), CPI $4.00 (+100.0%).",
        "Exchange x1: share 80.0% (+20.0pp), CPI $4.00 (+100.0%), CPM $8.00 (+33.3%), IPM 2.00 (-33.3%); "
        "its price went up and its efficiency went down.",
        "Creative A&B <new> (format video): share 100.0% (0.0pp), CPI $4.00 (+100.0%), IPM 1.50 (-50.0%).",
    ]


def test_display_rows(run):
    display_df = display.detail_table(run.details, RULES).filter(
        "detail_type IN ('campaign', 'creative')"
    )
    assert values(
        display_df, "name", "subline", "status", "cpi_text", "cpi_chg_text"
    ) == [
        ("A&amp;B &lt;new&gt;", "video · (unknown)", "ongoing", "$4.00", "+100.0%"),
        ("c1", "install", "ongoing", "$4.00", "+100.0%"),
        ("c2", "install", "exited", "$1.00 → exited", "-"),
        ("c3", "purchase", "ongoing", "$4.00", "0.0%"),
        ("c4", "n/a", "new", "$5.00", "new"),
    ]


def test_report_puts_conclusion_first_and_marks_sections_without_data(run):
    lines = (
        display.segment_report(run.conclusions, run.details, RULES)
        .orderBy("section_no", "line_no")
        .collect()
    )
    japan_sections = [
        (line.section, line.no_data) for line in lines if line.region == "JP"
    ]
    assert japan_sections == [
        *(
            (section, False)
            for section in ("header", "headline", "reasons", "evidence")
        ),
        *((section, True) for section in ("campaign", "media", "creative", "bundle")),
    ]
    exchange_lines = [
        line for line in lines if (line.region, line.section) == ("US", "media")
    ]
    assert [(line.line_no, line.subject) for line in exchange_lines] == [
        (1, "x1"),
        (2, "x2"),
        (3, None),
    ]
    assert exchange_lines[2].line_text == (
        "(unnamed) · exchange [new]: spend $100, share 6.7% (+6.7pp), CPI $5.00 (new), CPM $10.00 (new), IPM 2.00 (new)"
    )


def test_report_supports_full_or_no_html_escaping(run):
    plain, escaped = (
        values(
            display.segment_report(run.conclusions, run.details, RULES, escape_mode),
            "line_text",
        )
        for escape_mode in (EscapeMode.NOTHING, EscapeMode.EVERYTHING)
    )
    assert sum("A&B <new>" in line for line in plain) == 3
    assert sorted(map(html.escape, plain)) == escaped


def test_top_spenders(run):
    assert values(
        drivers.select_top_spenders(run.details),
        "detail_type",
        "dim_name",
        "curr_share",
    ) == [
        ("bundle", "app.big", 96.77),
        ("campaign", "c1", 80.0),
        ("creative", "A&B <new>", 100.0),
        ("media", "x1", 80.0),
    ]


def test_detail_join_keeps_one_row_for_flag_without_delivery_data(run):
    joined_df = drilldown.join_segment_details(run.flags, run.details)
    assert (
        values(joined_df, "region", "seg_prev_cpi", "has_details")
        == [("JP", 5, False)] + [("US", 2, True)] * 11
    )


def test_facet_values_and_top_segment_marking(run):
    assert values(summary.get_facet_values(run.flags)) == [
        ("app_id", "1", 1),
        ("os", "Android", 1),
    ]
    for top_region, is_top in (("US", True), ("JP", False)):
        top_df = segments.top_segments(
            run.triggered.filter(f"region <= '{top_region}'"), Rules(top_segments=1)
        )
        marked_df = segments.mark_top_segments(run.bridge, top_df, "is_top")
        assert values(marked_df, "campaign_name", "is_top") == [
            (f"c{i}", is_top) for i in range(1, 6)
        ]


def test_creative_format_trend(run):
    trend_df = traffic.compute_creative_format_trend(
        run.tables["delivery_creative"], run.measured_bridge, run.periods
    )
    columns = (
        "creative_format",
        "curr_spend",
        "curr_share",
        "share_chg_pp",
        "cpi_chg_pct",
        "curr_ipm",
        "ipm_chg_pct",
    )
    assert values(trend_df, *columns) == [("video", 1200, 100, 0, 100, 1.5, -50)]


def test_match_edits_includes_last_second_of_period_and_maps_ad_groups_to_campaigns(
    run,
):
    assert values(
        edits.match_edits(run.details, run.edits), "edit_id", "dim_name", "complete"
    ) == [
        (0, "c1", True),
        (1, "c1", True),
        (3, "c3", True),
        (4, "app.cheap", True),
        (5, "c2", False),
    ]


def test_evidence_is_confirmed_by_logged_block_but_not_by_edit_at_period_end(run):
    lines = run.graded_evidence.filter("region = 'US'").orderBy("position").collect()
    assert [
        (line.line_kind, line.dim_name, line.grade, line.edit_id) for line in lines[4:8]
    ] == [
        ("budget", "c4", None, None),
        ("exit", "c2", "likely", None),
        ("exit", "app.cheap", "confirmed", 4),
        ("driver", "c1", "correlated", None),
    ]
    assert [lines[index].line_text for index in (1, 2, 3, 6, -1)] == [
        "Non-gaming market: CPI +6.0% against the segment's +50.0% (gap +44.0pp), "
        "CPM +112.0% against the segment's +40.4% (gap -71.6pp).",
        "Campaign c1 (event install): budget changed from 50 to unlimited; spend $600 → $1.2K.",
        "Campaign c2 (event install): spend $200 → $0, a scale-down signal only, as no budget edit is logged.",
        "Exit (confirmed): publisher app app.cheap all but stopped, spend $200 → $0 (earlier share 25.0%, CPI $1.00); "
        "losing cheap traffic fits the rise in CPI. By its daily spend, it stopped on 2026-06-28. "
        "It moved after the status of bundle app.cheap went from active to blocked at 2026-06-28 09:00:00 UTC.",
        "Driver (correlated): publisher app app.big, spend $600 → $1.2K, share 96.8% (+21.8pp), CPI $4.00 (+100.0%), "
        "CPM $8.00 (+33.3%), IPM 2.00 (-33.3%).",
    ]


def test_flat_cpi_is_not_attributed_to_a_cause(run):
    flat_cpi_df = derive(
        run.assessment.filter("region = 'US'"), cpi_chg_pct="0D", mode="'volume'"
    )
    assert (
        "CPI was flat, despite a change in media cost."
        in advice.client_summary(flat_cpi_df, RULES).first().summary
    )


def test_rising_cpm_on_two_exchanges_signals_competition_even_below_market(run):
    us = run.assessment.filter("region = 'US'").first()
    assert 10 < us.client_cpm_chg_pct < us.market_cpm_chg_pct
    assert (us.cpm_above_market, us.rising_media, us.competition) == (False, 2, True)
    assert not run.assessment.filter("region = 'JP'").first().competition


def test_budget_change_requires_logged_edit(run):
    changes_df = edits.get_budget_changes(run.details, run.edits, RULES)
    assert values(
        changes_df,
        "campaign_name",
        "budget_edits",
        "finding",
        "budget_from",
        "budget_to",
    ) == [
        ("c1", 2, "budget_changed", "50", "unlimited"),
        ("c2", 0, "scale_down_signal", None, None),
        ("c3", 0, "steady", None, None),
        ("c4", 0, "scale_up_signal", None, None),
    ]


def test_confirmed_grade_requires_complete_log_entry(run):
    assert values(
        edits.evidence_grade(run.findings, run.edits), "finding", "dim_name", "grade"
    ) == [
        ("driver", "A&B <new>", "correlated"),
        ("driver", "app.big", "correlated"),
        ("driver", "c1", "confirmed"),
        ("driver", "x1", "correlated"),
        ("exit", "app.cheap", "confirmed"),
        ("exit", "c2", "likely"),
    ]


def test_client_summary_omits_missing_data(run):
    assert dict(
        values(advice.client_summary(run.assessment, RULES), "region", "summary")
    ) == {
        "JP": "DNU fell, driven mainly by the change in spend; CPI fell. "
        "Next steps: review whether the spend cut was deliberate.",
        "US": "DNU was flat, despite the change in spend; CPI rose, mainly due to intensified competition. "
        "Event install, 80.0% of spend, CPI +150.0%. Media x1, 80.0% of spend, CPI +100.0%, CPM +33.3%. "
        "Non-gaming market CPI +6.0%, gap to the market +44.0pp. "
        "Next steps: cut the budget of event install or move it to a cheaper event; cut the budget of campaign c1; "
        "block or reduce media x1; block or reduce bundle app.big; replace creative A&B <new> and test new ones; "
        "note that the market is up too.",
    }


def test_bundle_blocklist(run):
    blocklist_df = traffic.build_bundle_blocklist(run.members.rows(), run.flags, RULES)
    assert values(blocklist_df, "position", "bundle", "reason") == [
        (1, "app.big", "high_cpi"),
        (2, "app.dud", "no_installs"),
    ]


def test_constant_mix_reprices_only_continuing_campaigns(run):
    mix = (
        traffic.constant_mix_cpi(run.members).filter("detail_type = 'campaign'").first()
    )
    assert (mix.members, mix.continuing) == (4, 2)
    assert (mix.prev_cpi, mix.constant_mix_cpi, mix.curr_cpi) == (
        1000 / 550,
        (300 * 4 + 200 + 200) / 550,
        1500 / 370,
    )
