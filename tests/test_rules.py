"""Test every entry in the rule tables with boundary values at and near its thresholds."""

from __future__ import annotations

import pytest

from adswing import Rules
from adswing.functions import wording
from adswing.operators import advice, diagnosis, drivers, mechanisms
from tests.builders import make_df, values

RULES = Rules()

METRIC_COLUMNS = (
    "prev_spend curr_spend prev_share curr_share share_chg_pp prev_cpi seg_prev_cpi cpi_chg_pct cpm_chg_pct "
    "ipm_chg_pct spend_chg_pct dnu_chg_pct score prev_installs curr_installs prev_clicks curr_clicks"
).split()
MEMBER_SCHEMA = "detail_type string, dim_name string, dim_sub string, " + ", ".join(
    f"{name} double" for name in METRIC_COLUMNS
)
ROW_SCHEMA = (
    f"region int, os string, app_id string, mode string, rank int, {MEMBER_SCHEMA}"
)
FINDINGS_SCHEMA = (
    f"{ROW_SCHEMA}, curr_cpi double, scale_code string, competition boolean, market_cpi_chg_pct double, cpi_gap_pp double, "
    + ", ".join(
        f"{driver_type} struct<{MEMBER_SCHEMA}>" for driver_type in drivers.DRIVER_TYPES
    )
)


def evaluate_cases(spark, operator, cases, result_col, schema=ROW_SCHEMA):
    """Apply the operator and return a list of ``result_col`` values per case, in output row order."""
    rows = operator(
        make_df(
            spark,
            schema,
            [{"region": n, "rank": 1, **case} for n, case in enumerate(cases)],
        )
    ).collect()
    return [
        [row[result_col] for row in rows if row.region == case_id]
        for case_id in range(len(cases))
    ]


def assert_codes(spark, operator, columns, examples, result_col):
    cases = [dict(zip(columns, example)) for example in examples]
    actual = evaluate_cases(spark, lambda df: operator(df, RULES), cases, result_col)
    assert dict(zip(examples, actual)) == {
        example: [code] for example, code in examples.items()
    }


def test_cost_mechanism(spark):
    examples = {
        (10, 10, -10, 0): "price_up_efficiency_down",
        (10, 10, -9.9, 0): "price_up",
        (10, 9.9, -10, 0): "efficiency_down",
        (10, None, None, 50): "mix_cost_up",
        (-10, -10, 10, 0): "price_down_efficiency_up",
        (-10, -10, 9.9, 0): "price_down",
        (-10, -9.9, 10, 0): "efficiency_up",
        (-10, 50, -50, 0): "mix_cost_down",
        (9.9, 50, -50, -5): "share_shift",
        (None, 50, -50, 4.99): "not_anomalous",
    }
    columns = ("cpi_chg_pct", "cpm_chg_pct", "ipm_chg_pct", "share_chg_pp")
    assert_codes(spark, mechanisms.cost_mechanism, columns, examples, "mechanism")
    assert set(examples.values()) == set(wording.COST_MECHANISMS)


def test_volume_mechanism(spark):
    examples = {
        (-1, -10, 5): "spend_cut_and_cpi_up",
        (-1, -10, 4.9): "spend_cut",
        (-1, -9.9, 10): "cpi_up",
        (-1, 0.1, 9.9): "extra_spend_offset",
        (-1, 0, 9.9): "decline_unexplained",
        (1, 10, 5): "spend_growth",
        (1, 10, -20): "spend_growth",
        (1, 9.9, -10): "cpi_down",
        (1, 10, 5.1): "spend_growth_costlier",
        (1, None, -9.9): "growth_mixed",
        (0, 50, 50): "flat",
    }
    columns = ("dnu_chg_pct", "spend_chg_pct", "cpi_chg_pct")
    assert_codes(spark, mechanisms.volume_mechanism, columns, examples, "volume_code")
    assert set(examples.values()) == set(wording.VOLUME_REASONS)


def test_scale_mechanism(spark):
    examples = {
        ("up", 10): "marginal_cost_up",
        ("down", 10): "healthy_scaling",
        ("volume", 10): "scale_up_signal",
        ("up", -10): "costlier_despite_cut",
        ("down", -10): "inefficient_volume_left",
        ("volume", -10): "scale_down_signal",
        ("up", 9.99): None,
        ("down", None): None,
    }
    assert_codes(
        spark,
        mechanisms.scale_mechanism,
        ("mode", "spend_chg_pct"),
        examples,
        "scale_code",
    )
    assert set(examples.values()) - {None} == set(wording.SCALE_NOTES)


def test_member_status(spark):
    examples = {
        (1000, 50): "exited",
        (1000, 50.01): "ongoing",
        (30, -5): "exited",
        (29.99, 0): "ongoing",
        (1.5, 30): "new",
        (1.51, 30): "ongoing",
    }
    assert_codes(
        spark,
        mechanisms.member_status,
        ("prev_spend", "curr_spend"),
        examples,
        "status",
    )


def test_driver_score(spark):
    worse = {
        "curr_share": 10,
        "share_chg_pp": 2,
        "cpi_chg_pct": 100,
        "cpm_chg_pct": 20,
        "ipm_chg_pct": -40,
    }
    better = {
        name: value if name == "curr_share" else -value for name, value in worse.items()
    }
    cases = [
        {"mode": "up", **worse},
        {"mode": "up", **better},
        {"mode": "up", "detail_type": "event", **worse},
        {"mode": "down", **better},
        {"mode": "down", **worse},
        {"mode": "volume", **better},
        {"mode": "up"},
    ]
    scores = [
        results[0]
        for results in evaluate_cases(spark, drivers.driver_score, cases, "score")
    ]
    assert scores == pytest.approx(
        [20 + 6 + 45 + 7 + 14, 20, 20 + 6 + 45, 20 + 3 + 45 + 7 + 14, 20, 10 + 4, 0]
    )


def test_select_best_drivers_prefers_members_with_current_spend(spark):
    columns = ("detail_type", "rank", "prev_spend", "curr_spend", "score")
    members = [
        *[
            ("campaign", 1, 900, 0, 99),
            ("campaign", 2, 0, 1, 5),
            ("campaign", 3, 0, 50, 5),
        ],
        *[("media", 1, 900, 0, 1), ("media", 2, 50, -1, 2)],
        ("event", 1, 0, 0, 7),
    ]
    best_df = drivers.select_best_drivers(
        make_df(spark, ROW_SCHEMA, [dict(zip(columns, member)) for member in members])
    )
    assert values(best_df, "detail_type", "rank") == [("campaign", 2), ("media", 2)]


def test_find_suspected_exits(spark):
    exited_member = {
        "detail_type": "bundle",
        "prev_spend": 100,
        "curr_spend": 0,
        "seg_prev_cpi": 10,
    }
    examples = [
        ({"mode": "up", "prev_cpi": 9}, True),
        ({"mode": "up", "prev_cpi": 9.01}, False),
        ({"mode": "up", "prev_cpi": None}, False),
        ({"mode": "up", "prev_cpi": -1}, False),
        ({"mode": "down", "prev_cpi": 11}, True),
        ({"mode": "down", "prev_cpi": 10.99}, False),
        ({"mode": "volume", "prev_cpi": 11}, True),
        ({"mode": "up", "prev_cpi": 1, "detail_type": "media"}, False),
        ({"mode": "up", "prev_cpi": 1, "curr_spend": 5.01}, False),
        ({"mode": "up", "prev_cpi": 1, "prev_spend": 99, "prev_share": 1}, True),
        ({"mode": "up", "prev_cpi": 1, "prev_spend": 99, "prev_share": 0.99}, False),
    ]
    cases = [exited_member | case for case, _ in examples]
    actual = evaluate_cases(
        spark, lambda df: drivers.find_suspected_exits(df, RULES), cases, "rank"
    )
    assert [bool(ranks) for ranks in actual] == [
        is_suspected for _, is_suspected in examples
    ]


def test_select_main_reasons(spark):
    cpi_up = {"cpi_chg_pct": 10, "curr_share": 5}
    cpi_down = {"cpi_chg_pct": -10, "curr_share": 5}
    cost_up_drivers = {
        "campaign": cpi_up,
        "media": {"cpm_chg_pct": 10},
        "creative": cpi_up,
        "bundle": cpi_up,
    }
    examples = [
        ({"mode": "up", **cost_up_drivers}, "campaign media creative"),
        ({"mode": "volume", **cost_up_drivers}, "campaign"),
        ({"mode": "down", **cost_up_drivers}, "overall"),
        ({"mode": "volume"}, "overall"),
        ({"mode": "up", "campaign": {"cpi_chg_pct": 9.9}, "bundle": cpi_up}, "bundle"),
        ({"mode": "up", "creative": cpi_up | {"curr_share": 4.99}}, "overall"),
        ({"mode": "up", "media": {"ipm_chg_pct": -10}}, "media"),
        ({"mode": "up", "media": {"share_chg_pp": 3}}, "media"),
        ({"mode": "down", "media": {"share_chg_pp": -30}}, "overall"),
        (
            {"mode": "down", "media": {"cpm_chg_pct": -10}, "creative": cpi_down},
            "media creative",
        ),
        (
            {"mode": "down", "campaign": cpi_down, "media": {"ipm_chg_pct": 10}},
            "campaign media",
        ),
    ]
    cases = [case for case, _ in examples]
    actual = evaluate_cases(
        spark,
        lambda df: diagnosis.select_main_reasons(df, RULES),
        cases,
        "reason_kind",
        FINDINGS_SCHEMA,
    )
    assert actual == [reason_kinds.split() for _, reason_kinds in examples]


def test_recommended_actions(spark):
    cpi_up = {"cpi_chg_pct": 10}
    cvr_down = {
        "prev_installs": 10,
        "prev_clicks": 100,
        "curr_installs": 8,
        "curr_clicks": 100,
    }
    market_aligned = {"cpi_chg_pct": 2, "market_cpi_chg_pct": 7, "cpi_gap_pp": -5}
    scaling = {"mode": "volume", "dnu_chg_pct": 20, "spend_chg_pct": 10}
    examples = [
        ({"event": cpi_up, "campaign": cpi_up}, "cut_event_budget cut_campaign_budget"),
        (
            {"dnu_chg_pct": -1, "spend_chg_pct": -10, "cpi_chg_pct": 10},
            "review_spend_cut reduce_costly_traffic",
        ),
        (
            {"media": cpi_up, "bundle": {"cpm_chg_pct": 10}},
            "reduce_media reduce_bundle",
        ),
        ({"creative": cpi_up | {"ipm_chg_pct": -10}}, "replace_creative"),
        ({"creative": cpi_up | cvr_down}, "replace_creative"),
        ({"creative": cpi_up}, "monitor"),
        (market_aligned, "note_market_up hold_budget"),
        (market_aligned | {"cpi_gap_pp": 5.1}, "note_market_up"),
        (
            scaling | market_aligned | {"event": cpi_up, "campaign": cpi_up},
            "note_market_up keep_scaling",
        ),
    ]
    cases = [case for case, _ in examples]
    actual = evaluate_cases(
        spark,
        lambda df: advice.recommended_actions(df, RULES),
        cases,
        "action",
        FINDINGS_SCHEMA,
    )
    assert actual == [actions.split() for _, actions in examples]
    assert {action for actions in actual for action in actions} == set(wording.ACTIONS)


def test_primary_cause(spark):
    def make_drivers(**scores):
        return {
            driver_type: {"detail_type": driver_type, "score": score}
            for driver_type, score in scores.items()
        }

    examples = [
        ({"mode": "up", "competition": True, **make_drivers(event=9)}, "competition"),
        (
            {"mode": "down", "competition": True, **make_drivers(event=5, media=5)},
            "event_mix",
        ),
        (
            {
                "mode": "up",
                "competition": False,
                **make_drivers(bundle=5, creative=5, campaign=9),
            },
            "media_cost",
        ),
        (
            {"mode": "up", "competition": False, **make_drivers(media=1, creative=2)},
            "creative_efficiency",
        ),
        ({"mode": "up", "competition": False}, None),
    ]
    actual = evaluate_cases(
        spark,
        advice.primary_cause,
        [case for case, _ in examples],
        "cpi_cause",
        FINDINGS_SCHEMA,
    )
    assert actual == [[cause] for _, cause in examples]
