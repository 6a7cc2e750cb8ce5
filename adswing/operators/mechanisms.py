"""Rule tables that classify the cause of a metric change. Each returns the stable code of the first matching rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label, map_labels
from adswing.relational.frames import derive
from adswing.rules import Rules

# Codes for the cost impact of a spend increase or decrease, keyed by the segment's attribution mode.
SPEND_INCREASE_MECHANISMS = {
    "up": "marginal_cost_up",
    "down": "healthy_scaling",
    "volume": "scale_up_signal",
}
SPEND_DECREASE_MECHANISMS = {
    "up": "costlier_despite_cut",
    "down": "inefficient_volume_left",
    "volume": "scale_down_signal",
}


def cost_mechanism(members: DataFrame, rules: Rules) -> DataFrame:
    """Add ``mechanism``, attributing a member's CPI change to price (CPM), efficiency (IPM) or mix."""
    increased, decreased = _build_change_conditions(rules, "cpi", "cpm", "ipm")
    conditions = {
        "price_up_efficiency_down": f"{increased['cpi']} AND {increased['cpm']} AND {decreased['ipm']}",
        "price_up": f"{increased['cpi']} AND {increased['cpm']}",
        "efficiency_down": f"{increased['cpi']} AND {decreased['ipm']}",
        "mix_cost_up": increased["cpi"],
        "price_down_efficiency_up": f"{decreased['cpi']} AND {decreased['cpm']} AND {increased['ipm']}",
        "price_down": f"{decreased['cpi']} AND {decreased['cpm']}",
        "efficiency_up": f"{decreased['cpi']} AND {increased['ipm']}",
        "mix_cost_down": decreased["cpi"],
        "share_shift": f"abs(share_chg_pp) >= {rules.member_shift_pp}",
    }
    return derive(members, mechanism=first_matching_label(conditions, "not_anomalous"))


def volume_mechanism(flags: DataFrame, rules: Rules) -> DataFrame:
    """Add ``volume_code``, attributing a segment's change in new users to spend or CPI."""
    increased, decreased = _build_change_conditions(rules, "spend", "cpi")
    dnu_down = "dnu_chg_pct < 0"
    dnu_up = "dnu_chg_pct > 0"
    drift_pct = rules.drift_pct
    conditions = {
        "spend_cut_and_cpi_up": f"{dnu_down} AND {decreased['spend']} AND cpi_chg_pct >= {drift_pct}",
        "spend_cut": f"{dnu_down} AND {decreased['spend']}",
        "cpi_up": f"{dnu_down} AND {increased['cpi']}",
        "extra_spend_offset": f"{dnu_down} AND spend_chg_pct > 0",
        "decline_unexplained": dnu_down,
        "spend_growth": f"{dnu_up} AND {increased['spend']} AND cpi_chg_pct <= {drift_pct}",
        "cpi_down": f"{dnu_up} AND {decreased['cpi']}",
        "spend_growth_costlier": f"{dnu_up} AND {increased['spend']}",
        "growth_mixed": dnu_up,
    }
    return derive(flags, volume_code=first_matching_label(conditions, "flat"))


def scale_mechanism(flags: DataFrame, rules: Rules) -> DataFrame:
    """Add ``scale_code``: the cost impact of a segment's spend change, or null if that change is below the threshold."""
    increased, decreased = _build_change_conditions(rules, "spend")
    code_expr = (
        f"CASE WHEN {increased['spend']} THEN {map_labels('mode', SPEND_INCREASE_MECHANISMS)} "
        f"WHEN {decreased['spend']} THEN {map_labels('mode', SPEND_DECREASE_MECHANISMS)} END"
    )
    return derive(flags, scale_code=code_expr)


def member_status(members: DataFrame, rules: Rules) -> DataFrame:
    """Add ``status``: ``exited`` or ``new`` if one period's spend is negligible relative to the other's, else ``ongoing``."""

    def active_only_expr(active_col: str, inactive_col: str) -> str:
        max_inactive_spend = (
            f"greatest({rules.trickle_spend}, {active_col} * {rules.trickle_fraction})"
        )
        return f"{active_col} >= {rules.min_member_spend} AND {inactive_col} <= {max_inactive_spend}"

    conditions = {
        "exited": active_only_expr("prev_spend", "curr_spend"),
        "new": active_only_expr("curr_spend", "prev_spend"),
    }
    return derive(members, status=first_matching_label(conditions, "ongoing"))


def _build_change_conditions(
    rules: Rules, *metrics: str
) -> tuple[dict[str, str], dict[str, str]]:
    increased = {metric: f"{metric}_chg_pct >= {rules.move_pct}" for metric in metrics}
    decreased = {metric: f"{metric}_chg_pct <= {-rules.move_pct}" for metric in metrics}
    return increased, decreased
