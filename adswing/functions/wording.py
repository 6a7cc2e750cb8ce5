"""Report text templates. Rules emit codes, and this module maps them to user-facing messages.

Placeholders reference columns by name, with a format specifier after a colon: ``{curr_cpi:cost}``.
A placeholder without a specifier is treated as a string.
"""

from __future__ import annotations

from string import Formatter

from adswing.functions import formats
from adswing.functions.expressions import first_matching_label, literal

SEGMENT_HEADER = (
    "{segment}: CPI {prev_cpi:cost} → {curr_cpi:cost} ({cpi_chg_pct:percent}); "
    "DNU {prev_dnu:count} → {curr_dnu:count} ({dnu_chg_pct:percent}); "
    "spend {prev_spend:money} → {curr_spend:money} ({spend_chg_pct:percent})"
)

_CHANGE_TEMPLATE = "from {before_text} to {after_text} ({change_text})"
HEADLINES = {
    "cpi_rose": "{segment}: BI CPI rose " + _CHANGE_TEMPLATE + ".",
    "cpi_improved": "{segment}: BI CPI fell " + _CHANGE_TEMPLATE + ", an improvement.",
    "dnu_rose": "{segment}: DNU rose " + _CHANGE_TEMPLATE + ", {volume_reason}.",
    "dnu_fell": "{segment}: DNU fell " + _CHANGE_TEMPLATE + ", {volume_reason}.",
}

VOLUME_REASONS = {
    "spend_cut_and_cpi_up": "because spend was cut while CPI also went up",
    "spend_cut": "because spend was cut",
    "cpi_up": "because a higher CPI bought fewer users",
    "extra_spend_offset": "because higher cost more than offset the extra spend",
    "decline_unexplained": "which neither spend nor CPI explains alone",
    "spend_growth": "because spend grew while CPI held",
    "cpi_down": "because a lower CPI bought more users",
    "spend_growth_costlier": "because spend grew, though at a higher CPI",
    "growth_mixed": "through a mix of changes in spend and CPI",
    "flat": "which is too little to attribute",
}

SCALE_NOTES = {
    "marginal_cost_up": "Spend and CPI rose together: scaling up raised the marginal cost.",
    "healthy_scaling": "Spend rose while CPI fell: scaling was healthy.",
    "scale_up_signal": "Spend rose, which is a scale-up signal.",
    "costlier_despite_cut": "CPI rose despite a cut in spend: the remaining traffic is costlier.",
    "inefficient_volume_left": "Spend and CPI fell together: inefficient volume has left.",
    "scale_down_signal": "Spend fell, which is a scale-down signal.",
}

COST_MECHANISMS = {
    "price_up_efficiency_down": "its price went up and its efficiency went down",
    "price_up": "its price went up",
    "efficiency_down": "its efficiency went down",
    "mix_cost_up": "its cost went up through traffic mix",
    "price_down_efficiency_up": "its price went down and its efficiency went up",
    "price_down": "its price went down",
    "efficiency_up": "its efficiency went up",
    "mix_cost_down": "its cost went down through traffic mix",
    "share_shift": "its share shifted without a marked change in cost",
    "not_anomalous": "nothing about it is anomalous",
}

REASONS = {
    "campaign": "campaign {dim_name:name} (event {dim_sub:name})",
    "media": "price, efficiency or share of exchange {dim_name:name}",
    "creative": "creative {dim_name:name}",
    "bundle": "publisher app {dim_name:name}",
    "overall": "overall mix or scale, as no single member stands out",
}
REASON_LINE = "Main reasons: {reasons}."

_SHARE = "share {curr_share:share} ({share_chg_pp:points})"
_CPI = "CPI {curr_cpi:cost} ({cpi_chg_pct:percent})"
_CPM = "CPM {curr_cpm:cost} ({cpm_chg_pct:percent})"
_IPM = "IPM {curr_ipm:rate} ({ipm_chg_pct:percent})"
EVIDENCE = {
    "scale": (
        "Scale: spend {prev_spend:money} → {curr_spend:money} ({spend_chg_pct:percent}), "
        "DNU {prev_dnu:count} → {curr_dnu:count} ({dnu_chg_pct:percent}), "
        "BI CPI {prev_cpi:cost} → {curr_cpi:cost} ({cpi_chg_pct:percent})."
    ),
    "exit": (
        "Suspected exit, unconfirmed: {detail_type} {dim_name:name} all but stopped after spending "
        "{prev_spend:money} (share {prev_share:share}, CPI {prev_cpi:cost}); {effect}."
    ),
    "event": "Event {dim_name:name}: " + f"{_SHARE}, {_CPI}.",
    "campaign": (
        "Campaign {dim_name:name} (event {dim_sub:name}): spend {curr_spend:money}, "
        + f"{_SHARE}, {_CPI}."
    ),
    "media": "Exchange {dim_name:name}: "
    + f"{_SHARE}, {_CPI}, {_CPM}, {_IPM}; "
    + "{how}.",
    "creative": "Creative {dim_name:name} (format {dim_sub:name}): "
    + f"{_SHARE}, {_CPI}, {_IPM}.",
    "bundle": "Publisher app {dim_name:name}: " + f"{_SHARE}, {_CPI}, {_CPM}, {_IPM}.",
}

EXIT_EFFECTS = {
    "high_cost_exit": "losing expensive traffic fits the fall in CPI",
    "low_cost_exit": "losing cheap traffic fits the rise in CPI",
    "exit_unclear": "its effect on cost is unclear",
}

# Template fragments for comparing one rate with the market, keyed by source column name pattern.
MARKET_PARTS = {
    "market_{}_chg_pct": "{value:percent}",
    "client_{}_chg_pct": "against the segment's {value:percent}",
    "{}_gap_pp": "(gap {value:points})",
}
MARKET_LINE = "Non-gaming market: {rates}."

_SPENDS = "spend {prev_spend:money} → {curr_spend:money}"
_CAMPAIGN = "Campaign {dim_name:name} (event {dim_sub:name}): "
BUDGET_LINES = {
    "budget_changed": _CAMPAIGN
    + "budget changed from {budget_from} to {budget_to}; "
    + _SPENDS
    + ".",
    "scale_up_signal": _CAMPAIGN
    + _SPENDS
    + ", a scale-up signal only, as no budget edit is logged.",
    "scale_down_signal": _CAMPAIGN
    + _SPENDS
    + ", a scale-down signal only, as no budget edit is logged.",
}

DIMENSION_LABELS = {
    "campaign": "campaign",
    "media": "exchange",
    "creative": "creative",
    "bundle": "publisher app",
}
GRADED_FINDINGS = {
    "exit": (
        "Exit ({grade}): {kind} {dim_name:name} all but stopped, "
        + _SPENDS
        + " (earlier share {prev_share:share}, CPI {prev_cpi:cost}); {effect}."
    ),
    "driver": "Driver ({grade}): {kind} {dim_name:name}, "
    + f"{_SPENDS}, {_SHARE}, {_CPI}, {_CPM}, {_IPM}.",
}
STOP_DATE = "By its daily spend, it stopped on {stop_date}."
CHANGE_LOG_EVIDENCE = "It moved after the {field} of {object_type} {object_name:name} went from {old_value} to {new_value} at {time}."

MEMBER_LINE = (
    "{label} [{status}]: spend {spend_text}, share {share_text} ({shift_text}), "
    "CPI {cpi_text} ({cpi_chg_text}), CPM {cpm_text} ({cpm_chg_text}), "
    "IPM {ipm_text} ({ipm_chg_text})"
)
NO_MEMBERS = "No delivery data for this breakdown."

DNU_FACTORS = {"spend": "the change in spend", "cpi": "the change in CPI"}
CPI_CAUSES = {
    "competition": "intensified competition",
    "event_mix": "a change in event mix",
    "media_cost": "a change in media cost",
    "creative_efficiency": "a change in creative efficiency",
}

COUNTRY_ACTION = "Action {priority}: {text}. It concerns {reach}, with {segment_spend:money} of spend{share}."
ADDITIONAL_SEGMENTS = "and {value} more"
COUNTRY_SHARE = " ({value:share} of the country)"
LEAD_SEGMENT = "with the largest part from {segment} ({points:points})"

ACTIONS = {
    "cut_event_budget": "cut the budget of event {dim_name:name} or move it to a cheaper event",
    "cut_campaign_budget": "cut the budget of campaign {dim_name:name}",
    "review_spend_cut": "review whether the spend cut was deliberate",
    "reduce_costly_traffic": "reduce costly traffic first",
    "reduce_media": "block or reduce media {dim_name:name}",
    "reduce_bundle": "block or reduce bundle {dim_name:name}",
    "replace_creative": "replace creative {dim_name:name} and test new ones",
    "note_market_up": "note that the market is up too",
    "hold_budget": "hold the budget, as cost moved in line with the market",
    "keep_scaling": "keep scaling",
    "monitor": "monitor",
}

# Templates that replace the generic action text once a spend cut's cause or a reallocation target is known.
SPEND_CUTS = {
    "deliberate": "confirm the spend cut, which was mainly deliberate ({losses})",
    "cost": "tackle the rising cost that the spend cut mainly followed ({losses})",
    "unexplained": "review the spend cut, which mainly followed neither a logged edit nor rising cost ({losses})",
}
SPEND_SHIFTS = {
    "deliberate_loss": "{value:money} cut by logged edits",
    "cost_loss": "{value:money} lost where CPI rose",
    "unexplained_loss": "{value:money} lost otherwise",
    "gained_spend": "{value:money} gained by other campaigns",
}
BUDGET_MOVE = "cut the budget of event {target:name} and move {amount:money} to event {to_event:name}{further}"
ADDITIONAL_MOVES = " and {value:money} to other cheaper ones"

_FORMATTERS = {
    "": lambda text: text,
    "name": formats.named,
    "count": formats.count,
    "money": formats.money,
    "cost": formats.cost,
    "rate": formats.rate,
    "share": formats.share,
    "percent": formats.percent,
    "points": formats.points,
}


def render(template: str, of: str | None = None, **fields: str) -> str:
    """Build a SQL expression that renders a template; null if any unformatted field is null.

    Each placeholder is resolved from ``fields`` first, then from the struct column ``of`` if given, else from the row.
    """
    parts = []
    for text, field, format_spec, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if field:
            parts.append(
                _FORMATTERS[format_spec](
                    fields.get(field) or (f"{of}.{field}" if of else field)
                )
            )
    return f"concat({', '.join(parts)})"


def render_if_not_null(template: str, value: str) -> str:
    """Render a template with a single ``value`` placeholder; null if ``value`` is null."""
    return f"IF({value} IS NOT NULL, {render(template, value=value)}, NULL)"


def direction_verb(change: str) -> str:
    """Return the verb that describes the direction of a change."""
    verbs = {
        "rose": f"{change} > 0",
        "fell": f"{change} < 0",
        "was flat": f"{change} = 0",
    }
    return first_matching_label(verbs, "can't be compared")


def segment_label(os: str = "os", app_id: str = "app_id") -> str:
    """Build a segment label such as ``US · iOS · app 42``, omitting null parts."""
    return f"concat_ws(' · ', region, {os}, 'app ' || {app_id})"
