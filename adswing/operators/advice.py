"""Client-facing advice: the primary cause of a metric change, recommended actions, and a one-line summary.

Each output is a projection of a segment's findings after the market comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions import formats, wording
from adswing.functions.expressions import (
    NULL_STRING,
    first_matching_label,
    concat_non_null,
    literal,
    named_struct,
    map_labels,
    filtered_array,
)
from adswing.functions.metrics import pct_change, ratio
from adswing.functions.wording import render, render_if_not_null
from adswing.operators.compare import PERIOD_PREFIXES
from adswing.operators.feeds import SEGMENT
from adswing.relational.frames import aggregate, derive, look_up, project, unnest
from adswing.rules import Rules

# Maps each driver type to its cause. Score ties go to the first entry listed.
CAUSES = {
    "event": "event_mix",
    "media": "media_cost",
    "bundle": "media_cost",
    "creative": "creative_efficiency",
}

# The dimension that each action targets, if any.
TARGET_KINDS = {
    "cut_event_budget": "event",
    "cut_campaign_budget": "campaign",
    "reduce_media": "media",
    "reduce_bundle": "bundle",
    "replace_creative": "creative",
}


def dominant_dnu_factor() -> str:
    """Build a SQL expression for the main DNU driver: ``spend`` or ``cpi``, whichever changed by the larger factor."""

    def change_factor(metric: str) -> str:
        pair = f"prev_{metric}, curr_{metric}"
        return ratio(f"greatest({pair})", f"least({pair})")

    return first_matching_label(
        {
            "cpi": f"prev_cpi > 0 AND curr_cpi > 0 AND {change_factor('cpi')} > {change_factor('spend')}"
        },
        "spend",
    )


def primary_cause(gated: DataFrame) -> DataFrame:
    """Add the dominant DNU factor (spend or CPI) and the primary cause of the CPI change."""
    is_competition = "mode = 'up' AND competition"
    max_score = f"greatest({', '.join(f'{kind}.score' for kind in CAUSES)})"
    top_driver_cases = " ".join(
        f"WHEN {kind}.score = {max_score} THEN {kind}" for kind in CAUSES
    )
    return derive(
        derive(
            gated, leader=f"CASE WHEN {is_competition} THEN NULL {top_driver_cases} END"
        ),
        dnu_factor=dominant_dnu_factor(),
        cpi_cause=f"IF({is_competition}, 'competition', {map_labels('leader.detail_type', CAUSES)})",
        cause_kind="leader.detail_type",
        cause_name="leader.dim_name",
    ).drop("leader")


def recommended_actions(findings: DataFrame, rules: Rules) -> DataFrame:
    """Return each segment's recommended actions with their priority and target dimension member."""
    actions = unnest(findings, _actions_expr(rules), "priority")
    return actions.select(*SEGMENT, "priority", "item.action", "item.target")


def client_summary(
    gated: DataFrame, rules: Rules, answers: DataFrame | None = None
) -> DataFrame:
    """Return a client-ready summary line for each segment, along with the metrics it cites.

    A segment-specific step in ``answers`` overrides the default text for that action.
    """
    steps = "advice.text"
    if answers is not None:
        steps_by_action = aggregate(
            answers, SEGMENT, steps="map_from_entries(collect_list((action, step)))"
        )
        gated = look_up(gated, steps_by_action, SEGMENT, "left")
        steps = "transform(advice, item -> nvl(steps[item.action], item.text))"
    enriched = derive(
        primary_cause(gated),
        event_name="event.dim_name",
        event_share="event.curr_share",
        event_cpi_chg_pct="event.cpi_chg_pct",
        media_name="media.dim_name",
        media_share="media.curr_share",
        media_cpi_chg_pct="media.cpi_chg_pct",
        media_cpm_chg_pct="media.cpm_chg_pct",
        advice=_actions_expr(rules),
    )
    metric_columns = [
        column for column in enriched.columns if column.startswith(("event_", "media_"))
    ]
    return project(
        enriched,
        [
            *SEGMENT,
            "dnu_factor",
            "cpi_cause",
            *metric_columns,
            "market_cpi_chg_pct",
            "cpi_gap_pp",
        ],
        actions="array_join(advice.action, ',')",
        summary=formats.replace_line_breaks(_summary_expr(steps)),
    )


def supporting_metric_sentences() -> list[str]:
    """Build SQL expressions for a segment's event, media and market sentences. Each is null if its data is missing."""

    def describe_driver(kind: str, *metrics: str) -> str:
        sentence = concat_non_null(
            ", ",
            render(kind.capitalize() + " {dim_name:name}", of=kind),
            render_if_not_null("{value:share} of spend", f"{kind}.curr_share"),
            *(
                render_if_not_null(
                    metric.upper() + " {value:percent}", f"{kind}.{metric}_chg_pct"
                )
                for metric in metrics
            ),
        )
        return f"IF({kind} IS NOT NULL, {sentence}, NULL)"

    market_sentence = concat_non_null(
        ", ",
        render_if_not_null(
            "Non-gaming market CPI {value:percent}", "market_cpi_chg_pct"
        ),
        render_if_not_null("gap to the market {value:points}", "cpi_gap_pp"),
    )
    return [
        describe_driver("event", "cpi"),
        describe_driver("media", "cpi", "cpm"),
        f"nullif({market_sentence}, '')",
    ]


def action_rules(rules: Rules) -> dict[str, str]:
    """Return the SQL condition for each action, in priority order. If none matches, the action is ``monitor``."""
    up = f">= {rules.move_pct}"
    down = f"<= {-rules.move_pct}"
    scaling = f"(mode = 'volume' AND dnu_chg_pct > 0 AND spend_chg_pct {up})"
    # Never recommend cutting or freezing a budget when the segment is growing at a stable cost.
    not_scaling = f"{scaling} IS NOT TRUE"
    market_up = "cpi_chg_pct > 0 AND market_cpi_chg_pct > 0"
    tracks_market = f"abs(cpi_gap_pp) <= {rules.market_gap_pp}"
    cvr_change = pct_change(
        *(
            ratio(f"creative.{period}_installs", f"creative.{period}_clicks")
            for period in PERIOD_PREFIXES
        )
    )
    creative_fatigue = f"(creative.ipm_chg_pct {down} OR {cvr_change} {down})"
    return {
        "cut_event_budget": f"event.cpi_chg_pct {up} AND {not_scaling}",
        "cut_campaign_budget": f"campaign.cpi_chg_pct {up} AND {not_scaling}",
        "review_spend_cut": f"dnu_chg_pct < 0 AND spend_chg_pct {down}",
        "reduce_costly_traffic": f"dnu_chg_pct < 0 AND cpi_chg_pct {up}",
        "reduce_media": f"media.cpi_chg_pct {up} OR media.cpm_chg_pct {up}",
        "reduce_bundle": f"bundle.cpi_chg_pct {up} OR bundle.cpm_chg_pct {up}",
        "replace_creative": f"creative.cpi_chg_pct {up} AND {creative_fatigue}",
        "note_market_up": market_up,
        "hold_budget": f"{market_up} AND {tracks_market} AND {not_scaling}",
        "keep_scaling": scaling,
    }


def _actions_expr(rules: Rules) -> str:
    def build_action_struct(action: str) -> str:
        kind = TARGET_KINDS.get(action)
        target = f"{kind}.dim_name" if kind else NULL_STRING
        return named_struct(
            action=literal(action),
            target=target,
            text=render(wording.ACTIONS[action], of=kind),
        )

    candidates = [
        (condition, build_action_struct(action))
        for action, condition in action_rules(rules).items()
    ]
    return filtered_array(candidates, fallback=build_action_struct("monitor"))


def _summary_expr(steps: str) -> str:
    """Build the summary expression: cause, event, media, market and actions, in that order. Null parts are omitted."""

    def cause_clause(change_column: str, connector: str, reason: str) -> str:
        return f"coalesce(IF({change_column} != 0, {literal(connector)}, ', despite ') || {reason}, '')"

    cause_sentence = render(
        "DNU {dnu}{factor}; CPI {cpi}{cause}",
        dnu=wording.direction_verb("dnu_chg_pct"),
        factor=cause_clause(
            "dnu_chg_pct",
            ", driven mainly by ",
            map_labels("dnu_factor", wording.DNU_FACTORS),
        ),
        cpi=wording.direction_verb("cpi_chg_pct"),
        cause=cause_clause(
            "cpi_chg_pct",
            ", mainly due to ",
            map_labels("cpi_cause", wording.CPI_CAUSES),
        ),
    )
    return concat_non_null(
        ". ",
        cause_sentence,
        *supporting_metric_sentences(),
        f"'Next steps: ' || array_join({steps}, '; ') || '.'",
    )
