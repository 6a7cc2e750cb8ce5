"""Classify the causes of segment spend decreases and check whether recommended cuts were applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label, map_labels
from adswing.functions.metrics import total
from adswing.operators.advice import TARGET_KINDS
from adswing.operators.compare import period_columns, pivot_periods, add_pct_change
from adswing.operators.delivery import CAMPAIGN_OBJECT_KEYS, sum_subtotals
from adswing.operators.edits import TARGET_KEYS, logged_cuts
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.operators.segments import add_segment_cpi
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.relational.sieve import bloom_prefilter
from adswing.rules import Rules

# In order of precedence, both for classifying a campaign's loss and for breaking ties between causes.
_CAUSES = ("deliberate", "cost", "unexplained")


def main_cause_expr() -> str:
    """Return a SQL expression for the cause with the largest loss, which is null if there are no losses."""
    max_loss = f"nullif(greatest({', '.join(f'{cause}_loss' for cause in _CAUSES)}), 0)"
    return first_matching_label(
        {cause: f"{cause}_loss = {max_loss}" for cause in _CAUSES}
    )


def spend_cut_cause(
    flags: DataFrame, campaign_feed: DataFrame, edits: DataFrame, rules: Rules
) -> DataFrame:
    """Sum campaign spend gains, and losses by cause, for each segment where both new users and spend fell.

    A loss is ``deliberate`` if the edit log shows a cut, or else attributed to ``cost`` if the campaign's CPI rose.
    """
    declining_segments = flags.filter(
        f"dnu_chg_pct < 0 AND spend_chg_pct <= {-rules.move_pct}"
    ).select(*SEGMENT)
    campaign_keys = [*SEGMENT, "campaign_name"]
    campaign_totals = pivot_periods(
        bloom_prefilter(campaign_feed, declining_segments, SEGMENT),
        campaign_keys,
        FEED_MEASURES,
    )
    cut_counts = logged_cuts(
        edits.filter("detail_type = 'campaign'")
    ).withColumnRenamed("dim_name", "campaign_name")
    cause_conditions = {
        "deliberate": "logged_cuts > 0",
        "cost": f"cpi_chg_pct >= {rules.move_pct}",
    }
    campaigns = derive(
        add_pct_change(add_segment_cpi(campaign_totals), ["cpi"]).join(
            cut_counts, campaign_keys, "left"
        ),
        fall="prev_spend - curr_spend",
        cause=first_matching_label(cause_conditions, "unexplained"),
    )
    loss_exprs = {
        f"{cause}_loss": total("fall", f"fall > 0 AND cause = '{cause}'")
        for cause in _CAUSES
    }
    segment_totals = aggregate(
        campaigns, SEGMENT, **loss_exprs, gained_spend=total("-fall", "fall < 0")
    )
    classified = derive(segment_totals, cause=main_cause_expr())
    return declining_segments.join(
        cast_decimals_to_double(classified), list(SEGMENT), "left"
    ).fillna(0.0, [*loss_exprs, "gained_spend"])


def evaluate_action_outcomes(
    actions: DataFrame,
    links: DataFrame,
    subtotals: DataFrame,
    edits: DataFrame,
    comparison: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return the outcome of each action that targeted a campaign, exchange, creative or publisher app.

    ``actions`` and ``links`` come from the week of the recommendation. ``subtotals`` and ``comparison`` compare the
    following week with that week, and ``edits`` holds the edits made since the recommendation.
    """
    keyed_actions = derive(
        actions, detail_type=map_labels("action", TARGET_KINDS), dim_name="target"
    )
    targeted_actions = keyed_actions.filter(
        "target IS NOT NULL AND detail_type != 'event'"
    )
    object_spend = sum_subtotals(
        subtotals, CAMPAIGN_OBJECT_KEYS, period_columns("spend")
    )
    attributed_spend = look_up(
        look_up(links, targeted_actions.select(*TARGET_KEYS), SEGMENT),
        object_spend,
        CAMPAIGN_OBJECT_KEYS,
    )
    action_metrics = derive(
        targeted_actions.join(
            sum_subtotals(attributed_spend, TARGET_KEYS, period_columns("spend")),
            list(TARGET_KEYS),
            "left",
        )
        .join(logged_cuts(edits), list(TARGET_KEYS), "left")
        .join(
            project(comparison, SEGMENT, seg_cpi_chg_pct="cpi_chg_pct"),
            list(SEGMENT),
            "left",
        ),
        before_spend="coalesce(prev_spend, 0)",
        after_spend="coalesce(curr_spend, 0)",
        logged_cuts="coalesce(logged_cuts, 0)",
    )
    spend_decreased = f"before_spend > 0 AND 100 * after_spend <= {100 - rules.move_pct} * before_spend"
    outcome_conditions = {
        "logged_and_fell": f"logged_cuts > 0 AND {spend_decreased}",
        "logged_only": "logged_cuts > 0",
        "fell_only": spend_decreased,
    }
    return cast_decimals_to_double(
        derive(
            action_metrics, outcome=first_matching_label(outcome_conditions, "neither")
        )
    ).select(
        *(*SEGMENT, "action", "target", "detail_type"),
        *("before_spend", "after_spend", "logged_cuts", "outcome", "seg_cpi_chg_pct"),
    )
