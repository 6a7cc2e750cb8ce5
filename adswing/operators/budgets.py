"""Reallocate budget within a segment from high-CPI events to low-CPI events.

Each event's budget change is capped at a fixed share of its spend, because its CPI is only known near the observed
spend level. Within those caps, moving budget from the highest CPI to the lowest maximizes installs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label
from adswing.functions.metrics import ratio, total
from adswing.operators.advice import action_rules
from adswing.operators.compare import period_columns
from adswing.operators.delivery import sum_subtotals
from adswing.operators.drilldown import EVENT_NAME_EXPR
from adswing.operators.feeds import SEGMENT
from adswing.relational.allocation import allocate_fifo
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    project,
)
from adswing.rules import Rules

_EVENT_KEYS = (*SEGMENT, "event_name")


def plannable_events(findings: DataFrame, events: DataFrame, rules: Rules) -> DataFrame:
    """Return events with current spend in flagged segments that have no ``keep_scaling`` recommendation.

    ``cpi`` is null for events without installs, which rank as the most expensive. ``to_cut`` marks the event
    recommended for a budget cut.
    """
    action_conditions = action_rules(rules)
    eligible_segments = findings.filter(
        f"{action_conditions['keep_scaling']} IS NOT TRUE"
    )
    targets = project(
        eligible_segments,
        SEGMENT,
        target=f"IF({action_conditions['cut_event_budget']}, event.dim_name, NULL)",
    )
    return project(
        events.filter("curr_spend > 0").join(targets, list(SEGMENT)),
        _EVENT_KEYS,
        spend="CAST(curr_spend AS DECIMAL(20, 2))",
        cpi="IF(curr_installs > 0, curr_cpi, NULL)",
        to_cut="event_name <=> target",
    )


def plan_budget_moves(events: DataFrame, rules: Rules) -> DataFrame:
    """Return each segment's budget moves with their ``position``, exact ``amount`` and a ``cut`` flag.

    Budget moves from the highest-CPI events to the lowest-CPI events while the destination's CPI is strictly lower.
    ``cut`` marks moves that implement a recommended cut. An event marked ``to_cut`` receives no budget.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY cpi NULLS LAST, event_name)"
    capped_events = derive(
        events,
        amount=f"spend * {Decimal(str(rules.budget_move_pct)) / 100}BD",
        turn=rank_expr,
    )
    transfers = allocate_fifo(
        derive(capped_events, turn="-turn"), capped_events.filter("NOT to_cut"), SEGMENT
    )
    # Once a transfer fails to lower CPI, all later ones do too, so no event ends up as both source and destination.
    beneficial_transfers = transfers.filter(
        "taker.cpi < ifnull(giver.cpi, double('inf'))"
    )
    return project(
        beneficial_transfers,
        [*SEGMENT, "position"],
        from_event="giver.event_name",
        to_event="taker.event_name",
        amount="amount",
        from_cpi="giver.cpi",
        to_cpi="taker.cpi",
        extra_installs=f"{ratio('amount', 'taker.cpi')} - ifnull({ratio('amount', 'giver.cpi')}, 0)",
        cut="giver.to_cut",
    )


def compute_event_budgets(events: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each event's spend before and after the moves. Segment totals are unchanged."""
    changes = moves.selectExpr(
        *SEGMENT,
        "stack(2, from_event, -amount, to_event, amount) AS (event_name, change)",
    )
    unioned = events.unionByName(changes, allowMissingColumns=True)
    budgets = aggregate(
        unioned,
        _EVENT_KEYS,
        curr_cpi="max(cpi)",
        curr_spend=total("spend"),
        change=total("change"),
    )
    return cast_decimals_to_double(derive(budgets, planned_spend="curr_spend + change"))


def review_moves(moves: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Evaluate each move at the actual CPIs of the week it was planned for, and report both events' spend changes.

    ``campaigns`` holds each segment's campaign subtotals, with that week as the current period. The verdict is ``held``
    if ``repriced_installs`` is positive, ``failed`` if it is not, and ``unknown`` if either event stopped spending.
    """
    events = sum_subtotals(
        derive(campaigns, event_name=EVENT_NAME_EXPR),
        _EVENT_KEYS,
        period_columns("spend", "installs"),
    )
    cpi_expr = f"IF(curr_spend > 0 AND curr_installs > 0, {ratio('curr_spend', 'curr_installs')}, NULL)"
    for side in ("from", "to"):
        metric_exprs = {
            f"{side}_spend_chg": "curr_spend - prev_spend",
            f"next_{side}_cpi": cpi_expr,
        }
        event_metrics = project(
            events,
            [*SEGMENT, f"event_name AS {side}_event", f"curr_spend > 0 AS {side}_ran"],
            **metric_exprs,
        )
        moves = moves.join(event_metrics, [*SEGMENT, f"{side}_event"], "left")

    net_installs_expr = " - ".join(
        f"ifnull({ratio('amount', f'next_{side}_cpi')}, 0)" for side in ("to", "from")
    )
    planned_columns = [
        *SEGMENT,
        "position",
        "from_event",
        "to_event",
        "amount",
        "extra_installs AS planned_installs",
    ]
    observed_columns = [
        "from_spend_chg",
        "to_spend_chg",
        "next_from_cpi",
        "next_to_cpi",
    ]
    repriced = project(
        moves,
        planned_columns + observed_columns,
        repriced_installs=f"IF(from_ran AND to_ran, {net_installs_expr}, NULL)",
    )
    verdict_conditions = {
        "held": "repriced_installs > 0",
        "failed": "repriced_installs <= 0",
    }
    return cast_decimals_to_double(
        derive(repriced, verdict=first_matching_label(verdict_conditions, "unknown"))
    )
