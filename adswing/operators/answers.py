"""Build detailed action steps that explain why spend fell and where to reallocate budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adswing.functions import wording
from adswing.functions.expressions import NULL_STRING, case_by_label, concat_non_null
from adswing.functions.wording import render, render_if_not_null
from adswing.operators.cuts import main_cause_expr
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    project,
)


def build_action_steps(
    spend_cuts: DataFrame, budget_moves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``step`` text per ``keys``, ``action`` and ``target``, with metrics aggregated across segments."""
    return _build_spend_cut_steps(spend_cuts, keys).unionByName(
        _build_budget_cut_steps(budget_moves, keys)
    )


def _build_spend_cut_steps(spend_cuts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = {
        name: f"sum(CAST({name} AS DECIMAL(28, 6)))" for name in wording.SPEND_SHIFTS
    }
    losses_expr = concat_non_null(
        ", ",
        *(
            render_if_not_null(template, f"nullif({name}, 0)")
            for name, template in wording.SPEND_SHIFTS.items()
        ),
    )
    totals = derive(
        cast_decimals_to_double(aggregate(spend_cuts, keys, **sum_exprs)),
        cause=main_cause_expr(),
        losses=losses_expr,
    )
    step_expr = case_by_label(
        "cause",
        {cause: render(template) for cause, template in wording.SPEND_CUTS.items()},
    )
    return project(
        totals, keys, action="'review_spend_cut'", target=NULL_STRING, step=step_expr
    )


def _build_budget_cut_steps(budget_moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    move_totals = aggregate(
        budget_moves.filter("cut"),
        [*keys, "from_event", "to_event"],
        amount="sum(amount)",
    )
    largest_moves = aggregate(
        move_totals.withColumnRenamed("from_event", "target"),
        [*keys, "target"],
        to_event="min_by(to_event, (-amount, to_event))",
        rest="nullif(sum(amount) - max(amount), 0)",
        amount="max(amount)",
    )
    step_expr = render(
        wording.BUDGET_MOVE,
        further=concat_non_null(
            "", render_if_not_null(wording.ADDITIONAL_MOVES, "rest")
        ),
    )
    return project(
        cast_decimals_to_double(largest_moves),
        [*keys, "target"],
        action="'cut_event_budget'",
        step=step_expr,
    )
